"""Properties of the operators on small made-up inputs and on the odd tables."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from word_lines import lines_df
from revscore import catalog
from revscore.operators import products as P
from revscore.operators import reviews as R
from revscore.operators import vocabulary as V
from revscore.operators.scoring import score_reviews
from revscore.sources import wordlists as WL


def test_word_list_edge_cases(spark):
    # Made-up lines: repeated keys, a trailing carriage return, bad and odd fields.
    lex = lines_df(spark, ["x\t1", "x\t-2", "y\t 0.5 \textra", "bad", "\t1.0", "z\tn/a",
                           "w\t3\r", "K'ey\\\t2.0", ""])
    got = {r.token: r.valence for r in WL.load_valences(lex).collect()}
    assert got == {"x": -2.0, "y": 0.5, "w": 3.0, "K'ey\\": 2.0}
    mods = lines_df(spark, ["very\t+", "odd\t+ ", "q\t?", "kind of\t-", "nope", "m\t+\r"])
    assert {r.token: r.scalar for r in WL.load_modifiers(mods).collect()} == {
        "very": 0.293, "odd": -0.293, "q": -0.293, "kind of": -0.293, "m": 0.293}
    slang = lines_df(spark, ["gr8;great;extra", "LUV;love", "luv;like", "brb", ";x"])
    assert {r.token: r.expansion for r in WL.load_slang(slang).collect()} == {
        "gr8": "great", "LUV": "love", "luv": "like"}
    neg = lines_df(spark, ["not", "", "not", " nor ", "dont\r", "dont"])
    assert {r.token for r in WL.load_negations(neg).collect()} == {"not", " nor ", "dont"}
    rej = WL.word_list_rejects(lex, lex, mods, slang, neg)
    keys = {(r.list, r.line_no, r.reason) for r in rej.collect()}
    assert ("lexicon", 1, "overridden") in keys and ("lexicon", 4, "rejected") in keys
    assert ("negations", 2, "rejected") in keys and ("negations", 1, "overridden") not in keys


def test_merge_over_any_split_equals_full(spark, sf001):
    scored = score_reviews(catalog.table(spark, sf001, "reviews"), catalog.word_lists(spark, sf001))
    scored = scored.select("asin", "polarity", "id").persist()
    full = {r.asin: (r.score_sum, r.score_count) for r in P.mean_by_product(scored).collect()}
    state = P.mean_by_product(scored.filter(F.col("id") % 3 == 0))
    for k in (1, 2):
        state = P.merge_running_average(state, scored.filter(F.col("id") % 3 == k))
    got = {r.asin: (r.score_sum, r.score_count) for r in state.collect()}
    assert got.keys() == full.keys()
    for a in full:
        assert got[a][1] == full[a][1] and got[a][0] == pytest.approx(full[a][0])
    one = spark.createDataFrame([("p", 1.0, 2)], "asin string, score_sum double, score_count bigint")
    batch = spark.createDataFrame([("p", 0.5)], "asin string, polarity double")
    r = P.merge_running_average(one, batch).first()
    assert (r.score_sum, r.score_count, r.polarity_avg) == (1.5, 3, 0.5)


def test_upsert_keeps_target_text_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", "old", None, float("nan")), ("b", "t", "d", 0.1)],
                                   "id string, title string, description string, polarity_avg double")
    upd = spark.createDataFrame([("b", "new", "new d", 0.5), ("c", "c t", "c d", -0.2)],
                                "id string, title string, description string, polarity_avg double")
    once = P.upsert_product_scores(target, upd)
    twice = P.upsert_product_scores(once, upd)
    rows = {r.id: tuple(r)[1:] for r in once.collect()}
    assert rows["b"] == ("t", "d", 0.5) and rows["c"] == ("c t", "c d", -0.2)
    assert rows["a"][0] == "old" and rows["a"][2] != rows["a"][2]
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_sample_is_repeatable_and_nested(spark, sf001):
    reviews = catalog.table(spark, sf001, "reviews")
    small = {r.id for r in R.sample_reviews(reviews, 0.05, 3).select("id").collect()}
    again = {r.id for r in R.sample_reviews(reviews.repartition(5), 0.05, 3).select("id").collect()}
    big = {r.id for r in R.sample_reviews(reviews, 0.2, 3).select("id").collect()}
    n = reviews.count()
    assert small == again and small <= big
    assert abs(len(small) - 0.05 * n) < 3 * (n * 0.05 * 0.95) ** 0.5


def test_pages_cover_every_review_once(spark, sf001):
    reviews = catalog.table(spark, sf001, "reviews")
    n = reviews.count()
    ids = []
    for off in range(0, n, 1000):
        ids += [r.id for r in R.page_reviews(reviews, 1000, off).select("id").collect()]
    assert len(ids) == n == len(set(ids))


def test_late_reviews_match_a_scan_in_id_order(spark, data_root):
    d = os.path.join(data_root, "odd")
    rows = duckdb.sql(f"select id, review_time from '{d}/reviews.parquet' "
                      "where review_time is not null order by id").fetchall()
    want, top = {}, None
    for i, t in rows:
        if top is not None and t < top - 604800:
            want[i] = top - t
        top = t if top is None else max(top, t)
    got = {r.id: r.behind_seconds for r in R.late_reviews(catalog.table(spark, d, "reviews"), buckets=5).collect()}
    assert got == want


def test_reviews_by_product_lists_are_whole_and_ordered(spark, sf001):
    nested = P.reviews_by_product(catalog.table(spark, sf001, "reviews"),
                                  catalog.table(spark, sf001, "products"))
    chunks = P.reviews_by_product_chunks(catalog.table(spark, sf001, "reviews"),
                                         catalog.table(spark, sf001, "products"), id_span=500)
    whole = {r.id: [x.id for x in r.reviews] for r in nested.collect()}
    parts = {}
    for r in sorted(chunks.collect(), key=lambda r: (r.id, r.chunk)):
        parts.setdefault(r.id, []).extend(x.id for x in r.reviews)
    assert whole == parts
    assert all(v == sorted(v) for v in whole.values())


def test_valences_are_learned_for_rare_words_too(spark, sf001):
    rows = [(5.0, "superb lamp", None), (1.0, "broken lamp", ""), (None, "unrated", "")]
    reviews = spark.createDataFrame(rows, "overall double, review_text string, title string")
    got = V.learned_word_valence(reviews, catalog.word_lists(spark, sf001)).collect()
    assert {r.word: (r.n_reviews, round(r.learned_valence, 6)) for r in got} == {
        "superb": (1, round(4 / 21, 6)), "broken": (1, round(-4 / 21, 6)), "lamp": (2, 0.0)}


def test_chunks_of_a_product_are_bounded_by_their_reviews(spark):
    reviews = spark.range(95).selectExpr("id", "'p' asin", "'n' reviewer_name", "'t' review_text",
                                         "'' title", "5.0 overall")
    products = spark.createDataFrame([("p", "", "")], "id string, title string, description string")
    rows = P.reviews_by_product_chunks(reviews, products, most_reviews=10).orderBy("chunk").collect()
    assert max(len(r.reviews) for r in rows) <= 10
    assert [x.id for r in rows for x in r.reviews] == list(range(95))
