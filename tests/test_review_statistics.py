"""Statistics and reports over scored reviews against plain Python on a small made-up table."""

import math
import random
import statistics as st
from collections import Counter

import pytest

from revscore.operators import products as P
from revscore.operators import reviews as R
from revscore.operators import stats
from revscore.operators import vocabulary as V
from revscore.operators.learning import labelled_reviews, predict_stars, train_star_model
from revscore.operators.scoring import Scorer, prepare_reviews, segments
from revscore.plans import folder_queries as Q
from pyspark.sql import functions as F


def made_up_scores():
    draw = random.Random(8)
    rows = [(i, draw.choice(["a", "a", "b", "c", None]), draw.choice([1.0, 2.5, 4.7, 5.0, None]),
             draw.choice([None, -0.5, 0.0, round(draw.uniform(-1, 1), 3)])) for i in range(200)]
    return rows + [(300, "flat", 3.0, 0.5), (301, "flat", 3.0, 0.1), (302, "single", 1.0, 0.2), (303, "none", 2.0, None)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(made_up_scores(), "id long, asin string, overall double, polarity double").repartition(3)


def pairs(asin=None):
    return [(s, p) for _, a, s, p in made_up_scores() if None not in (s, p) and asin in (None, a)]


def pearson(own):
    stars, polarity = zip(*own)
    if len(own) < 2 or len(set(stars)) == 1 or len(set(polarity)) == 1:
        return None
    return pytest.approx(st.correlation(stars, polarity))


def test_correlation_per_product_and_regression(scored):
    got = {r.asin: (r.n, r.pearson) for r in stats.product_rating_correlation(scored).collect()}
    assert got == {a: (len(pairs(a)), pearson(pairs(a))) for a in ("a", "b", "c", "flat", "single")}
    line = stats.polarity_star_regression(scored).first()
    fit = st.linear_regression([p for _, p in pairs()], [s for s, _ in pairs()])
    assert (line.n, line.slope, line.intercept) == (len(pairs()), pytest.approx(fit.slope), pytest.approx(fit.intercept))
    assert line.r2 == pytest.approx(st.correlation(*zip(*pairs())) ** 2)
    assert tuple(stats.polarity_star_regression(scored.where("id = 302")).first()) == (1, None, None, None)


def test_quantiles_lie_near_their_ranks(scored):
    rows = made_up_scores()
    for r in stats.approx_polarity_quantiles(scored).collect():
        own = sorted(p for _, a, _, p in rows if a == r.asin and p is not None)
        assert r.n == len(own)
        for share, value in zip((0.1, 0.5, 0.9), tuple(r)[2:]):
            ranks = [i for i, p in enumerate(own, 1) if p == value]
            assert min(abs(i - share * len(own)) for i in ranks) <= max(1, 0.01 * len(own))


def test_distinct_reviewers(spark):
    docs = spark.range(3000).selectExpr("if(id < 2000, 'a', 'b') asin", "concat('r', if(id < 2000, id, id % 50)) reviewerID")
    got = {r.asin: (r.n_docs, r.approx_reviewers) for r in stats.approx_distinct_reviewers(docs).collect()}
    assert got["b"] == (1000, 50) and got["a"][0] == 2000 and abs(got["a"][1] - 2000) <= 100


def test_frequent_products_among_many(spark):
    """30,000 products with one review each, beside 25 with many."""
    rows = spark.range(30_000).selectExpr("concat('x', id) asin").union(
        spark.range(25).selectExpr("explode(array_repeat(concat('top', id), cast(1000 + 100 * id as int))) asin"))
    n = rows.count()
    got = stats.approx_top_products(rows.repartition(4)).collect()
    assert [r["rank"] for r in got] == list(range(1, 21)) and got[0].asin == "top24"
    for r in got:
        assert abs(r.approx_count - (1000 + 100 * int(r.asin[3:]))) <= 0.001 * n


def test_best_and_worst_products(spark):
    means = {f"p{i:02}": (10 + i, round(math.sin(i // 2), 3)) for i in range(30)} | {"few": (9, 1.0)}
    scores = spark.createDataFrame([(i, "t" + i, None, m, n) for i, (n, m) in means.items()],
                                   "id string, title string, description string, polarity_avg double, score_count long")
    enough = [(m, i) for i, (n, m) in means.items() if n >= 10]
    top, bottom = sorted(enough, key=lambda x: (-x[0], x[1]))[:10], sorted(enough)[:10]
    got = {(r.side, r["rank"]): (r.polarity_avg, r.id) for r in P.top_products_by_sentiment(scores).collect()}
    assert got == {(side, k): x for side, own in (("top", top), ("bottom", bottom)) for k, x in enumerate(own, 1)}


def test_changes_against_an_earlier_table(spark):
    schema = "id string, polarity_avg double"
    prior = spark.createDataFrame([("kept", 0.5), ("nan", float("nan")), ("gone", 0.1)], schema)
    fresh = spark.createDataFrame([("kept", 0.25), ("nan", 0.5), ("new", -0.5)], schema)
    assert {tuple(r) for r in P.product_score_changes(prior, fresh).collect()} == {
        ("kept", 0.5, 0.25, -0.25, "kept"), ("nan", None, 0.5, None, "kept"), ("gone", 0.1, None, None, "gone"),
        ("new", None, -0.5, None, "new")}


def test_average_joins_whole_product_documents(spark):
    docs = spark.createDataFrame([("1", "a", ["x"]), ("2", "a", None), ("3", "b", None), ("4", None, None)],
                                 "_id string, asin string, categories array<string>")
    means = P.mean_by_product(spark.createDataFrame([("a", 0.5), ("a", 0.0), ("b", None), ("z", 1.0)],
                                                    "asin string, polarity double"))
    assert sorted(map(tuple, P.attach_product_average(docs, means).collect())) == [
        ("1", "a", ["x"], 0.25), ("2", "a", None, 0.25)]


def test_sentences_keep_order_and_marks(spark):
    text = " One (two). Three!?\n\tFour... five  \r\n"
    reviews = spark.createDataFrame([(1, text, "t"), (2, " \t", "t"), (3, None, "t")], "id long, review_text string, title string")
    got = segments(prepare_reviews(reviews, partition=False), ("text",)).collect()
    assert [(r.sent_pos, r.tok_str, r.n_sentences) for r in got] == [
        (0, "One (two).", 4), (1, "Three!?", 4), (2, "Four...", 4), (3, "five", 4)]


def test_coverage_and_unknown_words(spark, small_words):
    rows = [(1, "Good lamp, GOOD cord. :)", "Lamp"), (2, "The lamp isn't good", "great 42 ok")]
    scorer = Scorer(small_words)
    tokens = scorer.tokens(scorer.segments(prepare_reviews(
        spark.createDataFrame(rows, "id long, review_text string, title string"))))
    words = {"text": [(1, w) for w in "good lamp good cord".split()] + [(2, w) for w in "the lamp is n't good".split()],
             "title": [(1, "lamp"), (2, "great"), (2, "42")]}
    got = {r.field: tuple(r)[1:] for r in V.lexicon_coverage(tokens, small_words).collect()}
    for field, own in words.items():
        hits = [(i, w) for i, w in own if w in ("good", "great")]
        assert got[field] == (len(own), len(hits), len(hits) / len(own), len({i for i, _ in hits}))
    unknown = [(i, w) for own in words.values() for i, w in own if w not in ("good", "great", "42")]
    n = Counter(w for _, w in unknown)
    ranked = sorted(n, key=lambda w: (-n[w], w))
    assert [tuple(r) for r in V.unknown_token_frequency(tokens, small_words).collect()] == [
        (k, w, n[w], len({i for i, x in unknown if x == w})) for k, w in enumerate(ranked, 1)]


def test_document_reports_count_copies_once(spark, data_root):
    """Yearly and per-reviewer reports add up to the distinct documents, by plain sums over their scores."""
    d = f"{data_root}/odd"
    docs = {r._id: r for r in Q._scored_documents(spark, d, "overall", "asin", "reviewerID", "reviewTime").collect()}
    ids = {r._id for r in spark.read.parquet(f"{d}/review_docs.parquet").select("_id").collect()}
    assert docs.keys() == ids

    def figures(own):
        stars, scores = ([x for x in v if x is not None] for v in ([r.overall for r in own], [r.score for r in own]))
        return (len(own), len(scores), *(pytest.approx(sum(v) / len(v)) if v else None for v in (stars, scores)))

    reviewers, years = {}, {}
    for r in docs.values():
        if r.reviewerID is not None:
            reviewers.setdefault(r.reviewerID, []).append(r)
        year = (r.reviewTime or "").partition(",")[2].strip()
        if year.isdigit():
            years.setdefault(int(year), []).append(r)
    got = {r.reviewerID: (r.n, r.n_scored, r.mean_stars, r.mean_score, r.n_products) for r in Q.reviewer_sentiment(spark, d).collect()}
    assert got == {k: (*figures(own), len({r.asin for r in own} - {None})) for k, own in reviewers.items()}
    got = {r.review_year: (r.n, r.n_scored, r.mean_stars, r.mean_score) for r in Q.sentiment_by_year(spark, d).collect()}
    assert got == {k: figures(own) for k, own in years.items()}


def test_document_job_writes_scored_documents_once(spark, data_root):
    d = f"{data_root}/odd"
    scores = {r._id: r for r in Q.write_score_documents(spark, d).collect()}
    want = {r._id: r.score for r in Q._scored_documents(spark, d).where("score is not null").collect()}
    assert {i: r.score for i, r in scores.items()} == pytest.approx(want)
    own = {}
    for r in scores.values():
        own.setdefault(r.asin, []).append(r.score)
    products = spark.read.parquet(f"{d}/product_docs.parquet").collect()
    got = {r._id: r for r in Q.document_scoring_job(spark, d).collect()}
    assert got.keys() == {p._id for p in products if p.asin in own and p.asin is not None}
    for p in products:
        if p._id in got:
            assert tuple(got[p._id])[:-1] == tuple(p) and got[p._id].score_average == pytest.approx(st.mean(own[p.asin]))


def test_star_model_learns_words(spark, tmp_path):
    rows = [(i, ("superb " if i % 2 else "broken ") + "lamp", "box", 5.0 if i % 2 else 1.0) for i in range(80)]
    reviews = labelled_reviews(spark.createDataFrame(rows, "id long, review_text string, title string, overall double"))
    model = train_star_model(reviews.where("id < 60"), f"{tmp_path}/model")
    got = predict_stars(model, reviews.where("id >= 60"))
    score, = [c for c in got.columns if "predict" in c]
    means = {r.overall: r.m for r in got.groupBy("overall").agg(F.avg(score).alias("m")).collect()}
    assert means[5.0] > 4 > 2 > means[1.0]


def test_small_table_operators(spark):
    df = spark.createDataFrame([("b", 1.0), (None, None), ("a", 0.0)], "asin string, polarity double")
    assert R.row_count(df).first().n == 3
    assert [r.asin for r in R.order_by_product(df).collect()] == ["a", "b", None]
    assert R.drop_unscored(df).count() == 2
