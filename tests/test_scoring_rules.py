"""Hand-derived scores, one or more per rule, each input scored as a title."""

import pytest

from revscore.operators import scoring
from revscore.operators.scoring import Scorer, prepare_reviews, score_reviews

CASES = [
    ("The fit is good.", 0.458831),
    ("The fit is very good.", 0.509457),
    ("The fit is slightly bad.", -0.495101),
    ("Really, really very good.", 0.590667),
    ("The fit is GOOD.", 0.576561),
    ("THE FIT IS GOOD.", 0.458831),
    ("GOOD 42", 0.458831),
    ("The fit is VERY good.", 0.615673),
    ("It is kind of good.", 0.458831),
    ("The fit is not good.", -0.356959),
    ("It isn't bad.", 0.431020),
    ("The fit is not very good.", -0.401293),
    ("Very not good.", -0.413394),
    ("It is not really very good.", -0.440956),
    ("Not very very not good.", -0.462811),
    ("It is no good.", 0.202289),
    ("The fit is so good.", 0.594876),
    ("It was never this good.", 0.627950),
    ("Without doubt good.", 0.458831),
    ("It is good but the lid is bad.", -0.578947),
    ("good but nice", 0.542326),
    ("The fit is good!!!!!", 0.633141),
    ("Is it bad??", -0.594036),
    ("Is it bad????", -0.666228),
    ("It arrived today!!!", 0.0),
    ("It is ok :)", 0.0),
    ("It is vg", 0.509457),
    ("It is gr8t", 0.0),
    ("not , , , , good", -0.356959),
    ("not , , , , , , good", 0.458831),
    ("Good. Awful lid!", 0.509292),
    ("Nice", 0.25),
    ("It ISN'T good", -0.356959),
    ("It cannot good", -0.356959),
    ("It can't good", -0.356959),
]


@pytest.fixture(scope="module")
def title_scores(spark, small_words):
    df = spark.createDataFrame([(i, "x", t) for i, (t, _) in enumerate(CASES)],
                               "id long, review_text string, title string")
    rows = Scorer(small_words).field_scores(prepare_reviews(df)).collect()
    return {r.id: r.title_score for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_title_score(title_scores, i):
    text, expected = CASES[i]
    assert title_scores.get(i, 0.0) == pytest.approx(expected, abs=1e-6), text


def test_whole_review(spark, small_words):
    df = spark.createDataFrame([(1, "The fit is good. It arrived today.", "Nice", 4.0)],
                               "id long, review_text string, title string, overall double")
    row = score_reviews(df, small_words).first()
    assert row.polarity == pytest.approx(0.239708, abs=1e-6)
    assert 2 * row.polarity + 3 == pytest.approx(3.479416, abs=1e-6)


def test_unscorable_gives_null(spark, small_words):
    rows = [(1, None, "Nice"), (2, "Good.", None), (3, "", "Nice"), (4, "Good.", " \t\n"),
            (5, "  ", "x")]
    df = spark.createDataFrame(rows, "id long, review_text string, title string")
    out = {r.id: r.polarity for r in score_reviews(df, small_words).collect()}
    assert out == {1: None, 2: None, 3: None, 4: None, 5: None}


def test_scores_in_range_and_partition_independent(spark, small_words):
    texts = ["GOOD GOOD GOOD!!!! great love", "bad awful stupid idiot!!!!", "no no no", "ok"]
    rows = [(i, texts[i % 4] * (1 + i % 3), texts[(i + 1) % 4]) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, review_text string, title string")
    a = {r.id: r.polarity for r in score_reviews(df.repartition(7), small_words).collect()}
    b = {r.id: r.polarity for r in score_reviews(df.coalesce(1), small_words).collect()}
    assert a == pytest.approx(b)
    assert all(-1.0 <= v <= 1.0 for v in a.values())


def test_emoticon_with_marks_does_not_emphasize(spark):
    from word_lines import lines_df
    from revscore.sources.wordlists import WordLists
    words = WordLists.from_lines(
        lines_df(spark, ["good\t2.0"]), lines_df(spark, [":-!\t1.0"]), lines_df(spark, ["very\t+"]),
        lines_df(spark, ["x;y"]), lines_df(spark, ["not"]))
    df = spark.createDataFrame([(1, "x", "good :-!"), (2, "x", "good !")],
                               "id long, review_text string, title string")
    out = {r.id: r.title_score for r in Scorer(words).field_scores(prepare_reviews(df)).collect()}
    assert out[1] == pytest.approx(0.458831, abs=1e-6)
    assert out[2] == pytest.approx((2.292) / (2.292 ** 2 + 15) ** 0.5, abs=1e-6)


def test_no_python_and_no_token_shuffle(spark, small_words):
    df = spark.createDataFrame([(1, "Good.", "Nice")], "id long, review_text string, title string")
    plan = score_reviews(df, small_words)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    import re
    # Review rows are exchanged on id (scoring side and output side); token and
    # sentence rows, keyed by (id, field, ...), never are.
    assert len(re.findall(r"Exchange hashpartitioning\(id#\d+L, \d+\)", plan)) <= 2
    assert not re.findall(r"Exchange hashpartitioning\(id#\d+L, field", plan)


def test_word_lists_with_short_lines_parse_whole(spark):
    from revscore.sources import wordlists as W
    lines = spark.createDataFrame([(1, "no separator"), (2, ""), (3, "very\t+")], "line_no long, line string")
    assert [r.ok for r in W.parse_modifier_lines(lines).orderBy("line_no").collect()] == [False, False, True]
    assert not any(r.ok for r in W.parse_slang_lines(lines).collect())


def test_reviews_are_always_dealt_into_the_scoring_partitions(spark):
    dealt = scoring.partition_by_id(spark.range(100).repartition(3, "id"))
    assert dealt.rdd.getNumPartitions() == scoring.scoring_partitions(spark) != 3


def test_more_reviews_get_more_partitions(spark):
    from revscore.operators.scoring import REVIEWS_PER_PARTITION, partition_by_id
    few, many = (partition_by_id(spark.range(n * REVIEWS_PER_PARTITION)).rdd.getNumPartitions() for n in (1, 50))
    assert few < 50 <= many


def test_copies_are_dropped_in_partitions_that_do_not_grow(spark, small_words, monkeypatch):
    import re
    from revscore.operators import scoring
    monkeypatch.setattr(scoring, "REVIEWS_PER_PARTITION", 20)
    rows = [(f"r{i % 300}", f"p{i % 5}", "Very good lamp." if i % 300 % 2 else None, "Nice") for i in range(600)]
    docs = spark.createDataFrame(rows, "_id string, asin string, reviewText string, summary string")
    scored = score_reviews(docs, small_words, "_id", "reviewText", "summary", "score", columns=["_id", "asin"],
                           copies=True)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan)) == {"30"}
    whole = score_reviews(docs.distinct(), small_words, "_id", "reviewText", "summary", "score")
    want = {r._id: (r.asin, r.score) for r in whole.collect()}
    assert {r._id: (r.asin, r.score) for r in scored.collect()} == want and scored.count() == len(want) == 300
    full = score_reviews(docs, small_words, "_id", "reviewText", "summary", "score", copies=True)
    assert full.columns == [*docs.columns, "score"] and sorted(full.collect()) == sorted(whole.collect())
