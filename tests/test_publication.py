"""Published tables, restarts after a stop, and document intake."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revscore import catalog
from revscore.operators.scoring import Scorer, prepare_reviews, score_reviews
from revscore.operators.vocabulary import word_list_coverage, word_list_use
from revscore.sources.sinks import replace_table, write_once
from revscore.sources.wordlists import WordLists, starter_lists
from revscore.streaming import jobs as S
from word_lines import lines_df


def folder():
    return tempfile.mkdtemp(prefix="revscore-pub-")


def test_a_stopped_write_is_not_seen(spark):
    out = folder()
    os.makedirs(f"{out}/_unfinished-1/part=0")
    spark.range(5).write.parquet(f"{out}/_unfinished-1/part=0/x")
    for _ in range(2):
        assert write_once(spark.range(10), f"{out}/part=1").count() == 10
    os.remove(f"{out}/part=1/_SUCCESS")
    assert write_once(spark.range(10), f"{out}/part=1").count() == 10 == spark.read.parquet(out).count()
    replaced = replace_table(spark.range(3), f"{out}/part=1")
    assert replaced.count() == 3 == spark.read.parquet(out).count()


@pytest.mark.parametrize("delay", [0, 1000, 10 ** 9])
def test_documents_enter_once_for_any_delay(spark, delay):
    """Made-up documents in four deliveries: copies at once, soon after and long after, and without a time."""
    schema = "_id string, unixReviewTime long, style struct<size: string>, reviewText string"

    def doc(i, t):
        return f"d{i}", t, (None,) if i % 2 else None, f"text {i % 3}"

    deliveries = [[doc(1, 100), doc(1, 100), doc(2, 10 ** 8), doc(3, None)],
                  [doc(4, 10 ** 8 + 5), doc(2, 10 ** 8), doc(1, 100), doc(3, None)],
                  [doc(5, 50), doc(6, None), doc(7, 9 * 10 ** 8)],
                  [doc(5, 50), doc(6, None), doc(2, 10 ** 8), doc(4, 10 ** 8 + 5), doc(8, 9 * 10 ** 8)]]
    source, out = folder(), folder()
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/{i}")
        stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source))
        got = S.document_intake(spark, stream, out, delay)  # each time a restart
    assert sorted(map(repr, got.collect())) == sorted(map(repr, spark.createDataFrame(
        [doc(1, 100), doc(2, 10 ** 8), doc(3, None), doc(4, 10 ** 8 + 5), doc(5, 50), doc(6, None), doc(7, 9 * 10 ** 8),
         doc(8, 9 * 10 ** 8)], schema).collect()))


def test_starter_lists_know_common_words(spark):
    texts = ["It is good.", "I love it.", "It is bad.", "It is awful.", "It is not good.", "It is very good.",
             "It arrived today.", " ", None]
    rows = [(i, t, t) for i, t in enumerate(texts)]
    reviews = spark.createDataFrame(rows, "id long, review_text string, title string")
    good, love, bad, awful, not_good, very_good, arrived, blank, null = (
        r.polarity for r in score_reviews(reviews, starter_lists(spark)).orderBy("id").collect())
    assert min(good, love) > 0 > max(bad, awful, not_good) and very_good > good
    assert arrived == 0 and blank is None and null is None


def test_starter_lists_follow_the_stars(spark, sf001):
    reviews = catalog.table(spark, sf001, "reviews")
    r = [score_reviews(reviews, words).agg(F.corr("overall", "polarity")).first()[0]
         for words in (catalog.word_lists(spark, sf001), starter_lists(spark))]
    assert r[1] >= 2 / 3 * r[0]


def test_used_keys_of_every_list(spark):
    words = WordLists.from_lines(
        lines_df(spark, ["good\t1", "Good\t1", "great\t1", "vg\t1"]), lines_df(spark, [":)\t1", "ok\t1", ":(\t1"]),
        lines_df(spark, ["very\t+", "VERY\t+", "kind of\t+"]), lines_df(spark, ["vg;very great", "GR;x"]),
        lines_df(spark, ["\r"]))
    reviews = spark.createDataFrame([(1, "GOOD lamp :) vg. Fine.", "first. ok")], "id long, review_text string, title string")
    use = word_list_use(Scorer(words).segments(prepare_reviews(reviews)), words)
    assert {(r.list, r.token) for r in use.where("used").collect()} == {
        ("lexicon", "good"), ("lexicon", "great"), ("emoticons", ":)"), ("emoticons", "ok"), ("modifiers", "very"),
        ("slang", "vg")}
    assert sorted(map(tuple, word_list_coverage(use).collect())) == [
        ("emoticons", 3, 2, 2 / 3), ("lexicon", 4, 2, 0.5), ("modifiers", 3, 1, 1 / 3), ("negations", 0, 0, None),
        ("slang", 2, 1, 0.5)]


def test_word_lists_share_one_pass_over_final_tokens(spark, small_words):
    reviews = spark.createDataFrame([(1, "Good luv :)", "Not nice")], "id long, review_text string, title string")
    use = word_list_use(Scorer(small_words).segments(prepare_reviews(reviews)), small_words)
    plan = use._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan  # final tokens take windows, and they are stored by now
    assert {(r.list, r.token) for r in use.where("used").collect()} == {
        ("lexicon", "good"), ("lexicon", "nice"), ("lexicon", "love"), ("emoticons", ":)"), ("slang", "luv"),
        ("negations", "not")}
