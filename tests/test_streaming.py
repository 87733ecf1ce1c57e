"""Streams over several micro-batches equal the batch results, and restarts add nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revscore import catalog
from revscore.operators.products import mean_by_product
from revscore.operators.scoring import score_reviews
from revscore.streaming import jobs as S


@pytest.fixture(scope="module")
def split_source(spark, sf001):
    """The sf0.01 reviews cut into four files, so a stream sees four batches."""
    src = tempfile.mkdtemp(prefix="revscore-src-")
    reviews = catalog.table(spark, sf001, "reviews")
    for k in range(4):
        reviews.filter(F.col("id") % 4 == k).coalesce(1).write.parquet(f"{src}/part{k}")
    return src


def _stream(spark, src):
    return (spark.readStream.format("parquet").schema(S.REVIEW_TABLE_SCHEMA)
            .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").load(src))


def test_stream_scoring_equals_batch_and_restart_repeats_nothing(spark, sf001, split_source):
    words = catalog.word_lists(spark, sf001)
    out = tempfile.mkdtemp(prefix="revscore-out-")
    got = S.streaming_review_scoring(spark, _stream(spark, split_source), words, out)
    again = S.streaming_review_scoring(spark, _stream(spark, split_source), words, out)
    want = {r.id: r.polarity for r in
            score_reviews(catalog.table(spark, sf001, "reviews"), words).collect()}
    rows = {r.id: r.polarity for r in got.collect()}
    assert got.count() == len(want) == again.count()
    assert rows == pytest.approx(want)


def test_stream_means_equal_batch_means(spark, sf001, split_source):
    words = catalog.word_lists(spark, sf001)
    out = tempfile.mkdtemp(prefix="revscore-out-")
    got = S.streaming_product_means(spark, _stream(spark, split_source), words, out)
    want = mean_by_product(score_reviews(catalog.table(spark, sf001, "reviews"), words))
    g = {r.asin: (r.score_sum, r.score_count) for r in got.collect()}
    w = {r.asin: (r.score_sum, r.score_count) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k][1] == w[k][1] and g[k][0] == pytest.approx(w[k][0])


def test_monthly_closed_months_are_complete(spark, sf001, split_source):
    words = catalog.word_lists(spark, sf001)
    out = tempfile.mkdtemp(prefix="revscore-out-")
    got = S.streaming_monthly_sentiment(spark, _stream(spark, split_source), words, out)
    from revscore.operators.reviews import monthly_sentiment
    batch = {(r.asin, r.month): r.n for r in monthly_sentiment(
        score_reviews(catalog.table(spark, sf001, "reviews"), words)).collect()}
    rows = got.collect()
    assert rows
    for r in rows:
        assert r.n == batch[(r.asin, r.month)]
    assert os.path.isdir(out)
