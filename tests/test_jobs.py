"""Jobs write ordinary tables: a new run sees new input, a restarted one repeats nothing."""

import shutil
import tempfile

import pytest

from revscore import catalog
from revscore.operators.products import product_scores
from revscore.operators.scoring import score_reviews


def test_queries_follow_a_changed_table(spark, sf0001):
    import os

    from revscore.plans import folder_queries as Q
    data = tempfile.mkdtemp(prefix="revscore-data-")
    for name in os.listdir(sf0001):
        if name != "reviews.parquet":
            os.symlink(f"{sf0001}/{name}", f"{data}/{name}")
    reviews = catalog.table(spark, sf0001, "reviews")
    reviews.repartition(3).write.parquet(f"{data}/reviews.parquet")
    for query in (Q.write_scored_reviews, Q.streaming_review_scoring):
        assert query(spark, data).count() == reviews.count()
    reviews.where("id % 2 = 0").write.mode("overwrite").parquet(f"{data}/reviews.parquet")
    for query in (Q.write_scored_reviews, Q.streaming_review_scoring):
        assert query(spark, data).count() == reviews.where("id % 2 = 0").count()
