"""Data-quality views over review documents: orphans and re-delivered copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_reviews(docs: DataFrame, product_docs: DataFrame) -> DataFrame:
    """Distinct review documents whose asin is null or matches no product document.

    ``docs`` are conformed documents (``doc_id``, ``asin``). The product key
    set is joined as a left anti join; it is one row per product, and Spark
    broadcasts it when small.
    """
    keys = product_docs.select(F.col("asin").alias("_pk")).filter(F.col("_pk").isNotNull()) \
        .distinct()
    null_asin = docs.filter(F.col("asin").isNull()).select(
        "doc_id", "asin", F.lit("asin_null").alias("reason"))
    known = docs.filter(F.col("asin").isNotNull())
    unknown = known.join(keys, known["asin"] == keys["_pk"], "left_anti").select(
        "doc_id", "asin", F.lit("asin_unknown").alias("reason"))
    return null_asin.unionByName(unknown)


def duplicate_documents(docs: DataFrame, key: str = "_id") -> DataFrame:
    """Ids on two or more rows: number of copies and whether all copies are equal.

    Copies are compared whole (nulls equal nulls, lists and structs as values)
    by comparing the least and the greatest row of each id, so memory per id
    stays constant however many copies there are.
    """
    others = [c for c in docs.columns if c != key]
    row = F.struct(*others)
    agg = docs.groupBy(key).agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"),
                                F.max(row).alias("_hi"))
    return agg.filter(F.col("copies") >= 2).select(
        F.col(key).alias("doc_id"), "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


# Reference SQL (DuckDB).
ORPHAN_REVIEWS_SQL = """
SELECT _id AS doc_id, asin, CASE WHEN asin IS NULL THEN 'asin_null' ELSE 'asin_unknown' END AS reason
FROM (SELECT DISTINCT ON (_id) * FROM review_docs ORDER BY _id) d
WHERE asin IS NULL OR asin NOT IN (SELECT asin FROM product_docs WHERE asin IS NOT NULL)
"""

DUPLICATE_DOCUMENTS_SQL = """
SELECT _id AS doc_id, count(*) AS copies,
  count(DISTINCT CAST(row(reviewerID, asin, reviewerName, helpful, reviewText, overall, summary,
                          unixReviewTime, reviewTime, style) AS VARCHAR)) = 1 AS identical
FROM review_docs GROUP BY _id HAVING count(*) >= 2
"""
