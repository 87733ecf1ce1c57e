"""Correlation, regression and sketches over scored reviews.

Pearson's r and least squares come from single-pass moment aggregates
(``covar_samp``, ``stddev_samp``), which Spark merges partially per task, so
the whole table reduces to one row without gathering any pairs. Guards make a
constant side or a single pair give null instead of an error or NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscore.operators.reviews import rating_pairs, sample_reviews


def _pearson(x: str, y: str) -> Column:
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((F.count(F.lit(1)) >= 2) & (sx > 0) & (sy > 0),
                  F.covar_samp(x, y) / (sx * sy))


def rating_correlation(scored: DataFrame, stars: str = "overall", score: str = "polarity") -> DataFrame:
    """One row: ``n`` complete pairs and Pearson's r of stars against score."""
    pairs = rating_pairs(scored, stars, score)
    return pairs.agg(F.count(F.lit(1)).alias("n"), _pearson(stars, score).alias("pearson"))


def product_rating_correlation(scored: DataFrame) -> DataFrame:
    """Per product with at least one complete pair: ``n`` and Pearson's r."""
    pairs = rating_pairs(scored).filter(F.col("asin").isNotNull())
    return pairs.groupBy("asin").agg(F.count(F.lit(1)).alias("n"),
                                     _pearson("overall", "polarity").alias("pearson"))


def polarity_star_regression(scored: DataFrame) -> DataFrame:
    """Least-squares line ``overall = intercept + slope * polarity`` and r squared."""
    pairs = rating_pairs(scored)
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("polarity", "overall").alias("_cov"),
        F.var_samp("polarity").alias("_vx"),
        F.var_samp("overall").alias("_vy"),
        F.avg("polarity").alias("_mx"),
        F.avg("overall").alias("_my"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_cov") / F.col("_vx"))
    r2 = F.when(ok & (F.col("_vy") > 0),
                F.col("_cov") * F.col("_cov") / (F.col("_vx") * F.col("_vy")))
    return agg.select("n", slope.alias("slope"),
                      F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                      r2.alias("r2"))


def approx_distinct_reviewers(docs: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per product: exact document count and an HLL estimate of distinct reviewers.

    One pass with a fixed-size sketch per product (``2^lg_config_k``
    registers, about 1.6% relative error at the default); small reviewer sets
    stay in the sketch's exact list mode.
    """
    d = docs.filter(F.col("asin").isNotNull())
    agg = d.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.hll_sketch_agg(F.col("reviewerID"), lg_config_k).alias("_sk"))
    return agg.select("asin", "n_docs",
                      F.hll_sketch_estimate("_sk").cast("bigint").alias("approx_reviewers"))


def approx_polarity_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: ``n`` and approximate 10th, 50th and 90th percentiles of polarity."""
    s = scored.filter(F.col("polarity").isNotNull() & F.col("asin").isNotNull())
    agg = s.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("polarity", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return agg.select("asin", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p90"))


def approx_top_products(reviews: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most-reviewed products with about their number of reviews.

    One pass with a frequent-items sketch of fixed size per task. A count is off by
    0.05 % of all reviews at most, and exact while there are fewer than about
    ``tracked`` products.
    """
    items = F.call_function("approx_top_k", F.col("asin"), F.lit(min(10 * k, tracked)), F.lit(tracked))
    found = reviews.filter(F.col("asin").isNotNull()).agg(items.alias("items")).select(F.inline("items"))
    top = found.select(F.col("item").alias("asin"), F.col("count").alias("approx_count")).orderBy(
        F.desc("approx_count"), "asin").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("approx_count"), "asin"))
                      .alias("rank"), "asin", "approx_count")


def sample_fraction_for(n_candidates: int, target: int) -> float:
    """Fraction that yields about ``target`` of ``n_candidates`` rows (1 for fewer)."""
    if n_candidates <= target:
        return 1.0
    return target / float(n_candidates)


def sampled(reviews: DataFrame, fraction: float, seed: int) -> DataFrame:
    return reviews if fraction >= 1.0 else sample_reviews(reviews, fraction, seed)


# Reference SQL (DuckDB): exact counts, which the approximation must match here.
APPROX_TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY c DESC, asin) AS INTEGER) AS rank, asin, c AS approx_count
FROM (SELECT asin, count(*) AS c FROM reviews WHERE asin IS NOT NULL GROUP BY asin)
ORDER BY c DESC, asin LIMIT 20
"""
