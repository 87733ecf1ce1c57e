"""Review-level filters, samples, pages and analyses built on scored reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscore.functions.review import rescale_to_stars, star_bucket, utc_date
from revscore.functions.text import has_content
from revscore.session import materialize

REVIEW_COLUMNS = ["id", "reviewer_name", "review_text", "title", "review_time", "asin", "overall"]

# Pages up to here are found without ranking all reviews.
FIRST_KEYS = 50_000

# Unscorable reasons, in the order they are tested.
UNSCORABLE_REASONS = ["text_null", "text_blank", "title_null", "title_blank"]


def unscorable_reason(text: Column, title: Column) -> Column:
    """First reason a review cannot be scored, or null when it can."""
    return (
        F.when(text.isNull(), F.lit("text_null"))
        .when(~has_content(text), F.lit("text_blank"))
        .when(title.isNull(), F.lit("title_null"))
        .when(~has_content(title), F.lit("title_blank"))
    )


def scorable_reviews(reviews: DataFrame, id_col: str = "id", text_col: str = "review_text",
                     title_col: str = "title") -> DataFrame:
    """``id, scorable, reason`` for every review; reason is null when scorable."""
    reason = unscorable_reason(F.col(text_col), F.col(title_col))
    return reviews.select(F.col(id_col).alias("id"), reason.isNull().alias("scorable"),
                          reason.alias("reason"))


def drop_unscored(scored: DataFrame, col: str = "polarity") -> DataFrame:
    """The rows that have a score."""
    return scored.filter(F.col(col).isNotNull())


def sample_reviews(reviews: DataFrame, fraction: float = 0.01, seed: int = 42,
                   id_col: str = "id") -> DataFrame:
    """A repeatable sample of whole rows.

    A row is chosen when a 53-bit hash of (id, seed), read as a fraction of
    one, falls below ``fraction``: the choice depends only on id and seed, and
    a row chosen at one fraction is chosen at every larger one.
    """
    u = F.xxhash64(F.col(id_col), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    return reviews.filter(u < F.lit(float(fraction)))


def ranked_keys(reviews: DataFrame, id_col: str = "id", key_col: str = "asin") -> DataFrame:
    """``id, rank``: 1-based position of each review in (key asc nulls last, id asc) order.

    Only the two key columns are range-sorted and materialized. A row's rank is
    its partition's offset plus its position in the partition, so no single
    task sees the whole order; the per-partition counts (one row per
    partition) are the only thing gathered.
    """
    keys = reviews.select(F.col(id_col).alias("_rid"), F.col(key_col).alias("_key"))
    ordered = materialize(keys.orderBy(F.col("_key").asc_nulls_last(), F.col("_rid").asc())
                          .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    )
    ranked = ordered.join(F.broadcast(offsets), "_part")
    rank = (F.coalesce("_off", F.lit(0)) + F.col("_idx") + 1).cast("bigint")
    return ranked.select(F.col("_rid").alias(id_col), rank.alias("rank"))


def ranked_reviews(reviews: DataFrame, id_col: str = "id", key_col: str = "asin") -> DataFrame:
    """All review rows with their ``rank`` in (key, id) order."""
    ranks = ranked_keys(reviews, id_col, key_col)
    return reviews.join(ranks, id_col).select("rank", *reviews.columns)


def page_reviews(reviews: DataFrame, limit: int = 2000, offset: int = 0,
                 id_col: str = "id", key_col: str = "asin") -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of the (key, id) order, with their rank.

    The page's ids (at most ``limit`` rows) are broadcast back to the review
    rows, so only the narrow keys are ever sorted. For an early page every task
    passes on its first keys alone.
    """
    if offset + limit <= FIRST_KEYS:
        order = [F.col(key_col).asc_nulls_last(), F.col(id_col)]
        first = reviews.select(id_col, key_col).orderBy(*order).limit(offset + limit)
        ranks = first.select(id_col, F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"))
    else:
        ranks = ranked_keys(reviews, id_col, key_col)
    page = ranks.filter((F.col("rank") > offset) & (F.col("rank") <= offset + limit))
    return reviews.join(F.broadcast(page), id_col).select("rank", *reviews.columns)


def rating_pairs(scored: DataFrame, stars: str = "overall", score: str = "polarity") -> DataFrame:
    return scored.filter(F.col(stars).isNotNull() & F.col(score).isNotNull())


def sentiment_by_star_bucket(scored: DataFrame) -> DataFrame:
    """Per star bucket: review count, mean polarity and share of negative polarity."""
    pairs = rating_pairs(scored)
    return pairs.groupBy(star_bucket(F.col("overall")).alias("star_bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("polarity").alias("mean_polarity"),
        F.avg(F.when(F.col("polarity") < 0, 1.0).otherwise(0.0)).alias("share_negative"),
    )


def star_score_disagreement(scored: DataFrame, min_gap: float = 2.0) -> DataFrame:
    """Reviews whose rescaled polarity is ``min_gap`` stars or more from the rating."""
    pairs = rating_pairs(scored)
    stars = rescale_to_stars(F.col("polarity"))
    out = pairs.select("id", "asin", "overall", "polarity", stars.alias("score_stars"),
                       (stars - F.col("overall")).alias("gap"))
    return out.filter(F.abs("gap") >= min_gap)


def polarity_histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of polarity in ``bins`` equal bins over [-1, 1]; empty bins included."""
    spark = scored.sparkSession
    pol = scored.filter(F.col("polarity").isNotNull())
    b = F.least(F.floor((F.col("polarity") + 1.0) * (bins / 2.0)), F.lit(bins - 1)).cast("int")
    counts = pol.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin", (F.lit(-1.0) + F.col("bin") * (2.0 / bins)).alias("lower"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def monthly_sentiment(scored: DataFrame) -> DataFrame:
    """Per product and calendar month (UTC) written: counts, mean stars, mean polarity."""
    base = scored.filter(F.col("review_time").isNotNull() & F.col("asin").isNotNull())
    month = F.trunc(utc_date("review_time"), "month")
    return base.groupBy("asin", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("overall").alias("mean_stars"),
        F.count("polarity").alias("n_scored"),
        F.avg("polarity").alias("mean_polarity"),
    )


def late_reviews(reviews: DataFrame, lateness_seconds: int = 604_800,
                 buckets: int | None = None) -> DataFrame:
    """Reviews written more than ``lateness_seconds`` before the latest earlier review.

    Arrival order is id order. The running maximum of ``review_time`` is
    computed in two levels so that no task sees the whole table: reviews are
    range-partitioned on id into buckets (materialized once, so both passes
    see the same buckets), each bucket takes a running maximum of its own
    rows, and a bucket's carry-in is the maximum of all earlier buckets (one
    row per bucket, broadcast).
    """
    spark = reviews.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = reviews.filter(F.col("review_time").isNotNull()).select("id", "asin", "review_time")
    bucketed = materialize(base.repartitionByRange(n, "id").withColumn("_b", F.spark_partition_id()))
    per_bucket = bucketed.groupBy("_b").agg(F.max("review_time").alias("_bmax"))
    carry = per_bucket.select(
        "_b", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    w = Window.partitionBy("_b").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    running = bucketed.withColumn("_prev", F.max("review_time").over(w))
    joined = running.join(F.broadcast(carry), "_b")
    prev_max = F.greatest(F.col("_prev"), F.col("_carry"))
    watermark = (prev_max - F.lit(lateness_seconds)).cast("bigint")
    out = joined.select("id", "asin", "review_time", watermark.alias("watermark"))
    out = out.filter(F.col("review_time") < F.col("watermark"))
    return out.withColumn(
        "behind_seconds",
        (F.col("watermark") + F.lit(lateness_seconds) - F.col("review_time")).cast("bigint"))


# Reference SQL (DuckDB).
SCORABLE_REVIEWS_SQL = """
SELECT id, reason IS NULL AS scorable, reason FROM (
  SELECT id, CASE WHEN review_text IS NULL THEN 'text_null'
    WHEN NOT regexp_matches(review_text, '[^ \\t\\r\\n]') THEN 'text_blank'
    WHEN title IS NULL THEN 'title_null'
    WHEN NOT regexp_matches(title, '[^ \\t\\r\\n]') THEN 'title_blank' END AS reason
  FROM reviews)
"""

PAGE_REVIEWS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY asin ASC NULLS LAST, id ASC) AS rank, id, reviewer_name,
         review_text, title, review_time, asin, overall FROM reviews)
WHERE rank > 0 AND rank <= 2000
"""

LATE_REVIEWS_SQL = """
WITH r AS (
  SELECT id, asin, review_time,
         max(review_time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM reviews WHERE review_time IS NOT NULL)
SELECT id, asin, review_time, CAST(prev - 604800 AS BIGINT) AS watermark,
       CAST(prev - review_time AS BIGINT) AS behind_seconds
FROM r WHERE review_time < prev - 604800
"""


def row_count(df: DataFrame) -> DataFrame:
    """One row ``n``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def order_by_product(df: DataFrame, key: str = "asin") -> DataFrame:
    """Rows sorted by product key, nulls last (a distributed range sort)."""
    return df.orderBy(F.col(key).asc_nulls_last())
