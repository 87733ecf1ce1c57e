"""Running figures per product in time order, without a task per product.

Rows are cut into ranges of (product, time), so a product with very many reviews
spreads over many tasks. Each range works out its own running figures. What earlier
ranges add is carried along: a range begins in the middle of one product at most, so
there are no more such carried rows than ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscore.session import job_location, materialize
from revscore.sources.sinks import write_once


def in_ranges(df: DataFrame, key: str, time: str, ranges: int | None = None) -> DataFrame:
    """``df`` cut into ranges of (key, time), numbered in ``_range``; equal times stay together."""
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, key, time).withColumn("_range", F.spark_partition_id()))


def carried(ranged: DataFrame, key: str, **figures: tuple[Column, Column]) -> DataFrame:
    """``ranged`` with figures over all earlier ranges of the same key, null where there are none.

    A figure is given as (aggregate within a range, aggregate of these over ranges).
    """
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.groupBy("_range", key).agg(*(a.alias(f"_{name}") for name, (a, _) in figures.items()))
    carry = within.select("_range", key, F.count("*").over(before).alias("_earlier"),
                          *(over.over(before).alias(name) for name, (_, over) in figures.items()))
    carry = carry.where("_earlier > 0").drop("_earlier")
    return ranged.join(F.broadcast(carry), ["_range", key], "left")


def stars_before_review(reviews: DataFrame, ranges: int | None = None) -> DataFrame:
    """(id, asin, review_time, overall, n_before, stars_before) of every review.

    Number and mean of the stars that the product had before the second in which
    the review was written. Both are null without a product or a time, and the
    mean also if there are none.
    """
    rows = reviews.select("id", "asin", "review_time", "overall")
    placed = F.col("asin").isNotNull() & F.col("review_time").isNotNull()
    ranged = carried(in_ranges(rows.where(placed), "asin", "review_time", ranges), "asin",
                     n=(F.count("overall"), F.sum("_n")), total=(F.sum("overall"), F.sum("_total")))
    before = (Window.partitionBy("_range", "asin").orderBy("review_time")
              .rangeBetween(Window.unboundedPreceding, -1))
    n = (F.count("overall").over(before) + F.coalesce("n", F.lit(0))).cast("bigint")
    total = F.coalesce(F.sum("overall").over(before), F.lit(0.0)) + F.coalesce("total", F.lit(0.0))
    known = ranged.select(*rows.columns, n.alias("n_before"), total.alias("total")).select(
        *rows.columns, "n_before", F.when(F.col("n_before") > 0, F.col("total") / F.col("n_before"))
        .alias("stars_before"))
    return known.union(rows.where(~placed).select("*", F.lit(None).cast("bigint"), F.lit(None).cast("double")))


def review_bursts(scored: DataFrame, part: int = 10, least: int = 4, ranges: int | None = None) -> DataFrame:
    """Runs of at least ``least`` reviews of a product that follow each other unusually fast.

    Neighbours are close if the time between them is at most one ``part``-th of the
    product's average. Columns: asin, first_time, last_time, n_reviews, mean_polarity
    of the run and other_polarity of all other reviews of the product, also of those
    without a time.
    """
    # Stored, as three passes read these rows, and scoring them costs far more than the passes.
    rows = write_once(scored.where(F.col("asin").isNotNull()).select("asin", "review_time", "polarity"),
                      job_location(scored.sparkSession, "review_bursts"))
    products = rows.groupBy("asin").agg(
        F.count("review_time").alias("count"), F.min("review_time").cast("bigint").alias("first"),
        F.max("review_time").cast("bigint").alias("last"), F.sum("polarity").alias("all_sum"),
        F.count("polarity").alias("all_n"))
    ranged = in_ranges(rows.where(F.col("review_time").isNotNull()), "asin", "review_time", ranges)
    ranged = carried(ranged, "asin", latest=(F.max("review_time"), F.max("_latest")))
    # Products with a single review have no neighbours, and leaving them out keeps the join small.
    ranged = ranged.join(products.where(F.col("count") >= least), "asin")
    own = Window.partitionBy("_range", "asin").orderBy("review_time")
    previous = F.coalesce(F.lag("review_time").over(own), F.col("latest"))
    close = part * (F.col("review_time") - F.col("previous")).cast("bigint") * (
        F.col("count") - 1) <= F.col("last") - F.col("first")
    begun = ranged.withColumn("previous", previous).withColumn(
        "begin", F.when(F.coalesce(~close, F.lit(True)), F.col("review_time"))).drop("latest")
    begun = carried(begun, "asin", open=(F.max("begin"), F.max("_open")))
    run = F.coalesce(F.max("begin").over(own), F.col("open"))
    runs = begun.withColumn("first_time", run).groupBy("asin", "first_time").agg(
        F.max("review_time").alias("last_time"), F.count("*").alias("n_reviews"),
        F.sum("polarity").alias("sum"), F.count("polarity").alias("n"),
        F.max("all_sum").alias("all_sum"), F.max("all_n").alias("all_n"))
    others = F.col("all_n") - F.col("n")
    return runs.where(F.col("n_reviews") >= least).select(
        "asin", "first_time", "last_time", "n_reviews",
        F.when(F.col("n") > 0, F.col("sum") / F.col("n")).alias("mean_polarity"),
        F.when(others > 0, (F.col("all_sum") - F.coalesce("sum", F.lit(0.0))) / others).alias("other_polarity"))
