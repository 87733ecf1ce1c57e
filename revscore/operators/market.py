"""Reports over products and their categories, and what product pages show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscore.operators.scoring import partition_by_id


def category_brand_sentiment(scored: DataFrame, product_docs: DataFrame) -> DataFrame:
    """Reviews, stars and scores overall, per category, and per brand within a category.

    A review counts once in every group that a document of its product belongs to.
    Reviews are summed per product first, so a product in many categories, or one with
    very many reviews, multiplies single rows only. Missing and empty categories are the
    category null, a missing brand is a brand of its own. ``scored`` has asin, overall
    and score.
    """
    sums = scored.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count("*").alias("n_reviews"), F.sum("overall").alias("stars"), F.count("overall").alias("n_stars"),
        F.sum("score").alias("score"), F.count("score").alias("n_scored"))
    none = F.lit(None).cast("string")
    groups = F.array(*(F.struct(F.lit(level).alias("level"), c.alias("category"), b.alias("brand"))
                       for level, c, b in (("all", none, none), ("category", F.col("category"), none),
                                           ("brand", F.col("category"), F.col("brand")))))
    members = (product_docs.select("asin", "brand", F.explode_outer("categories").alias("category"))
               .select("asin", F.inline(groups)).distinct())
    return sums.join(members, "asin").groupBy("level", "category", "brand").agg(
        F.count("*").alias("n_products"), F.sum("n_reviews").alias("n_reviews"),
        F.try_divide(F.sum("stars"), F.sum("n_stars")).alias("mean_stars"),
        F.sum("n_scored").alias("n_scored"),
        F.try_divide(F.sum("score"), F.sum("n_scored")).alias("mean_score"))


def product_page_highlights(scored: DataFrame, documents: DataFrame | None = None) -> DataFrame:
    """Per product the favourable and the critical review with the most helpful votes.

    Equals go to the later review, then to the smaller id. Reviews without votes,
    without a product, or with a score of 0 don't take part. ``scored`` has _id, asin,
    helpful, unixReviewTime and score. Reviews are compared without their texts; only the
    chosen ones fetch title and text from ``documents`` (by default ``scored``), where rows
    with the same _id are copies.
    """
    votes = F.get("helpful", F.lit(0))
    score = F.round("score", 9)
    side = F.when(score > 0, "favourable").when(score < 0, "critical")
    shown = scored.where(F.col("asin").isNotNull() & (votes > 0)).select(
        "asin", side.alias("side"), F.col("_id").alias("doc_id"), votes.alias("votes"), "score",
        "unixReviewTime")
    # The least of these rows has the most votes, then the latest time, then the smallest id.
    best = shown.where(F.col("side").isNotNull()).groupBy("asin", "side").agg(F.min(F.struct(
        (-F.col("votes")).alias("by_votes"), F.col("unixReviewTime").isNull().alias("undated"),
        (-F.col("unixReviewTime")).alias("by_time"), "doc_id", "votes", "score")).alias("best"))
    texts = partition_by_id((scored if documents is None else documents).select(
        F.col("_id").alias("doc_id"), F.col("summary").alias("title"), F.col("reviewText").alias("text")), "doc_id")
    fields = ("doc_id", "votes", "score", "title", "text")
    chosen = best.select("asin", "side", *(f"best.{c}" for c in fields[:3])).join(texts, "doc_id")
    return chosen.groupBy("asin", "side").agg(F.min(F.struct(*fields)).alias("one")).select("asin", "side", "one.*")


def sentiment_trend(monthly: DataFrame) -> DataFrame:
    """Per product the least-squares slope of monthly mean polarity over calendar months.

    ``monthly`` is the result of ``monthly_sentiment``; every month with a value weighs
    the same. The slope is null below two months, its standard error below three.
    Columns: asin, first_month, last_month, n_months, slope, slope_error.
    """
    x = (F.year("month") * 12 + F.month("month")).cast("double")
    points = monthly.where(F.col("mean_polarity").isNotNull()).select(
        "asin", "month", x.alias("x"), F.col("mean_polarity").alias("y"))
    # A product has as many points as the data have months, so they fit into one row.
    lines = points.groupBy("asin").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").alias("n_months"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"), (F.var_pop("x") * F.count("*")).alias("spread"),
        (F.covar_pop("x", "y") * F.count("*")).alias("common"), F.collect_list(F.struct("x", "y")).alias("points"))
    slope = F.when(F.col("n_months") >= 2, F.try_divide("common", "spread"))
    rest = F.aggregate("points", F.lit(0.0), lambda total, p: total + F.pow(
        p.y - F.col("my") - F.col("slope") * (p.x - F.col("mx")), F.lit(2.0)))
    error = F.when(F.col("n_months") >= 3, F.sqrt(rest / (F.col("n_months") - 2) / F.col("spread")))
    return lines.withColumn("slope", slope).select("asin", "first_month", "last_month", "n_months", "slope",
                                                   error.alias("slope_error"))
