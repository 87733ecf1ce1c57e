"""Product-level joins, means, nesting and running state.

Means are always aggregated before any join with product rows: the partial
(map-side) aggregation collapses a hot product to one row per task before the
shuffle, so a product holding a large share of reviews costs nothing extra.
Joins with product rows leave the choice to Spark: it broadcasts the product
side if its size in bytes allows that, and else splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def join_reviews_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Every review whose asin equals a product id, plus ``product_title`` and
    ``product_description``; reviews of unknown or null products are dropped."""
    dim = products.select(F.col("id").alias("_pid"), F.col("title").alias("product_title"),
                          F.col("description").alias("product_description"))
    joined = reviews.join(dim, reviews["asin"] == dim["_pid"], "inner")
    return joined.select(*reviews.columns, "product_title", "product_description")


def mean_by_product(scored: DataFrame, key: str = "asin", score: str = "polarity") -> DataFrame:
    """``key, score_sum, score_count, polarity_avg`` over non-null scores and keys."""
    s = scored.filter(F.col(score).isNotNull() & F.col(key).isNotNull())
    agg = s.groupBy(key).agg(F.sum(score).alias("score_sum"),
                             F.count(F.lit(1)).alias("score_count"))
    return agg.withColumn("polarity_avg", F.col("score_sum") / F.col("score_count"))


def product_scores(scored: DataFrame, products: DataFrame) -> DataFrame:
    """``id, description, title, polarity_avg`` for products with a scored review, by id.

    Means are computed first (one row per product), then joined to products.
    ``score_count`` is kept for callers that filter on support.
    """
    means = mean_by_product(scored).select(F.col("asin").alias("id"), "polarity_avg",
                                           "score_count")
    prods = products.select("id", "description", "title")
    joined = means.join(prods, "id", "inner")
    return joined.select("id", "description", "title", "polarity_avg", "score_count") \
        .orderBy("id")


def attach_product_average(product_docs: DataFrame, means: DataFrame,
                           key: str = "asin", out_col: str = "score_average") -> DataFrame:
    """Every product document with a mean, plus ``out_col``; others are dropped."""
    m = means.select(F.col(key).alias("_k"), F.col("polarity_avg").alias(out_col))
    joined = product_docs.join(m, product_docs[key] == m["_k"], "inner")
    return joined.select(*product_docs.columns, out_col)


def reviews_by_product(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row per reviewed product with its reviews nested in id order.

    The list holds every matching review. Its size is that of the product's
    review set, so a very hot product yields a very large row; use the
    chunked form in :func:`reviews_by_product_chunks` where rows must stay
    bounded.
    """
    r = reviews.select("asin", F.struct("id", "reviewer_name", "review_text", "title",
                                        "overall").alias("r"))
    nested = r.filter(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.sort_array(F.collect_list("r")).alias("reviews"))
    prods = products.select("id", "title", "description")
    return prods.join(nested, prods["id"] == nested["asin"], "inner").select(
        "id", "title", "description", "reviews")


def reviews_by_product_chunks(reviews: DataFrame, products: DataFrame,
                              id_span: int = 1_000, most_reviews: int = 10_000) -> DataFrame:
    """Like :func:`reviews_by_product` but with bounded lists.

    A list holds at most ``most_reviews`` reviews (ids are unique), so no task
    sees a whole hot product. Reviews are counted per product and range of
    ``id_span`` ids; running sums of the counts number the chunks. Rows are
    ``id, title, description, chunk, reviews``; a product's chunks in chunk
    order concatenate to its full id-ordered list.
    """
    id_span = min(id_span, most_reviews)
    r = reviews.filter(F.col("asin").isNotNull()).select(
        "asin", F.floor(F.col("id") / id_span).cast("bigint").alias("_range"),
        F.struct("id", "reviewer_name", "review_text", "title", "overall").alias("r"))
    counts = r.groupBy("asin", "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("asin").orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    # The last range of a chunk may reach beyond the sum by all but one of its reviews.
    chunks = counts.select(
        F.col("asin").alias("_a"), F.col("_range").alias("_k"),
        F.floor(before / (most_reviews - id_span + 1)).cast("bigint").alias("chunk"))
    r = r.join(chunks, (r["asin"] == chunks["_a"]) & r["_range"].eqNullSafe(chunks["_k"]))
    nested = r.groupBy("asin", "chunk").agg(F.sort_array(F.collect_list("r")).alias("reviews"))
    prods = products.select("id", "title", "description")
    return prods.join(nested, prods["id"] == nested["asin"], "inner").select(
        "id", "title", "description", "chunk", "reviews")


def merge_running_average(state: DataFrame, batch: DataFrame, key: str = "asin",
                          score: str = "polarity") -> DataFrame:
    """Fold a batch of scores into ``key, score_sum, score_count, polarity_avg`` state.

    The batch is aggregated first, so the merge shuffles one row per product
    and task. Not idempotent: apply each batch once.
    """
    inc = mean_by_product(batch, key, score).select(key, "score_sum", "score_count")
    return merge_state(state, inc, key)


def merge_state(state: DataFrame, increments: DataFrame, key: str = "asin") -> DataFrame:
    """Add per-key ``score_sum, score_count`` increments to the state."""
    both = state.select(key, "score_sum", "score_count").unionByName(
        increments.select(key, "score_sum", "score_count"))
    merged = both.groupBy(key).agg(F.sum("score_sum").alias("score_sum"),
                                   F.sum("score_count").cast("bigint").alias("score_count"))
    return merged.withColumn("polarity_avg", F.col("score_sum") / F.col("score_count"))


def upsert_product_scores(target: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """New product-score table: inserts new ids, replaces only the mean on a match.

    Ids only in ``target`` keep their row unchanged; ids only in ``updates``
    are inserted as given; on a match title and description stay as stored
    and ``polarity_avg`` takes the update. Applying the same updates twice
    gives the same table.
    """
    t = target.select(key, "title", "description", "polarity_avg", F.lit(True).alias("_t"))
    u = updates.select(F.col(key), F.col("title").alias("_ut"),
                       F.col("description").alias("_ud"),
                       F.col("polarity_avg").alias("_up"), F.lit(True).alias("_u"))
    j = t.join(u, key, "full")
    in_t = F.coalesce("_t", F.lit(False))
    in_u = F.coalesce("_u", F.lit(False))
    return j.select(
        key,
        F.when(in_t, F.col("title")).otherwise(F.col("_ut")).alias("title"),
        F.when(in_t, F.col("description")).otherwise(F.col("_ud")).alias("description"),
        F.when(in_u, F.col("_up")).otherwise(F.col("polarity_avg")).alias("polarity_avg"),
    )


def unreviewed_products(reviews: DataFrame, products: DataFrame, scorable: Column) -> DataFrame:
    """Products with no scorable review: ``id, title, n_reviews`` (0 if none)."""
    per = reviews.filter(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.max(scorable.cast("int")).alias("_any_scorable"))
    prods = products.select("id", "title")
    j = prods.join(per, prods["id"] == per["asin"], "left")
    return j.filter(F.coalesce("_any_scorable", F.lit(0)) == 0).select(
        "id", "title", F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"))


def product_score_changes(prior: DataFrame, fresh: DataFrame) -> DataFrame:
    """Old against new mean per id, with delta and status new / gone / kept."""
    old = prior.select("id", F.when(F.isnan("polarity_avg"), None)
                       .otherwise(F.col("polarity_avg")).alias("old_avg"),
                       F.lit(True).alias("_o"))
    new = fresh.select("id", F.col("polarity_avg").alias("new_avg"), F.lit(True).alias("_n"))
    j = old.join(new, "id", "full")
    status = (F.when(F.col("_o").isNull(), F.lit("new"))
              .when(F.col("_n").isNull(), F.lit("gone")).otherwise(F.lit("kept")))
    return j.select("id", "old_avg", "new_avg", (F.col("new_avg") - F.col("old_avg")).alias("delta"),
                    status.alias("status"))


def top_products_by_sentiment(scores: DataFrame, min_reviews: int = 10, k: int = 10) -> DataFrame:
    """The ``k`` highest and ``k`` lowest mean polarities among products with
    at least ``min_reviews`` scored reviews; ties by id."""
    q = scores.filter(F.col("score_count") >= min_reviews).select(
        "id", "title", F.col("score_count").alias("n"), "polarity_avg")
    top = q.orderBy(F.desc("polarity_avg"), "id").limit(k)
    bottom = q.orderBy(F.asc("polarity_avg"), "id").limit(k)
    wt = Window.orderBy(F.desc("polarity_avg"), "id")
    wb = Window.orderBy(F.asc("polarity_avg"), "id")
    return top.select(F.lit("top").alias("side"), F.row_number().over(wt).alias("rank"),
                      "id", "title", "n", "polarity_avg").unionByName(
        bottom.select(F.lit("bottom").alias("side"), F.row_number().over(wb).alias("rank"),
                      "id", "title", "n", "polarity_avg"))


# Reference SQL (DuckDB).
JOIN_REVIEWS_PRODUCTS_SQL = """
SELECT r.id, r.reviewer_name, r.review_text, r.title, r.review_time, r.asin, r.overall,
       p.title AS product_title, p.description AS product_description
FROM reviews r JOIN products p ON r.asin = p.id
"""

UNREVIEWED_PRODUCTS_SQL = """
SELECT p.id, p.title, CAST(count(r.id) AS BIGINT) AS n_reviews
FROM products p LEFT JOIN reviews r ON r.asin = p.id
GROUP BY p.id, p.title
HAVING coalesce(max(CASE WHEN regexp_matches(r.review_text, '[^ \\t\\r\\n]')
                          AND regexp_matches(r.title, '[^ \\t\\r\\n]') THEN 1 ELSE 0 END), 0) = 0
"""
