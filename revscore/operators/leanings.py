"""Product scores with the habitual harshness or generosity of reviewers taken out.

Every product gets a level and every reviewer a leaning, so that their sum comes as
close as possible to the scores, with a penalty on large leanings. The product
levels follow from the leanings, which leaves one linear equation per reviewer.
Conjugate gradients solve them: each step sends the current direction from reviewers
to their products and back, as two joins and two sums over the table of
(product, reviewer) pairs. Only a few totals per step reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscore.session import job_location
from revscore.sources.sinks import write_once

#: Tables of (key, number) with up to so many rows are broadcast: some 50 MB.
MOST_BROADCAST = 1_000_000


def _staged(df: DataFrame) -> DataFrame:
    return write_once(df, job_location(df.sparkSession, "leanings"))


def _keyed(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= MOST_BROADCAST else df


def _through_products(pairs: DataFrame, values: DataFrame, sizes: DataFrame) -> DataFrame:
    """(reviewer, sent): each reviewer's sum, over documents, of the mean value at their products."""
    means = (pairs.join(values, "reviewer").groupBy("product").agg(F.sum(F.col("n") * F.col("value")).alias("s"))
             .join(sizes, "product").select("product", (F.col("s") / F.col("size")).alias("mean")))
    return pairs.join(_keyed(_staged(means)), "product").groupBy("reviewer").agg(
        F.sum(F.col("n") * F.col("mean")).alias("sent"))


def reviewer_leanings(pairs: DataFrame, penalty: float = 5.0, tolerance: float = 1e-5,
                      max_steps: int = 500) -> DataFrame:
    """(reviewer, n, leaning) from (product, reviewer, n, total): documents and their summed scores.

    No leaning is further than ``tolerance`` from the exact solution: the
    remaining error is at most the length of the residual over the penalty.
    """
    products = _staged(pairs.groupBy("product").agg(F.sum("n").alias("size"), F.sum("total").alias("total")))
    sizes, means = products.select("product", "size"), products.select(
        "product", (F.col("total") / F.col("size")).alias("mean"))
    own = (pairs.join(_keyed(means), "product").groupBy("reviewer")
           .agg(F.sum("n").alias("n"), F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("residual")))
    weight = F.col("n") + penalty
    state = _staged(own.select("reviewer", "n", F.lit(0.0).alias("leaning"), "residual",
                               (F.col("residual") / weight).alias("value")))
    for _ in range(max_steps):
        sent = _through_products(pairs, _keyed(state.select("reviewer", "value")), sizes)
        state = _staged(state.join(sent, "reviewer").withColumn(
            "image", weight * F.col("value") - F.col("sent")).drop("sent"))
        r, image = F.col("residual"), F.col("image")
        t = state.agg(F.sum(r * r / weight).alias("rr"), F.sum(r * image / weight).alias("ri"),
                      F.sum(image * image / weight).alias("ii"), F.sum(r * r).alias("left"),
                      F.sum(F.col("value") * image).alias("curve")).first()
        if not t.left or t.left ** 0.5 <= tolerance * penalty:
            break
        step = t.rr / t.curve
        after = max(0.0, t.rr - 2 * step * t.ri + step * step * t.ii)
        rest = r - step * image
        state = state.select("reviewer", "n", (F.col("leaning") + step * F.col("value")).alias("leaning"),
                             rest.alias("residual"),
                             (rest / weight + after / t.rr * F.col("value")).alias("value"))
    return state.select("reviewer", "n", "leaning")


def adjusted_scores(scored: DataFrame, target: str, product: str = "asin", reviewer: str = "reviewerID",
                    score: str = "score", penalty: float = 5.0) -> DataFrame:
    """(product, n, mean_score, adjusted_score); the leanings are written to the table ``target``.

    Rows without a product, a reviewer or a score are left out. The adjusted score
    is the mean score less the mean leaning of those who gave it.
    """
    pairs = _staged(scored.where(F.col(score).isNotNull()).select(
        F.col(product).alias("product"), F.col(reviewer).alias("reviewer"), score).dropna()
        .groupBy("product", "reviewer").agg(F.count("*").alias("n"), F.sum(score).alias("total")))
    leanings = write_once(reviewer_leanings(pairs, penalty), target)
    return (pairs.join(_keyed(leanings.select("reviewer", "leaning")), "reviewer").groupBy("product")
            .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_score"),
                 (F.sum(F.col("total") - F.col("n") * F.col("leaning")) / F.sum("n")).alias("adjusted_score"))
            .withColumnRenamed("product", product))
