"""An exact histogram of document lengths in tokens, and what it answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def length_histogram(encoded: DataFrame) -> DataFrame:
    """What each context limit keeps of a corpus, from rows with ``ids`` (32-bit integers).

    One row per length that occurs: ``n_tokens``, ``n_docs`` of that length,
    ``docs_over`` (longer ones), ``share_within`` (of documents that fit, so the
    quantile at this length), ``tokens_kept`` if every document is cut at this
    length, and ``tokens_total`` of the corpus. Null ids count as length 0.
    The table has no more rows than the longest document has tokens.
    """
    length = F.coalesce(F.floor(F.octet_length("ids") / 4), F.lit(0))
    counts = encoded.groupBy(length.alias("n_tokens")).agg(F.count("*").alias("n_docs"))
    order = Window.orderBy("n_tokens")
    through = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_docs")
    docs_over = F.sum("n_docs").over(every) - F.sum("n_docs").over(through)
    return counts.select(
        "n_tokens", "n_docs", docs_over.alias("docs_over"),
        (1 - docs_over / F.sum("n_docs").over(every)).alias("share_within"),
        (F.sum(tokens).over(through) + docs_over * F.col("n_tokens")).alias("tokens_kept"),
        F.sum(tokens).over(every).alias("tokens_total"))


def tokens_within(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """(context, tokens): the corpus' tokens when every document is cut at each of ``limits``."""
    contexts = histogram.sparkSession.createDataFrame([(n,) for n in limits], "context long")
    return (histogram.select("n_tokens", "n_docs").crossJoin(F.broadcast(contexts))
            .groupBy("context").agg(F.sum(F.least("n_tokens", "context") * F.col("n_docs"))
                                    .alias("tokens")))
