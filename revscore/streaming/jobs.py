"""Structured Streaming jobs over a growing folder of review files.

The scorer uses sentence windows, which streaming plans cannot run, so each
micro-batch is scored inside ``foreachBatch`` and becomes one partition of the
scored table; a batch replayed after a restart is not written again. Running
means and monthly figures are Spark's own streaming aggregations over that
table, with Spark's state store and watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revscore.functions.review import utc_date
from revscore.operators.scoring import score_reviews
from revscore.sources.reviews import REVIEW_TABLE_SCHEMA, distinct_documents
from revscore.sources.sinks import make_folder, write_once
from revscore.sources.wordlists import WordLists

SCORED_SCHEMA = T.StructType([*REVIEW_TABLE_SCHEMA.fields, T.StructField("polarity", T.DoubleType())])


def file_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files at ``source``, a folder or a single file."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(f"{source[:-1]}[{source[-1]}]")  # as a pattern, a file may be named too


def review_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """New review files at ``source``, with the declared schema."""
    return file_stream(spark, source, REVIEW_TABLE_SCHEMA, files_per_batch)


def _run(stream: DataFrame, path: str, rows=lambda batch: batch, mode: str = "append",
         available_now: bool = True) -> None:
    """Write ``rows(batch)`` of each micro-batch to its partition of ``path``.

    Unless all available input is to be handled at once, the query goes on in the
    background, where ``spark.streams.active`` has it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_once(rows(batch), f"{path}/batch={batch_id}")

    make_folder(stream.sparkSession, path)  # another stream may follow it from the start
    q = (stream.writeStream.queryName(path).foreachBatch(handle).outputMode(mode)
         .option("checkpointLocation", f"{path}-checkpoint"))
    if available_now:
        q.trigger(availableNow=True).start().awaitTermination()
    else:
        q.start()


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    batches = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    return spark.read.schema(batches).parquet(path)


def _scored_stream(spark: SparkSession, stream: DataFrame, words: WordLists, out_root: str,
                   available_now: bool) -> DataFrame:
    """Score the stream into ``<out_root>/scored`` and follow that table as a stream."""
    _run(stream, f"{out_root}/scored", lambda batch: score_reviews(batch, words),
         available_now=available_now)
    return (spark.readStream.schema(SCORED_SCHEMA).option("recursiveFileLookup", "true")
            .parquet(f"{out_root}/scored"))


def streaming_review_scoring(spark: SparkSession, stream: DataFrame, words: WordLists,
                             out_root: str, available_now: bool = True) -> DataFrame:
    """Score each arriving batch and append it, with polarity, to ``<out_root>/scored``.

    Returns the table; late rows are scored like any other.
    """
    _run(stream, f"{out_root}/scored", lambda batch: score_reviews(batch, words),
         available_now=available_now)
    return _stored(spark, f"{out_root}/scored", SCORED_SCHEMA).drop("batch")


def streaming_product_means(spark: SparkSession, stream: DataFrame, words: WordLists,
                            out_root: str, available_now: bool = True) -> DataFrame:
    """Keep per-product (sum, count, mean) of polarity up to date batch by batch.

    Each batch adds the products it changed to ``<out_root>/means``. Returns
    the latest row of every product.
    """
    scored = _scored_stream(spark, stream, words, out_root, available_now)
    means = (scored.where("asin is not null and polarity is not null").groupBy("asin")
             .agg(F.sum("polarity").alias("score_sum"), F.count("*").alias("score_count"))
             .withColumn("polarity_avg", F.col("score_sum") / F.col("score_count")))
    _run(means, f"{out_root}/means", mode="update", available_now=available_now)
    latest = F.max_by(F.struct("score_sum", "score_count", "polarity_avg"), "batch").alias("latest")
    return (_stored(spark, f"{out_root}/means", means.schema).groupBy("asin").agg(latest)
            .select("asin", "latest.*"))


def streaming_monthly_sentiment(spark: SparkSession, stream: DataFrame, words: WordLists,
                                out_root: str, delay: str = "401 days",
                                available_now: bool = True) -> DataFrame:
    """Monthly per-product sentiment over event time, closing months behind a watermark.

    Days are summed per product and written to ``<out_root>/days`` once the
    watermark, the latest review time less ``delay``, has passed them. Reviews
    later than ``delay`` are not counted. Returns ``asin, month, n,
    mean_stars, n_scored, mean_polarity`` for every month (UTC) that lies
    wholly behind the watermark.
    """
    scored = _scored_stream(spark, stream, words, out_root, available_now)
    days = (scored.where("asin is not null").withColumn("at", F.timestamp_seconds("review_time"))
            .withWatermark("at", delay).groupBy("asin", F.window("at", "1 day").alias("day"))
            .agg(F.count("*").alias("n"), F.sum("overall").alias("stars"),
                 F.count("overall").alias("n_stars"), F.sum("polarity").alias("score"),
                 F.count("polarity").alias("n_scored"))
            .withColumn("day", utc_date(F.unix_timestamp("day.start"))))
    _run(days, f"{out_root}/days", available_now=available_now)
    closed = _stored(spark, f"{out_root}/days", days.schema).withColumn("month", F.trunc("day", "month"))
    last = closed.agg(F.trunc(F.date_add(F.max("day"), 1), "month").alias("open_month"))
    return (closed.join(F.broadcast(last), F.col("month") < F.col("open_month"))
            .groupBy("asin", "month").agg(
                F.sum("n").alias("n"), (F.sum("stars") / F.sum("n_stars")).alias("mean_stars"),
                F.sum("n_scored").alias("n_scored"),
                (F.sum("score") / F.sum("n_scored")).alias("mean_polarity")))


PERIOD = 30 * 86400  # seconds of document time per folder


def document_intake(spark: SparkSession, stream: DataFrame, out_root: str, delay: int = 7 * 86400,
                    key: str = "_id", time: str = "unixReviewTime") -> DataFrame:
    """Take in documents from a stream that repeats some of them, and keep each once.

    ``<out_root>/documents`` gets one part per micro-batch, in folders by period of
    ``time``. The keys of documents not more than ``delay`` seconds older than the latest
    one seen are remembered in ``<out_root>/recent``, and a batch is compared with them.
    Only documents that are older, or have no time, may have been forgotten. They are
    looked up among the stored documents of their own periods, where a copy would be. So
    what is remembered is bounded by the delay, and the result doesn't depend on it.

    Each part is moved into place when it is whole, and a batch that is repeated
    after a stop finds its part there. Returns the table without the folder columns.
    """
    documents, recent = f"{out_root}/documents", f"{out_root}/recent"
    stored_as = T.StructType([*stream.schema.fields, T.StructField("period", T.IntegerType()),
                              T.StructField("batch", T.LongType())])
    remembered_as = T.StructType([T.StructField(key, T.StringType()), T.StructField("at", T.LongType())])
    make_folder(spark, documents)

    def stored() -> DataFrame:
        return spark.read.schema(stored_as).parquet(documents)

    def handle(batch: DataFrame, number: int) -> None:
        rows = distinct_documents(batch, key).withColumn(
            "period", F.floor(F.col(time) / PERIOD).cast("int"))
        rows = rows.select(*stream.columns, "period")
        if number > 0:
            before = spark.read.schema(remembered_as).parquet(f"{recent}/after={number - 1}")
            rows = rows.join(before.select(key), key, "left_anti")
            latest = before.agg(F.max("at")).first()[0]
            late = F.lit(True) if latest is None else F.coalesce(F.col(time) < latest - delay, F.lit(True))
            periods = [r.period for r in rows.where(late).select("period").distinct().collect()]
            if periods:
                there = F.col("period").isin([p for p in periods if p is not None])
                there = there | F.col("period").isNull() if None in periods else there
                known = stored().where(there & (F.col("batch") < number)).select(key)
                rows = rows.join(known, key, "left_anti")
        new = write_once(rows.select(*stream.columns, "period").hint("rebalance", "period"),
                         f"{documents}/batch={number}", partition_by=["period"])
        seen = new.select(key, F.col(time).cast("long").alias("at"))
        seen = seen.union(before) if number > 0 else seen
        latest = seen.agg(F.max("at")).first()[0]
        write_once(seen.where(F.col("at") >= (latest or 0) - delay), f"{recent}/after={number}")

    (stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return stored().select(*stream.columns)
