"""Writing results as ordinary tables that any reader can open.

A job writes each table, or each part of a table, under a hidden name next to
its place and moves the finished folder there. So whatever is at a path is
whole: a stopped write leaves nothing that readers see, and a job started again
with the same output folder reads finished parts back and does the rest. A part
is a partition folder such as ``page=12``, and plain ``spark.read`` finds all
parts. The file system must move a folder in one step, as HDFS does. Nothing is
ever deleted here.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    """Spark's file system for ``path``, and its kind of path."""
    make = spark._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark._jsc.hadoopConfiguration()), make


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    files, make = _file_system(spark, path)
    return files.exists(make(path))


def make_folder(spark: SparkSession, path: str) -> None:
    files, make = _file_system(spark, path)
    files.mkdirs(make(path))


def _hidden(path: str, what: str) -> str:
    """A new name beside ``path`` that readers of the folder above skip."""
    return f"{path.rstrip('/').rpartition('/')[0]}/_{what}-{uuid.uuid4().hex}"


def _move(spark: SparkSession, source: str, target: str) -> None:
    files, make = _file_system(spark, target)
    files.mkdirs(make(target).getParent())
    if not files.rename(make(source), make(target)):
        raise OSError(f"cannot move {source} to {target}")


def _write_hidden(df: DataFrame, path: str, fmt: str, partition_by: Sequence[str]) -> str:
    draft = _hidden(path, "unfinished")
    df.write.format(fmt).partitionBy(*partition_by).save(draft)
    return draft


def write_once(df: DataFrame, path: str, fmt: str = "parquet",
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` unless that was finished before, and return what is stored.

    Give a new folder for new input.
    """
    spark = df.sparkSession
    if not is_written(spark, path):
        _move(spark, _write_hidden(df, path, fmt, partition_by), path)
    return spark.read.format(fmt).schema(df.schema).load(path)


def draft_parts(df: DataFrame, path: str, column: str) -> str:
    """Write one part per value of ``column``, hidden beside ``path``, for :func:`publish_part`."""
    return _write_hidden(df.repartition(column), path, "parquet", [column])


def publish_part(spark: SparkSession, draft: str, path: str, part: str) -> None:
    """Move ``part`` of a draft under ``path`` unless that was done before.

    A part without rows becomes an empty folder.
    """
    if is_written(spark, f"{path}/{part}"):
        return
    if is_written(spark, f"{draft}/{part}"):
        _move(spark, f"{draft}/{part}", f"{path}/{part}")
    else:
        make_folder(spark, f"{path}/{part}")


def replace_table(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Put ``df`` in the place of the table at ``path``, whole, and return what is stored.

    Readers see the old table until the new one is complete. The old one is not
    deleted but kept beside it as ``_replaced-...``, which readers skip.
    """
    spark = df.sparkSession
    draft = _write_hidden(df, path, fmt, partition_by)
    if is_written(spark, path):
        _move(spark, path, _hidden(path, "replaced"))
    _move(spark, draft, path)
    return spark.read.format(fmt).schema(df.schema).load(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               column_types: str | None = None, batch_size: int = 2000,
               **options: str) -> None:
    """Write rows to a database table in batches, with declared column types.

    Null strings are written as SQL nulls.
    """
    w = (df.write.format("jdbc").option("url", url).option("dbtable", table)
         .option("batchsize", batch_size))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.options(**options).mode(mode).save()


def write_documents(df: DataFrame, target: str, fmt: str = "json", mode: str = "append",
                    **options: str) -> None:
    """Write documents to a collection: JSON lines by default, or a document-store
    connector format. Options such as a majority write concern pass through."""
    w = df.write.format(fmt).options(**options).mode(mode)
    w.save(target) if target else w.save()
