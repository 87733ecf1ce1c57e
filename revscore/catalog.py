"""Locating the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revscore.sources.wordlists import WordLists

WORD_LIST_TABLES = ("lexicon_lines", "emoticon_lines", "modifier_lines", "slang_lines",
                    "negation_lines")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_lists(spark: SparkSession, data_dir: str) -> WordLists:
    """Parse the five word-list line tables of ``data_dir`` as they are now."""
    return WordLists.from_lines(*(table(spark, data_dir, t) for t in WORD_LIST_TABLES))
