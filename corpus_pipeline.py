"""Prepares a corpus for training: a chain of stages from documents to token ids.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents. All stages but
the last keep the columns of ``documents``. Columns with the names used inside
a stage do no harm, and rows without an id are kept by every filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscore.catalog import table
from revscore.llm import encoding, language
from revscore.llm.batches import stored
from revscore.llm.near_copies import near_copy_classes
from revscore.llm.overlaps import benchmark_overlaps
from revscore.llm.personal_data import redact, train_detector

#: A text further than this from every language is not kept.
LEAST_LANGUAGE_SCORE = 0.2
#: A benchmark item of fewer words is a phrase that any document may hold.
LEAST_PASSAGE_WORDS = 8


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the documents whose id is in ``rejected``."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language: no letters at all, or n-grams unlike any profile."""
    found = language.predict(docs, language.learn_profiles(docs))
    return without(docs, found.where((F.col("lang_pred") == language.UNKNOWN)
                                     | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-copies.

    Ids are meant to be unique: rows that repeat this id all stay.
    """
    return without(docs, near_copy_classes(docs).where("doc_id != class_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, of ``LEAST_PASSAGE_WORDS`` or more."""
    found = benchmark_overlaps(docs, table(spark, data_dir, "benchmark"))
    return without(docs, found.where(F.col("words") >= LEAST_PASSAGE_WORDS))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    return redact(docs, train_detector(docs)).withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens): token ids as little-endian unsigned 32-bit integers."""
    tokenizer = encoding.word_tokenizer_file()
    encoded = encoding.encode(docs, tokenizer, encoding.build_lexicon(docs, tokenizer))
    return encoded.withColumn("n_tokens", F.floor(F.octet_length("ids") / 4))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
