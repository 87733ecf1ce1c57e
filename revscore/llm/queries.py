"""The operators of this package over a data folder, as functions of (spark, data_dir)."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscore.catalog import table
from revscore.llm import encoding, language, page_text, token_shards
from revscore.llm.batches import stored
from revscore.llm.count_trees import source_divergence
from revscore.llm.near_copies import near_copy_classes
from revscore.llm.overlaps import benchmark_overlaps
from revscore.llm.personal_data import KINDS, find_personal_data, train_detector
from revscore.llm.repeats import remove_repeats
from revscore.llm.token_lengths import length_histogram
from revscore.llm.vector_codes import encode_vectors, fit_codebooks
from revscore.session import work_root


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: token count and digests of ids and decoded text."""
    docs, tokenizer = table(spark, data_dir, "documents"), encoding.word_tokenizer_file()
    encoded = encoding.encode(docs, tokenizer, encoding.build_lexicon(docs, tokenizer))
    return encoding.decode(encoded, tokenizer).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-copies that each document belongs to."""
    return near_copy_classes(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return benchmark_overlaps(table(spark, data_dir, "documents"),
                              table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the plain finds, all finds."""
    docs = table(spark, data_dir, "documents")
    found = find_personal_data(docs, train_detector(docs))

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as long)")
                    .alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined("found").cast("binary"), 256).alias("base_sha256"),
        joined("spans").alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of learning."""
    docs = table(spark, data_dir, "documents")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    predicted = language.predict(docs, language.learn_profiles(docs.where(part != 2)))
    return predicted.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"),
                            "lang_pred", "score")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token blocks and read them back: place, size and checksum of each."""
    path = f"{work_root(spark)}/{uuid.uuid4().hex}"
    token_shards.write_shards(table(spark, data_dir, "documents"), path,
                              encoding.word_tokenizer_file(), end_id=2)
    return token_shards.read_documents(spark.read.parquet(path)).select(
        F.col("key").alias("doc_id"), "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents and tokens every context limit keeps."""
    return length_histogram(encoding.encode(table(spark, data_dir, "documents"),
                                            encoding.word_tokenizer_file()))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages")
    found = page_text.main_texts(pages, page_text.train_page_model(pages))
    urls = pages.select("page_id", "url")
    return found.join(urls, "page_id").select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as a code of 8 bytes, with its error and that of all vectors of its label."""
    vectors = table(spark, data_dir, "embeddings")
    books = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = stored(encode_vectors(vectors, books))
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    if errors.count() <= 1_000_000:
        errors = F.broadcast(errors)
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_divergence(table(spark, data_dir, "documents"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without any passage of 400 bytes that occurs again."""
    kept = remove_repeats(table(spark, data_dir, "documents"), keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
