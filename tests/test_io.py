"""Round trips through the sources and sinks."""

import os
import tempfile

from pyspark.sql import functions as F

from revscore import catalog
from revscore.operators.scoring import score_reviews
from revscore.sources.reviews import (REVIEW_TABLE_SCHEMA, conform_reviews, read_documents,
                                      read_jdbc)
from revscore.sources.sinks import write_documents, write_jdbc
from revscore.sources.wordlists import WordLists, load_valences, read_lines

# Derby runs inside the test's own JVM; the database lives in memory only.
DERBY = "jdbc:derby:memory:revscore_test;create=true"
# Derby binds null strings as CLOB, so string columns keep the dialect's CLOB type.
TYPES = "id BIGINT, review_time INTEGER, overall DOUBLE, polarity DOUBLE"


def test_jdbc_round_trip_keeps_nulls_and_types(spark, sf0001):
    scored = score_reviews(catalog.table(spark, sf0001, "reviews"), catalog.word_lists(spark, sf0001))
    write_jdbc(scored, DERBY, "scored_reviews", mode="overwrite", batch_size=100,
               column_types=TYPES)
    write_jdbc(scored, DERBY, "scored_reviews", mode="overwrite", batch_size=100,
               column_types=TYPES)
    lo, hi = scored.agg(F.min("id"), F.max("id")).first()
    back = read_jdbc(spark, DERBY, "scored_reviews", "id", lo, hi + 1, 4)
    assert back.rdd.getNumPartitions() == 4
    conformed = conform_reviews(back)
    assert conformed.schema["review_time"].dataType == REVIEW_TABLE_SCHEMA["review_time"].dataType
    a = sorted(map(tuple, scored.collect()))
    b = sorted(map(tuple, back.select(*scored.columns).collect()))
    assert len(a) == len(b) == len({r[0] for r in b})
    assert a == b
    assert not [r for r in b if "null" in (r[2], r[3])]


def test_word_list_files_load_like_tables(spark):
    d = tempfile.mkdtemp(prefix="revscore-lists-")
    path = os.path.join(d, "lexicon.txt")
    with open(path, "w", encoding="utf-8") as f:  # a made-up word list for the test
        f.write("good\t2.0\t0.5\t[1, 2]\nbad\t-2.5\ngood\t1.5\n\nno tab here\n")
    lines = read_lines(spark, path)
    assert [tuple(r) for r in lines.orderBy("line_no").collect()][:2] == [
        (1, "good\t2.0\t0.5\t[1, 2]"), (2, "bad\t-2.5")]
    assert {r.token: r.valence for r in load_valences(lines).collect()} == {"good": 1.5, "bad": -2.5}
    assert isinstance(WordLists, type)


def test_documents_round_trip_nested_fields(spark, sf0001):
    docs = catalog.table(spark, sf0001, "review_docs")
    target = os.path.join(tempfile.mkdtemp(prefix="revscore-docs-"), "scores")
    write_documents(docs, target, fmt="json")
    back = read_documents(spark, target, schema=docs.schema)
    assert sorted(map(repr, docs.collect())) == sorted(map(repr, back.collect()))
