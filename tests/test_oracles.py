"""Spark results against the reference SQL run in DuckDB, on two data folders."""

import math
import os

import duckdb
import pytest

from revscore.oracles import ORACLE_SQL
from revscore.plans import folder_queries as Q

TABLES = ["reviews", "products", "prior_product_scores", "review_docs", "product_docs",
          "lexicon_lines", "emoticon_lines", "modifier_lines", "slang_lines", "negation_lines"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return d, con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, folder, name):
    d, con = folder
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(ORACLE_SQL[name]).fetchall()),
                  key=_key)
    df = getattr(Q, name)(spark, d)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert len(got) == len(want)
    assert got == want
