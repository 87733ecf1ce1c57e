"""Fingerprints whose difference tells how alike two texts are.

Byte triplets of a text are hashed into buckets and counted. A bucket's
digit says in which quartile of all counts it lies. These digits and the
text's length on a logarithmic scale make up the fingerprint.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from revscore.llm.batches import map_columns, texts

BUCKETS = 256
#: Offsets of each triplet's bytes: neighbours, and two with a gap.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
#: Added for buckets that are 0 to 3 quartiles apart.
APART = np.array([0, 1, 3, 6])
#: Added for each step of length, at most ``MOST_LENGTH``.
LENGTH_STEP, MOST_LENGTH = 8, 64
MOST = BUCKETS * int(APART[-1]) + MOST_LENGTH


def fingerprint(text: str) -> str:
    """The digest of one text as hexadecimal digits: length first, then the buckets."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for number, (a, b, c) in enumerate(TRIPLETS, 1):
        n = len(data) - c
        if n > 0:
            h = ((data[a:n] if a else data[:n]) * np.uint32(0x9E3779B1) + data[b:b + n] * np.uint32(
                0x85EBCA6B) + data[c:c + n] * np.uint32(0xC2B2AE35)) * np.uint32(2 * number + 1)
            counts += np.bincount((h ^ h >> np.uint32(15)) * np.uint32(0x9E3779B1) >> np.uint32(24),
                                  minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    digits = np.searchsorted(quartiles, counts, "left").astype(np.uint8)
    packed = digits.reshape(-1, 4) @ np.array([64, 16, 4, 1], np.uint8)
    length = int(4 * np.log2(len(data) + 1))
    return bytes([length]).hex() + packed.astype(np.uint8).tobytes().hex()


def differences(first: list[str], second: list[str]) -> np.ndarray:
    """The difference of each pair of fingerprints, from 0 to ``MOST``."""
    if not first:
        return np.zeros(0, np.int64)
    a, b = (np.frombuffer(bytes.fromhex("".join(side)), np.uint8).reshape(len(side), -1)
            for side in (first, second))
    length = np.abs(a[:, 0].astype(int) - b[:, 0])
    shifts = np.array([6, 4, 2, 0], np.uint8)
    digits = [(x[:, 1:, None] >> shifts & 3).astype(int) for x in (a, b)]
    return (APART[np.abs(digits[0] - digits[1])].sum(axis=(1, 2))
            + np.minimum(length * LENGTH_STEP, MOST_LENGTH))


def add_fingerprints(rows: DataFrame, text_col: str, name: str, *more: tuple[str, str]) -> DataFrame:
    """``rows`` with the fingerprint of a text column as new column ``name``; null counts as empty.

    ``more`` are further pairs of text column and new column. One pass over the texts
    serves them all, which takes less memory than a call for each.
    """
    pairs, schema = [(text_col, name), *more], StructType([*rows.schema.fields])
    places = [rows.columns.index(column) for column, _ in pairs]
    for _, new in pairs:
        schema = schema.add(new, StringType())
    return map_columns(rows, schema, lambda: lambda *columns: (
        *columns, *([fingerprint(t) for t in texts(columns[place])] for place in places)))


def add_likeness(rows: DataFrame, first: str, second: str, name: str, *more: tuple[str, str, str]) -> DataFrame:
    """``rows`` with the likeness of two fingerprint columns: 1 for equal ones, down to 0.

    ``more`` are further triples of two fingerprint columns and a new column, for the same pass.
    """
    triples, schema = [(first, second, name), *more], StructType([*rows.schema.fields])
    places = [(rows.columns.index(a), rows.columns.index(b)) for a, b, _ in triples]
    for *_, new in triples:
        schema = schema.add(new, "double")
    return map_columns(rows, schema, lambda: lambda *columns: (
        *columns, *(1 - differences(columns[a].to_pylist(), columns[b].to_pylist()) / MOST for a, b in places)))
