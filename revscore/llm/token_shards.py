"""Token ids in binary blocks that find a document by its key in constant time.

A block holds about a thousand documents in key order: their raw ids, one
after another, and a minimal perfect hash that leads from a key to its
document. Each slot of the hash keeps a fingerprint of its key, so a key
that is not there is recognised. Blocks are rows of a Parquet table; Spark
commits them, and a reader that wants few keys skips the other blocks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscore.llm.batches import map_columns, texts
from revscore.llm.encoding import worker_encoder
from revscore.llm.word_hashes import ODD, mix

#: Keys that share a displacement, on average.
KEYS_PER_GROUP = 4
#: Displacements that a group tries at a time.
TRIED_TOGETHER = 64
BLOCK = ("first_key long, last_key long, n_tokens long, width int, keys binary, ends binary, "
         "displacements binary, fingerprints binary, places binary, payload binary")


def slots(keys: np.ndarray, displacement, size: int) -> np.ndarray:
    moved = keys.astype(np.int64).view(np.uint64) + np.asarray(displacement).astype(np.uint64) * ODD
    return (mix(moved * ODD) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64) * ODD + np.uint64(1)) >> np.uint64(32)).astype(
        np.uint32)


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(displacements, slot of each key) that send ``keys`` (distinct) to 0 .. len(keys) - 1.

    Keys fall into small groups, and each group tries displacements until all
    its keys meet free slots, the largest groups first. A group of one key
    names its slot itself, as a negative number.
    """
    size = len(keys)
    groups = max(1, size // KEYS_PER_GROUP)
    group = slots(keys, 0, groups)
    displacements, place = np.zeros(groups, np.int32), np.empty(size, np.int64)
    taken = np.zeros(size, bool)
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(groups + 1))
    for g in np.argsort(-np.diff(bounds), kind="stable"):
        own = order[bounds[g]:bounds[g + 1]]
        if len(own) == 1:
            place[own] = slot = int(np.argmin(taken))
            displacements[g] = -1 - slot
            taken[slot] = True
        elif len(own):
            free, first = np.zeros(0, np.int64), 1
            while not len(free):
                tried = np.arange(first, first + TRIED_TOGETHER)
                at = slots(keys[own], tried[:, None], size)
                ranked = np.sort(at, axis=1)
                free = np.flatnonzero(~taken[at].any(axis=1) & (ranked[:, 1:] != ranked[:, :-1]).all(axis=1))
                first += TRIED_TOGETHER
            at = at[free[0]]
            displacements[g], place[own], taken[at] = tried[free[0]], at, True
    return displacements, place


class Block:
    """One block, opened for reading."""

    def __init__(self, row):
        self.keys = np.frombuffer(row["keys"], np.int64)
        self.ends = np.frombuffer(row["ends"], np.int64)
        self.displacements = np.frombuffer(row["displacements"], np.int32)
        self.fingerprints = np.frombuffer(row["fingerprints"], np.uint32)
        self.places = np.frombuffer(row["places"], np.int32)
        self.ids = np.frombuffer(row["payload"], f"<u{row['width']}")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's first document in the block, or -1."""
        keys = np.asarray(keys, np.int64)
        d = self.displacements[slots(keys, 0, len(self.displacements))]
        at = np.where(d < 0, -1 - d, slots(keys, np.maximum(d, 0), len(self.places)))
        return np.where(self.fingerprints[at] == fingerprints(keys), self.places[at], -1)

    def document(self, number: int) -> np.ndarray:
        return self.ids[self.ends[number]:self.ends[number + 1]]


def pack(keys: np.ndarray, documents: list[np.ndarray], width: int) -> dict:
    """The block of ``documents`` under ascending ``keys``; a repeated key leads to its first one."""
    distinct, first = np.unique(keys, return_index=True)
    displacements, place = perfect_hash(distinct)
    marks, places = np.empty(len(distinct), np.uint32), np.empty(len(distinct), np.int32)
    marks[place], places[place] = fingerprints(distinct), first
    ends = np.cumsum([0, *map(len, documents)])
    return {"first_key": int(keys[0]), "last_key": int(keys[-1]), "n_tokens": int(ends[-1]),
            "width": width, "keys": keys.astype(np.int64).tobytes(),
            "ends": ends.astype(np.int64).tobytes(), "displacements": displacements.tobytes(),
            "fingerprints": marks.tobytes(), "places": places.tobytes(),
            "payload": np.concatenate(documents).astype(f"<u{width}").tobytes()}


def write_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode ``docs`` and write them in key order, each document closed by ``end_id``.

    A null text is empty. Rows without a key are left out; repeated keys stay
    side by side. Ids take two bytes if the vocabulary allows it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        encoder = worker_encoder(tokenizer.value)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4

        def block(keys, column):
            ids = [np.append(np.frombuffer(i, np.uint32), np.uint32(end_id))
                   for i in encoder.encode(texts(column))]
            return [[value] for value in pack(keys.to_numpy(), ids, width).values()]
        return block

    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    ordered = rows.where("key is not null").repartitionByRange("key").sortWithinPartitions("key")
    map_columns(ordered, BLOCK, make).write.parquet(path)


def read_documents(blocks: DataFrame) -> DataFrame:
    """(key, start, ids) of every document; ``start`` counts the ids of all documents before it.

    ``ids`` are little-endian unsigned 32-bit integers. Each document is found by its key;
    further documents under one key follow the first.
    """
    before = Window.orderBy("first_key", "last_key", F.xxhash64("keys")).rowsBetween(
        Window.unboundedPreceding, -1)
    sizes = blocks.select("first_key", "last_key", "keys", "n_tokens").select(
        "first_key", "last_key", F.xxhash64("keys").alias("mark"), "n_tokens",
        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    placed = blocks.withColumn("mark", F.xxhash64("keys")).join(
        sizes.drop("n_tokens"), ["first_key", "last_key", "mark"]).drop("mark")
    names = placed.columns

    def make():
        def read(*columns):
            out = ([], [], [])
            for values in zip(*(c.to_pylist() for c in columns)):
                row = dict(zip(names, values))
                block = Block(row)
                found = block.find(block.keys)
                repeat = np.arange(len(found)) - np.searchsorted(block.keys, block.keys)
                for key, number in zip(block.keys.tolist(), (found + repeat).tolist()):
                    out[0].append(key)
                    out[1].append(row["start"] + int(block.ends[number]))
                    out[2].append(block.document(number).astype(np.uint32).tobytes())
            return out
        return read

    return map_columns(placed, "key long, start long, ids binary", make)


def look_up(blocks: DataFrame, keys: list[int]) -> DataFrame:
    """(key, ids) of the documents under ``keys``; only blocks that can hold one are read."""
    hit = F.lit(False)
    for key in keys:
        hit = hit | ((F.col("first_key") <= key) & (F.col("last_key") >= key))
    names, wanted = blocks.columns, np.array(keys, np.int64)

    def make():
        def find(*columns):
            out = ([], [])
            for values in zip(*(c.to_pylist() for c in columns)):
                block = Block(dict(zip(names, values)))
                for key, number in zip(keys, block.find(wanted).tolist()):
                    while 0 <= number < len(block.keys) and block.keys[number] == key:
                        out[0].append(key)
                        out[1].append(block.document(number).astype(np.uint32).tobytes())
                        number += 1
            return out
        return find

    return map_columns(blocks.where(hit), "key long, ids binary", make)
