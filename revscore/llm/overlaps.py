"""Finding benchmark passages in documents with spaced seeds.

A seed covers a window of words but leaves some positions out, so a changed
word at such a position does not hide the match. Windows of documents and
benchmark items are hashed under a few fixed masks and joined on the hash.
Around each hit, a longer window must agree word for word in most places.
An item shorter than a seed is found by the hash of all its words.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscore.llm.batches import map_columns, texts
from revscore.llm.bitmap import build_bitmap, may_hold
from revscore.llm.word_hashes import ODD, mix, word_hashes

#: 1: the word counts. Any single change within a window leaves some seed intact.
MASKS = ("11101100111", "11011011011", "10110111101")
SPAN = len(MASKS[0])
#: Words of the window around a hit, and the share of them that must be equal.
WINDOW = 15
SIMILARITY = 0.8


def hashed_windows(words: np.ndarray, short: Collection[int]) -> Iterator[tuple[int, np.ndarray]]:
    """(words of a window, hash of the window at each place): each mask, then the sizes ``short``."""
    places = max(0, len(words) - SPAN + 1)
    for number, mask in enumerate(MASKS, 1):
        total = np.full(places, number, np.uint64)
        for i in (i for i, c in enumerate(mask) if c == "1"):
            total = (total + words[i:i + places]) * ODD
        yield SPAN, mix(total)
    total = np.full(len(words), len(MASKS) + 1, np.uint64)
    for size in range(1, min(max(short, default=0), len(words)) + 1):
        total = (total[:len(words) - size + 1] + words[size - 1:]) * ODD
        if size in short:
            yield size, mix(total)


def seeds(rows: DataFrame, wanted: np.ndarray | None = None,
          short: Collection[int] = range(1, SPAN)) -> DataFrame:
    """(id, at, seed, around) for the windows of (id, text) rows; only those in ``wanted`` if given.

    Windows shorter than a seed are hashed in the sizes ``short``. Without ``wanted``, they count
    only if they are the whole text.

    ``around`` holds the words from ``WINDOW`` - ``SPAN`` before the window to as many after it;
    positions beyond the text are 0.
    """
    margin = WINDOW - SPAN
    bitmap = rows.sparkSession.sparkContext.broadcast(wanted)

    def make():
        reach = np.arange(-margin, SPAN + margin)

        def find(ids, column):
            words, bounds = word_hashes(texts(column))
            lengths = np.diff(bounds)
            none = np.zeros(0, np.int64)
            out_row, out_at, out_seed = [none], [none], [none.view(np.uint64)]
            for size, total in hashed_windows(words, short):
                places = np.arange(len(total)) if bitmap.value is None else np.flatnonzero(
                    may_hold(bitmap.value, total))
                row = np.searchsorted(bounds, places, "right") - 1
                kept = places + size <= bounds[row + 1]
                if bitmap.value is None and size < SPAN:
                    kept &= lengths[row] == size
                out_row.append(row[kept])
                out_at.append(places[kept])
                out_seed.append(total[places[kept]])
            row, at = np.concatenate(out_row), np.concatenate(out_at)
            near = at[:, None] + reach
            inside = (near >= bounds[row][:, None]) & (near < bounds[row + 1][:, None])
            around = np.where(inside, words[np.where(inside, near, 0)], np.uint64(0))
            return (ids.take(row), at - bounds[row], np.concatenate(out_seed).view(np.int64),
                    list(around.view(np.int64)))
        return find

    return map_columns(rows, "id long, at int, seed long, around array<long>", make)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(id, item, doc_word, item_word, similarity, words): the best match of each document and item.

    A match is a window of ``WINDOW`` words that agree in at least
    ``similarity`` of their places; the positions are where its seed begins.
    Of an item shorter than a window, its own words count; one shorter than a
    seed matches wherever all its words stand in a row. ``words`` is the number
    of equal words, by which a caller can tell a passage from a common word or
    phrase that is a whole item. Rows without an id are left out, repeated rows count once, and equal matches give the
    earliest position.
    """
    items = seeds(benchmark.select(F.col(item_col).cast("long"), item_text_col)
                  .dropna().distinct())
    size = F.size(F.filter("around", lambda x: x != 0))
    short = [r.size for r in items.select(size.alias("size")).where(F.col("size") < SPAN).distinct().collect()]
    hits = seeds(docs.select(F.col(id_col).cast("long"), text_col).dropna(),
                 build_bitmap(items, "seed"), short)
    # A seed that recurs within a text needs one place only if its surroundings are equal too.
    hits = hits.join(items.select(F.col("id").alias("item"), F.col("at").alias("item_word"),
                                  "seed", F.col("around").alias("expected")), "seed")
    equal = F.zip_with("around", "expected", lambda a, b: F.when((a == b) & (a != 0), 1).otherwise(0))
    starts = range(WINDOW - SPAN + 1)
    best = F.greatest(*(F.aggregate(F.slice("equal", s + 1, WINDOW), F.lit(0), lambda t, x: t + x)
                        for s in starts))
    covered = F.least(F.lit(WINDOW), F.size(F.filter("expected", lambda x: x != 0)))
    return (hits.withColumn("equal", equal).withColumns({"words": best, "similarity": best / covered})
            .where(F.col("similarity") >= similarity)
            .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col))
            .agg(F.min(F.struct(-F.col("similarity"), "at", "item_word", "words")).alias("m"))
            .select(id_col, item_col, F.col("m.at").alias("doc_word"), "m.item_word",
                    (-F.col("m.col1")).alias("similarity"), "m.words"))
