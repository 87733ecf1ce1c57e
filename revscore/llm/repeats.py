"""Repeated passages of any position and length, found with suffix arrays.

A passage of ``length`` bytes that occurs again, in the same text or another, is a
repeat. No machine can sort the suffixes of a whole corpus, so equal passages are
brought together first: the least hash among the short strings inside a passage is
its key, and equal passages have equal keys. Neighbouring passages mostly share
their key and travel as one stretch of text. Keys that occur once are dropped.

Stretches of one key are sorted together. From the suffix array follows the
longest previous factor of every position: among the suffixes that start earlier in
the corpus, the one before and the one after it in suffix order match it longest.
If that match has the full length, the passage is a later copy, and its source an
earlier one.

A key that very many texts share is cut into blocks of bounded size. Passages that
are first in their block are then compared between blocks by two hashes.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscore.llm.batches import map_columns, stored, stream_columns, texts
from revscore.llm.bitmap import build_bitmap, may_hold
from revscore.llm.word_hashes import ODD, mix

#: Bytes of a passage that counts as repeated, and of the strings whose least hash is its key.
LENGTH, GRAM = 400, 100
#: Texts are hashed together in slices of up to so many bytes; a place in one takes ``PLACE_BITS``.
SLICE, PLACE_BITS = 1 << 18, np.uint64(20)
#: A stretch has at most so many passages, a block about so many stretches.
STRETCH, BLOCK = 4096, 1000
#: Blocks are sorted together until they have so many bytes.
SORTED_BYTES = 1 << 19


@functools.lru_cache(4)
def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse, modulo 2 ** 64."""
    factors = np.full((2, n), 1, np.uint64)
    factors[:, 1:] = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64)
    return tuple(np.cumprod(factors, axis=1))


def string_hashes(data: np.ndarray, size: int, base: int = int(ODD)) -> np.ndarray:
    """A hash of every string of ``size`` bytes in ``data``."""
    up, down = (p[:len(data)] for p in powers(base, 1 << max(20, len(data).bit_length())))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * up)])
    return mix((sums[size:] - sums[:-size]) * down[:len(data) - size + 1])


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def slices(documents: list[bytes], length: int):
    """Lists of (text number, offset, bytes) to be hashed together; long texts come in several slices.

    Texts shorter than ``length`` are left out. Slices of one text overlap, so that
    each of its passages is in exactly one of them.
    """
    own, size = [], 0
    for number, text in enumerate(documents):
        for offset in range(0, len(text) - length + 1, SLICE):
            piece = text[offset:offset + SLICE + length - 1]
            if size + len(piece) > SLICE and own:
                yield own
                own, size = [], 0
            own.append((number, offset, piece))
            size += len(piece)
    if own:
        yield own


def stretches(documents: list[bytes], length: int, gram: int):
    """Neighbouring passages with one key, slice by slice, as arrays with one value per stretch.

    They are: text number, where its first passage begins there, the bytes of the
    slice, where the stretch begins and ends in them, key, and 2 if passages of the
    stretch itself may be equal, else 1.
    """
    for pieces in slices(documents, length):
        data = np.frombuffer(b"".join(p for *_, p in pieces), np.uint8)
        ends = np.cumsum([len(p) for *_, p in pieces])
        places = np.arange(len(data) - gram + 1, dtype=np.uint64)
        lowest = least(string_hashes(data, gram) >> PLACE_BITS << PLACE_BITS | places, length - gram + 1)
        keys = lowest >> PLACE_BITS
        cut = np.concatenate([[True], keys[1:] != keys[:-1]])
        moved = np.concatenate([[False], lowest[1:] != lowest[:-1]]) & ~cut
        begins = np.concatenate([[0], ends[:-1]])
        cut[::STRETCH] = True
        cut[begins] = True
        after = (ends - length + 1)[:-1]  # from here to the next text no passage begins
        cut[after] = True
        starts = np.flatnonzero(cut)
        stops = np.append(starts[1:], len(keys))
        piece = np.searchsorted(ends, starts, "right")
        real = starts <= ends[piece] - length
        counts = 1 + (np.add.reduceat(moved, starts) > 0)
        starts, stops, piece, counts = (x[real] for x in (starts, stops, piece, counts))
        number, offset = (np.array([p[i] for p in pieces]) for i in (0, 1))
        yield (number[piece], offset[piece] + starts - begins[piece], data, starts, stops + length - 1,
               keys[starts].view(np.int64), counts)


def suffix_ranks(text: np.ndarray, limit: int) -> list[tuple[int, np.ndarray]]:
    """(size, ranks) for sizes 1, 4, 8, 16 ... of at least ``limit``, by prefix doubling.

    Positions have equal ranks if the next ``size`` bytes are equal; the end of the text comes
    before every byte.
    """
    n, bits = len(text), int(len(text) + 1).bit_length()
    one = text.astype(np.int64) + 1
    word = np.concatenate([one, np.zeros(3, np.int64)])
    key = ((word[:n] * 257 + word[1:n + 1]) * 257 + word[2:n + 2]) * 257 + word[3:]
    levels, size = [(1, one.astype(np.int32))], 4
    while True:
        if int(key.max()).bit_length() + bits < 64:  # sort places along with their keys
            ordered = np.sort(key << bits | np.arange(n))
            order, ordered = ordered & (1 << bits) - 1, ordered >> bits
        else:
            order = np.argsort(key, kind="stable")
            ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        levels.append((size, rank.astype(np.int32)))
        if size >= min(limit, n):
            return levels
        key = rank << bits
        key[:n - size] |= rank[size:]
        size *= 2


def common(levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """The length of the common prefix of the suffixes at ``a`` and ``b``, up to ``limit``."""
    n, shared = len(levels[0][1]), np.zeros(len(a), np.int64)
    room = np.minimum(n - np.maximum(a, b), limit)
    for size, ranks in [*reversed(levels), *levels[:1] * 2]:
        inside = np.flatnonzero(shared + size <= room)
        same = ranks[a[inside] + shared[inside]] == ranks[b[inside] + shared[inside]]
        shared[inside[same]] += size
    return shared


def next_smaller(values: np.ndarray) -> np.ndarray:
    """The next place to the right with a smaller value, or the number of values."""
    n = len(values)
    after, open_ = np.arange(1, n + 1), np.arange(n - 1)
    while len(open_):
        open_ = open_[values[after[open_]] >= values[open_]]
        after[open_] = after[after[open_]]
        open_ = open_[after[open_] < n]
    return after


def previous_factors(text: np.ndarray, starts: np.ndarray, limit: int, order: np.ndarray | None = None
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Longest previous factor of each start, up to ``limit``, and the number of its source (or -1).

    Sources are starts of a smaller ``order`` (their place in the text, if it isn't given).
    """
    levels = suffix_ranks(text, limit)
    suffixes = np.argsort(levels[-1][1][starts], kind="stable")
    values = (starts if order is None else order)[suffixes]
    best, source = np.zeros(len(starts), np.int64), np.full(len(starts), -1)
    after, before = next_smaller(values), len(values) - 1 - next_smaller(values[::-1])[::-1]
    for neighbour in (before, after):
        has = np.flatnonzero((neighbour >= 0) & (neighbour < len(values)))
        own, other = suffixes[has], suffixes[neighbour[has]]
        shared = common(levels, starts[own], starts[other], limit)
        longer = shared > best[own]
        best[own[longer]], source[own[longer]] = shared[longer], other[longer]
    return best, source


def stretch_keys(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """(key, n) of the keys that occur more than once."""
    def make():
        def keys(column):
            found = [(k, n) for *_, k, n in stretches(column.to_pylist(), length, gram)]
            return [np.concatenate(c) for c in zip(*found)] if found else ([], [])
        return keys

    return (map_columns(docs.select("bytes"), "key long, n long", make)
            .groupBy("key").agg(F.sum("n").alias("n")).where("n > 1"))


def stretches_of(docs: DataFrame, wanted: np.ndarray, length: int, gram: int) -> DataFrame:
    """(key, id, mark, begin, stretch) of the stretches whose key is in the bitmap ``wanted``."""
    bitmap = docs.sparkSession.sparkContext.broadcast(wanted)

    def make():
        def pick(ids, marks, column):
            rows, out = [], ([], [], [])
            for number, first, data, start, stop, key, _ in stretches(column.to_pylist(), length, gram):
                kept = np.flatnonzero(may_hold(bitmap.value, key.view(np.uint64)))
                rows.append(number[kept])
                whole = data.tobytes()
                for values, more in zip(out, (key[kept], first[kept], [
                        whole[a:b] for a, b in zip(start[kept].tolist(), stop[kept].tolist())])):
                    values.extend(more)
            rows = pa.array(np.concatenate(rows) if rows else [], pa.int64())
            return out[0], ids.take(rows), marks.take(rows), out[1], out[2]
        return pick

    return map_columns(docs.select("id", "mark", "bytes"),
                       "key long, id long, mark long, begin long, stretch binary", make)


def in_blocks(found: DataFrame, keys: DataFrame) -> DataFrame:
    """The stretches with ``shared``, true if their key needs several blocks, block by block in text order."""
    frequent = keys.where(F.col("n") > BLOCK).select("key", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    if frequent.count() <= 1_000_000:
        frequent = F.broadcast(frequent)
    block = F.pmod(F.xxhash64("id", "mark"), F.coalesce("blocks", F.lit(1)))
    return (found.join(frequent, "key", "left")
            .select("key", block.alias("block"), F.col("blocks").isNotNull().alias("shared"),
                    "id", "mark", "begin", "stretch")
            .repartition("key", "block").sortWithinPartitions("key", "block", "id", "mark", "begin"))


def copies_in_blocks(blocks: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """(id, mark, begin, end, hash, check) of repeated passages, joined where they overlap.

    Rows with hashes are single passages without an earlier copy in their block.
    """
    def process(steps):
        waiting: list = []
        size = 0
        for columns in steps:
            waiting.append(columns)
            size += len(columns[-1].buffers()[2] or b"")
            if size < SORTED_BYTES:
                continue
            columns = [pa.concat_arrays(c) for c in zip(*waiting)]
            key, block = columns[0].to_numpy(), columns[1].to_numpy()
            last = int(np.flatnonzero((key == key[-1]) & (block == block[-1]))[0])  # may go on
            if last:
                yield copies([c[:last] for c in columns], length, keep_first)
            waiting = [[c[last:] for c in columns]]
            size = sum(map(len, waiting[0][-1].to_pylist()))
        if waiting:
            yield copies([pa.concat_arrays(c) for c in zip(*waiting)], length, keep_first)

    return stream_columns(blocks, "id long, mark long, begin long, end long, hash long, check long",
                          process)


def copies(columns: list[pa.Array], length: int, keep_first: bool) -> tuple:
    """The rows of ``copies_in_blocks`` for whole blocks.

    A stretch that comes more than twice is sorted twice. Its further copies are
    repeated as a whole.
    """
    *_, shared, ids, marks, begins, column = columns
    column, begin = column.to_pylist(), begins.to_numpy()
    places = np.stack([ids.fill_null(np.iinfo(np.int64).min).to_numpy(), marks.to_numpy(), begin])
    rank = np.unique(places, axis=1, return_inverse=True)[1].reshape(-1)  # equal for repeated rows
    seen: dict = {}
    again = np.zeros(len(column), bool)
    for row in np.argsort(rank, kind="stable").tolist():
        earlier = seen.setdefault(column[row], [])
        if rank[row] not in earlier:
            again[row] = len(earlier) == 2
            if not again[row]:
                earlier.append(rank[row])
    whole, sorted_rows = np.flatnonzero(again), np.flatnonzero(~again)
    own = [column[i] for i in sorted_rows]
    sizes = np.array([len(s) for s in own])
    passages, offsets = sizes - length + 1, np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(own)), passages)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages)
    text, starts = np.frombuffer(b"".join(own), np.uint8), offsets[row] + inside
    order = rank[sorted_rows][row] << 32 | inside if keep_first else None
    best, source = previous_factors(text, starts, length, order)
    repeated = best >= length
    single = np.flatnonzero(~repeated & shared.to_numpy(zero_copy_only=False)[sorted_rows][row])
    if not keep_first:
        repeated[source[repeated]] = True
    edges = np.flatnonzero(repeated & np.concatenate([[True], ~repeated[:-1] | (row[1:] != row[:-1])]))
    ends = np.flatnonzero(repeated & np.concatenate([~repeated[1:] | (row[1:] != row[:-1]), [True]]))
    first, last = np.append(edges, single), np.append(ends, single)
    hashes = [np.zeros(0, np.int64)] * 2
    if len(single):
        hashes = [string_hashes(text, length, int(ODD) + 2 * i)[starts[single]].view(np.int64)
                  for i in range(2)]
    rows = np.concatenate([whole, sorted_rows[row[first]]])
    begin_in = np.concatenate([np.zeros(len(whole), np.int64), inside[first]])
    end_in = np.concatenate([[len(column[i]) for i in whole], inside[last] + length]).astype(np.int64)
    none = pa.nulls(len(whole) + len(edges), pa.int64())
    taken = pa.array(rows)
    return (ids.take(taken), marks.take(taken), begin[rows] + begin_in, begin[rows] + end_in,
            *(pa.concat_arrays([none, pa.array(h, pa.int64())]) for h in hashes))


def repeated_passages(docs: DataFrame, length: int, gram: int, keep_first: bool) -> DataFrame:
    """(id, mark, spans) of the texts (id, mark, bytes) that hold repeats; spans are (begin, end)."""
    keys = stored(stretch_keys(docs, length, gram))
    blocks = in_blocks(stretches_of(docs, build_bitmap(keys, "key"), length, gram), keys)
    found = stored(copies_in_blocks(blocks, length, keep_first))
    single = found.where("hash is not null")
    place = F.struct("id", "mark", "begin")
    again = single.groupBy("hash", "check").agg(F.count("*").alias("n"), F.min(place).alias("first"))
    between = single.join(again.where("n > 1"), ["hash", "check"])
    if keep_first:
        between = between.where(place > F.col("first"))
    spans = found.where("hash is null").select("id", "mark", "begin", "end").union(
        between.select("id", "mark", "begin", "end"))
    return spans.groupBy("id", "mark").agg(F.sort_array(F.collect_set(F.struct("begin", "end")))
                                           .alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept): every text without its repeated passages, as UTF-8.

    A byte goes if it lies in a string of ``length`` bytes that also begins earlier:
    in a text with a smaller id, or further up in the same one. With ``keep_first``
    off, the first copy goes too. All strings are judged on the texts as they came.
    A cut may split a character. There is one row per input row. A null text is
    empty. Rows equal in id and text are copies of each other, but with
    ``keep_first`` they are treated as one, and all stay.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("bytes"))
    rows = rows.withColumn("mark", F.xxhash64("id", "bytes"))
    found = repeated_passages(rows, length, min(GRAM, length // 4 + 1), keep_first)
    found = found.select(F.col("id").alias("of"), F.col("mark").alias("own"), "spans")
    both = rows.join(found, F.col("id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("own")), "left")

    def make():
        def cut(ids, column, spans):
            out = ([], [], [], [])
            for data, own in zip(column.to_pylist(), spans.to_pylist()):
                kept, at, runs, stop = [], 0, 0, -1
                for span in own or ():
                    if span["begin"] > stop:
                        runs += 1
                        kept.append(data[at:span["begin"]])
                    at = stop = max(stop, span["end"])
                kept = b"".join([*kept, data[at:]])
                for values, value in zip(out, (len(data), len(data) - len(kept), runs, kept)):
                    values.append(value)
            return ids, *out
        return cut

    return map_columns(both.select("id", "bytes", "spans"), f"`{id_col}` long, n_bytes long, "
                       "n_removed long, n_spans long, kept binary", make)
