"""Near-copies by Order MinHash and banded alignment.

Texts are compared by edit similarity over words: 1 - edits / words of the
longer text. For each of several hash functions the smallest few shingles are
taken, labelled by occurrence, and put back into text order. Short texts have
shorter shingles, as a few edits would leave none of the longer ones in common.
Texts with such a sketch in common are candidates if their lengths, and the
places of the sketch in them, differ by no more than the edits allowed. An
alignment within a band decides. Equal texts are collapsed first, so copies
never multiply.

Each text first meets the others of its largest group of candidates, in blocks of
bounded size, until it is linked. That settles nearly all copies without a row for any
pair. Where groups still hold several classes, the same is done in each text's smallest
such group, then in the largest again with other blocks. What is left is compared in full, block by block: only pairs of texts from different
classes whose words can be turned into each other by the edits allowed leave a
block. So a large group of copies costs a few comparisons per text, and a
passage that many texts share does not make a row for each pair of them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscore.llm.batches import map_columns, stored, stream_columns, texts
from revscore.llm.bitmap import build_bitmap, may_hold
from revscore.llm.components import components
from revscore.llm.word_hashes import ODD, mix, shingles, word_hashes

SIMILARITY = 0.8
#: (words of the longer text up to here, words of a shingle, shingles of a sketch). With scattered
#: edits at ``SIMILARITY``, two texts share a given sketch in at least about one of nine cases.
SIZES = ((9, 1, 3), (40, 2, 2), (float("inf"), 3, 2))
#: So many sketches leave about one such pair of a hundred without a common one: (8 / 9) ** 40.
SKETCHES = 40
#: Texts of a group that are compared at a time, about.
BLOCK_TEXTS = 500
#: Texts of up to so many words are aligned together, so many pairs at a time.
LONG_WORDS = 2000
PAIRS_ALIGNED = 250
#: Cells in which the words of a text are counted inside a task, and to find pairs across blocks.
CELLS, FINE_CELLS = 256, 1024


def sketch_keys(words: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The sketches of one text in all sizes that a near-copy of it may call for."""
    shortest, longest = (sum(n > most for most, *_ in SIZES)
                         for n in (len(words), len(words) / similarity + 1e-9))
    found = [sized_keys(words, *SIZES[i][1:]) for i in range(shortest, longest + 1)]
    return np.concatenate([k for k, _ in found]), np.concatenate([p for _, p in found])


def sized_keys(words: np.ndarray, size: int, smallest: int) -> tuple[np.ndarray, np.ndarray]:
    """The Order MinHash sketches of one text, each hashed to one key, and where each begins."""
    grams = shingles(words, size)
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if not new.all():  # label repeats with their occurrence; first ones stay as in other texts
        run = np.arange(len(grams)) - np.maximum.accumulate(np.where(new, np.arange(len(grams)), 0))
        grams = grams.copy()
        grams[order] = np.where(run > 0, mix(ranked + run.astype(np.uint64) * ODD), ranked)
    take = min(smallest, len(grams))
    keys = np.arange(SKETCHES, dtype=np.uint64) + np.uint64(SKETCHES * size)
    places = np.zeros(SKETCHES, np.int32)
    step = max(1, 1_000_000 // len(grams))  # hash functions at a time
    for start in range(0, SKETCHES, step):
        seeds = keys[start:start + step, None]
        h = (grams ^ ODD * (seeds + np.uint64(1))) * (ODD ^ seeds << np.uint64(20))
        h = (h ^ h >> np.uint64(32)) * ODD
        least = np.sort(np.argpartition(h, take - 1, axis=1)[:, :take], axis=1)
        places[start:start + step] = least[:, 0]
        for i in range(take):  # in text order
            keys[start:start + step] = mix((keys[start:start + step] + grams[least[:, i]]) * ODD)
    return keys.view(np.int64), places


def digest(words: np.ndarray) -> bytes | None:
    return hashlib.blake2b(words.tobytes(), digest_size=16).digest() if len(words) else None


def mark(digested: bytes | None) -> int | None:
    """The part of a digest that bitmaps hold."""
    return int.from_bytes(digested[:8], "little", signed=True) if digested else None


def cell_counts(words: np.ndarray) -> bytes:
    """How many words fall into each fine cell, up to 15, two cells to a byte.

    An edit takes away one word at most and adds one at most. So for texts within ``most``
    edits, the differences of all counts and of the lengths add up to no more than 2 * most.
    """
    counts = np.minimum(np.bincount(words % FINE_CELLS, minlength=FINE_CELLS), 15).astype(np.uint8)
    return (counts[::2] | counts[1::2] << 4).tobytes()


def with_cells(members: DataFrame, words: DataFrame) -> DataFrame:
    """``members`` with the ``cell_counts`` of each text."""
    def make():
        return lambda digests, column: (
            digests, [cell_counts(np.frombuffer(w, np.uint32)) for w in column.to_pylist()])

    own = words.join(members.select("digest").distinct(), "digest", "left_semi")
    return members.join(map_columns(own.select("digest", "words"), "digest binary, cells binary", make), "digest")


def sketches(docs: DataFrame, similarity: float) -> DataFrame:
    """(id, digest, mark, n_words, keys, places) per row.

    A text without words has no digest and no keys.
    """
    def make():
        def sketch(ids, column):
            words, bounds = word_hashes(texts(column))
            own = [words[a:b] for a, b in zip(bounds, bounds[1:])]
            digests = [digest(w) for w in own]
            keys = [sketch_keys(w, similarity) if len(w) else ([], []) for w in own]
            return (ids, digests, [mark(d) for d in digests], np.diff(bounds),
                    [k for k, _ in keys], [p for _, p in keys])
        return sketch

    return map_columns(docs, "id long, digest binary, mark long, n_words long, "
                       "keys array<long>, places array<int>", make)


def words_of(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(digest, words) of the texts whose mark is in the bitmap ``wanted``, once per digest."""
    bitmap = docs.sparkSession.sparkContext.broadcast(wanted)

    def make():
        def pick(_, column):
            words, bounds = word_hashes(texts(column))
            own = [words[a:b] for a, b in zip(bounds, bounds[1:]) if a < b]
            digests = [digest(w) for w in own]
            kept = may_hold(bitmap.value, np.array([mark(d) for d in digests], np.int64)
                            .view(np.uint64))
            return ([d for d, k in zip(digests, kept) if k],
                    [w.astype(np.uint32).tobytes() for w, k in zip(own, kept) if k])
        return pick

    return map_columns(docs, "digest binary, words binary", make).dropDuplicates(["digest"])


def edits_within(a: list, b: list, most: int) -> bool:
    """Whether at most ``most`` insertions, deletions and substitutions turn ``a`` into ``b``.

    The alignment visits only the diagonals that so few edits can reach. A
    column of this band is two bit vectors: where the cost rises (``up``) and
    where it falls (``down``) from one cell to the next.
    """
    if abs(len(a) - len(b)) > most:
        return False
    if max(len(a), len(b)) <= most:
        return True
    width, level_from = 2 * most + 2, len(a) - most
    full, top = (1 << width) - 1, width - 1
    up, down, cost = full ^ ((1 << (top - most)) - 1), 0, min(most, len(a))
    step = max(1000, width)
    for start in range(0, len(b), step):
        places: dict = {}  # of the words of ``a`` near these columns, as bits
        first = max(0, start - most - 1)
        for i, word in enumerate(a[first:start + step + most + 1], first - start + most + 1):
            places[word] = places.get(word, 0) | 1 << i
        for j, word in enumerate(b[start:start + step]):
            same = places.get(word, 0) >> j & full
            free = ((((same & up) + up) ^ up) | same | down) & full
            right_up, right_down = down | full ^ (free | up), free & up
            column = start + j
            if column < level_from:  # the last diagonal of the band
                cost += 1 - (free >> top)
            else:  # the last row
                bit = top - 1 - (column - level_from)
                cost += (right_up >> bit & 1) - (right_down >> bit & 1)
            if cost > 3 * most + 1:
                return False
            up = right_down | full ^ (free >> 1 | right_up)
            down = free >> 1 & right_up
    return cost <= most


def near_pairs(first: list[np.ndarray], second: list[np.ndarray], most: np.ndarray) -> np.ndarray:
    """``edits_within`` for many pairs of texts: shorter ones are aligned side by side."""
    sizes = np.array([[len(a) for a in first], [len(b) for b in second]]).reshape(2, -1)
    near, longest = np.zeros(len(most), bool), sizes.max(axis=0)
    for i in np.flatnonzero(longest > LONG_WORDS):
        near[i] = edits_within(first[i].tolist(), second[i].tolist(), int(most[i]))
    order = np.argsort(longest, kind="stable")
    order = order[(longest[order] <= LONG_WORDS) & (abs(sizes[0] - sizes[1])[order] <= most[order])]
    for start in range(0, len(order), PAIRS_ALIGNED):
        own = order[start:start + PAIRS_ALIGNED]
        near[own] = align_together([first[i] for i in own], [second[i] for i in own], most[own])
    return near


def align_together(first: list[np.ndarray], second: list[np.ndarray], most: np.ndarray) -> np.ndarray:
    """Align pairs of texts of similar length; one column of every table below is one pair.

    Row ``band + d`` of ``cost`` is the cell ``d`` places right of the
    diagonal, less ``d``, so that an insertion leaves the number as it is.
    """
    band = int(most.max())
    width, n = 2 * band + 1, max(map(len, first))
    a = np.zeros((n, len(first)), np.uint32)
    b = np.zeros((max(n, *map(len, second)) + width, len(first)), np.uint32)
    for column, (x, y) in enumerate(zip(first, second)):
        a[:len(x), column] = x
        b[band:band + len(y), column] = y
    ends = np.array([len(x) for x in first])
    shift = np.array([len(y) for y in second]) - ends
    offset = np.arange(-band, band + 1, dtype=np.int16)[:, None]
    cost = np.repeat(np.where(offset < 0, np.int16(20_000), np.int16(0)), len(first), axis=1)
    near, live = (ends == 0) & (shift <= most), np.arange(len(first))
    for row in range(n):
        step = cost + (a[row] != b[row:row + width])
        np.minimum(step[:-1], cost[1:] + np.int16(2), out=step[:-1])
        cost = np.minimum.accumulate(step, axis=0)
        done = np.flatnonzero(ends[live] == row + 1)
        at = shift[live[done]]
        near[live[done]] = cost[at + band, done] + at <= most[live[done]]
        if row % 16 == 15:  # go on without pairs that are decided
            open_ = (ends[live] > row + 1) & ((cost + offset).min(axis=0) <= most[live])
            if open_.mean() < 0.8:
                live, cost, a, b = live[open_], cost[:, open_], a[:, open_], b[:, open_]
                if not len(live):
                    break
    return near


def linked(pairs: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of digests whose texts are at least ``similarity`` alike."""
    sides = (pairs.join(words.select(F.col("digest").alias("a"), F.col("words").alias("of_a")), "a")
             .join(words.select(F.col("digest").alias("b"), F.col("words").alias("of_b")), "b"))

    def make():
        def align(first, second, of_a, of_b):
            of_a, of_b = ([np.frombuffer(x, np.uint32) for x in side.to_pylist()]
                          for side in (of_a, of_b))
            most = np.array([(1 - similarity) * max(len(x), len(y)) + 1e-9
                             for x, y in zip(of_a, of_b)]).astype(np.int64)
            kept = pa.array(near_pairs(of_a, of_b, most))
            return first.filter(kept), second.filter(kept)
        return align

    return map_columns(sides.select("a", "b", "of_a", "of_b"), "a binary, b binary", make)


def classes_in_block(blocks: np.ndarray, known: list, words: list[np.ndarray], similarity: float
                     ) -> np.ndarray:
    """For each text, the number of the first text of its class among those of its block.

    Texts with the same ``known`` class need no comparison. The texts of a block
    meet one of them first, then one more, two more, four more and so on, and
    only those that are still in another class. So most copies are aligned a few times.
    """
    first_of: dict = {}
    root = np.array([first_of.setdefault(pair, i) for i, pair in enumerate(zip(blocks.tolist(), known))])
    lengths = np.array([len(w) for w in words])
    cells = np.stack([np.bincount(w % CELLS, minlength=CELLS) for w in words]).astype(np.int32)
    edges = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1), len(blocks)]
    spans, met, step = list(zip(edges, edges[1:])), 0, 1
    while spans := [(a, b) for a, b in spans if b - a > met + 1 and (root[a:b] != root[a]).any()]:
        found = []
        for a, b in spans:
            i, j = np.arange(a + met, min(a + met + step, b))[:, None], np.arange(a + met + 1, b)
            most = np.maximum(lengths[i], lengths[j]) * (1 - similarity) + 1e-9
            x, y = np.nonzero((j > i) & (root[i] != root[j]) & (abs(lengths[i] - lengths[j]) <= most))
            moved = np.abs(cells[i[x, 0]] - cells[j[y]]).sum(axis=1)
            near = moved + abs(lengths[i[x, 0]] - lengths[j[y]]) <= 2 * most[x, y]
            found.append(np.stack([i[x[near], 0], j[y[near]], most[x, y][near].astype(np.int64)]))
        first, second, most = np.concatenate(found, axis=1)
        near = near_pairs([words[i] for i in first], [words[j] for j in second], most)
        for i, j in zip(root[first[near]], root[second[near]]):
            while root[i] != i:
                i = root[i]
            while root[j] != j:
                j = root[j]
            root[max(i, j)] = min(i, j)
        while (root[root] != root).any():
            root = root[root]
        met, step = met + step, met + step
    return root


def met_in_groups(members: DataFrame, words: DataFrame, similarity: float, choose) -> DataFrame:
    """(root, joined): classes and the one that each was found to belong to, within one group.

    ``members`` has (key, n, digest, n_words, root), ``n`` being the size of the
    group. Each text goes to one of its groups, picked by ``choose`` (``F.max``: the
    largest), and large groups are dealt into blocks: fewer texts each if they are long.
    """
    length = F.greatest(F.lit(0), F.ceil(F.log2(F.col("n_words") / LONG_WORDS)))
    parts = F.ceil(F.col("n") * F.pow(F.lit(2), length) / BLOCK_TEXTS).cast("long")
    rows = (members.groupBy("digest").agg(choose(F.struct("n", "key", "n_words", "root")).alias("m"))
            .select("digest", "m.*")
            .withColumn("block", F.xxhash64("key", length, F.pmod(F.xxhash64("digest", "root"), parts)))
            .join(words, "digest").select("block", "root", "words")
            .repartition("block").sortWithinPartitions("block"))

    def process(steps):
        def settle(blocks, known, words):
            own = classes_in_block(np.array(blocks), known, [np.frombuffer(w, np.uint32) for w in words],
                                   similarity)
            return known, [known[i] for i in own]

        held: tuple[list, ...] = ([], [], [])  # the last block goes on in the next step
        for columns in steps:
            held = tuple(h + c.to_pylist() for h, c in zip(held, columns))
            cut = held[0].index(held[0][-1])
            if cut:
                yield settle(*(h[:cut] for h in held))
                held = tuple(h[cut:] for h in held)
        if held[0]:
            yield settle(*held)

    return stream_columns(rows, "root binary, joined binary", process)


def contracted(classes: DataFrame, links: DataFrame) -> DataFrame:
    """(digest, root) of ``classes`` after joining the classes that ``links`` (a, b) of roots connect."""
    found = components(links).select(F.col("node").alias("root"), F.col("root").alias("joined"))
    return stored(classes.join(found, "root", "left").select(
        "digest", F.coalesce("joined", "root").alias("root")))


def mixed_groups(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members, with their root, of groups that hold texts of several classes."""
    members = members.join(classes, "digest")
    mixed = members.groupBy("key").agg((F.min("root") != F.max("root")).alias("mixed")).where("mixed")
    return members.join(mixed, "key", "left_semi")


def pairs_in_groups(members: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of digests that share a key, differ in root and may be alike.

    ``members`` has (key, digest, root, n_words, begins, cells). Groups are cut
    into blocks, and every two blocks of a group meet in a row of their own. A
    pair that meets in several groups is given by the one with the least key.
    """
    places = members.groupBy("digest").agg(F.collect_list(F.struct("key", "begins")).alias("places"))
    sizes = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("n_blocks"))
    blocks = (members.join(places, "digest").join(sizes, "key")
              .withColumn("block", F.pmod(F.xxhash64("digest"), F.col("n_blocks")))
              .groupBy("key", "n_blocks", "block")
              .agg(F.collect_list(F.struct("digest", F.xxhash64("root").alias("root"), "n_words",
                                           "begins", "cells", "places")).alias("texts")))
    left = blocks.select("key", F.col("block").alias("i"), F.col("texts").alias("first"),
                         F.explode(F.sequence("block", F.col("n_blocks") - 1)).alias("j"))
    right = blocks.select("key", F.col("block").alias("j"), F.col("texts").alias("second"),
                          F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("i"))

    def make():
        def columns(block):
            rows = block.values
            cells = np.frombuffer(b"".join(rows.field("cells").to_pylist()), np.uint8).reshape(len(rows), -1)
            return (rows.field("digest").to_pylist(), np.hstack([cells & 15, cells >> 4]).astype(np.int8),
                    *(rows.field(name).to_numpy() for name in ("root", "n_words", "begins")),
                    [{p["key"]: p["begins"] for p in own} for own in rows.field("places").to_pylist()])

        def compare(keys, firsts, seconds):
            found = []
            for key, first, second in zip(keys.to_pylist(), firsts, seconds):
                digests, cells, roots, lengths, begins, places = columns(second)
                for digest_, cells_, root, length, begin, places_ in zip(*columns(first)):
                    most = np.maximum(lengths, length) * (1 - similarity) + 1e-9
                    near = np.flatnonzero((roots != root) & (abs(lengths - length) <= most)
                                          & (abs(begins - begin) <= most))
                    moved = np.abs(cells[near] - cells_).sum(axis=1) + abs(lengths[near] - length)
                    found += [(digest_, digests[k]) for k in near[moved <= 2 * most[near]] if not any(
                        other < key and other in places[k] and abs(places[k][other] - at) <= most[k]
                        for other, at in places_.items())]
            return [min(p) for p in found], [max(p) for p in found]
        return compare

    return map_columns(left.join(right, ["key", "i", "j"]).select("key", "first", "second"),
                       "a binary, b binary", make).distinct()


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """(id, class_id): documents that copies and near-copies connect share a class.

    ``class_id`` is the smallest id of the class. There is one row per input
    row, repeated rows included. A text without words (null, empty, only
    marks) is alone in its class; a row without an id keeps a null id, and its
    class is null unless another row of the class has an id.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(sketches(docs, similarity))
    keys = (rows.where("digest is not null").dropDuplicates(["digest"])
            .select("digest", "mark", "n_words", F.posexplode("keys").alias("i", "key"), "places")
            .withColumn("begins", F.expr("places[i]")).drop("i", "places"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(keys.join(shared, "key"))
    words = stored(words_of(docs, build_bitmap(members, "mark")))
    classes = stored(met_in_groups(members.withColumn("root", F.col("digest")), words, similarity, F.max)
                     .toDF("digest", "root"))
    rest = stored(mixed_groups(members, classes))
    for choose in (F.min, F.max):
        links = stored(met_in_groups(rest, words, similarity, choose).where("root != joined")
                       .toDF("a", "b").distinct())
        if not links.isEmpty():
            classes = contracted(classes, links)
            rest = stored(mixed_groups(members, classes))
    more = stored(linked(pairs_in_groups(with_cells(rest, words), similarity), words, similarity))
    if not more.isEmpty():
        root_a, root_b = (classes.toDF(side, f"root_{side}") for side in "ab")
        classes = contracted(classes, more.join(root_a, "a").join(root_b, "b").select(
            F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())

    rows = rows.select("id", "digest")
    rows = rows.join(classes, "digest", "left").select(
        "id", F.coalesce("root", "digest").alias("digest"))
    smallest = rows.where("digest is not null").groupBy("digest").agg(F.min("id").alias("class_id"))
    return rows.join(smallest, "digest", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"))
