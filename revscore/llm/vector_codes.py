"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so that codes, errors and codebooks come out the
same however the rows are spread over tasks. Nearest entries are found by slicing
and intersecting: every dimension keeps its entries' coordinates in order, with a
bit mask of the entries up to each place. An initial radius, within which some
entry surely lies, cuts a range out of each dimension. The masks of these ranges
ANDed are the candidates, and only they are measured.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from revscore.llm.batches import map_columns, stream_columns

#: Whole numbers per unit of a component.
SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6


class Codebook:
    """The entries of one part of the vectors, as an array (entries, dimensions) of integers."""

    def __init__(self, entries: np.ndarray):
        self.entries, numbers = entries, np.arange(len(entries))
        bits = np.zeros((len(entries), len(entries) // 64 + 1), np.uint64)
        bits[numbers, numbers // 64] = np.uint64(1) << (numbers % 64).astype(np.uint64)
        self.ranked = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.take_along_axis(entries, self.ranked, axis=0)
        none = np.zeros_like(bits[:1])
        self.masks = [np.concatenate([none, np.bitwise_or.accumulate(bits[self.ranked[:, d]])])
                      for d in range(entries.shape[1])]
        self.widest = int(np.argmax(np.ptp(entries, axis=0)))

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, squared distance) of each row's nearest entry; the lowest number of equals."""
        column = self.coordinates[:, self.widest]
        place = np.minimum(np.searchsorted(column, rows[:, self.widest]), len(column) - 1)
        best = self.ranked[place, self.widest]  # an entry close in one dimension gives the radius
        least = ((rows - self.entries[best]) ** 2).sum(axis=1)
        radius = np.sqrt(least).astype(np.int64) + 1
        candidates = np.full((len(rows), self.masks[0].shape[1]), ~np.uint64(0))
        for d, masks in enumerate(self.masks):
            low = np.searchsorted(self.coordinates[:, d], rows[:, d] - radius, "left")
            high = np.searchsorted(self.coordinates[:, d], rows[:, d] + radius, "right")
            candidates &= masks[high] ^ masks[low]
        for number, entry in enumerate(self.entries):
            own = np.flatnonzero(candidates[:, number // 64] >> np.uint64(number % 64) & np.uint64(1))
            distance = ((rows[own] - entry) ** 2).sum(axis=1)
            closer = (distance < least[own]) | ((distance == least[own]) & (number < best[own]))
            best[own[closer]], least[own[closer]] = number, distance[closer]
        return best, least


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """A column of vectors as rows of integers."""
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(scaled) and np.abs(scaled).max() > np.sqrt(2.0 ** 60 / width):
        raise ValueError("a component is too large for exact distances")
    return scaled.astype(np.int64).reshape(-1, width)


def usable(vectors: DataFrame, vector_col: str, width: int | None = None) -> DataFrame:
    """The rows whose vector holds only finite numbers (and ``width`` of them)."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    size = F.size(vector_col)
    return vectors.where(F.coalesce(finite, F.lit(False)) & (size > 0 if width is None else size == width))


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, dimension) learned from all usable vectors.

    They start as the vectors of the smallest ids. Each round moves every entry
    to the mean of the parts nearest to it, rounded down; an entry without any
    stays. Tasks send one sum per entry. Vectors of another length than the first
    one's are left out, and so are rows without an id as first entries. Without
    any usable vector there are no entries. Lengths must be a multiple of ``parts``.
    """
    first = (usable(vectors, vector_col).where(F.col(id_col).isNotNull())
             .select(F.col(id_col), F.col(vector_col)).orderBy(id_col, vector_col).limit(entries).collect())
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    width = len(first[0][1])
    if width % parts:
        raise ValueError(f"vectors of length {width} cannot be cut into {parts} equal parts")
    start = pa.array([r[1] for r in first if len(r[1]) == width])
    books = whole_numbers(start, width).reshape(-1, parts, width // parts).swapaxes(0, 1).copy()
    rows = usable(vectors, vector_col, width).select(vector_col)
    for _ in range(rounds):
        sums = sums_by_entry(rows, books).groupBy("part", "entry", "dimension").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
        for r in sums:
            books[r.part, r.entry, r.dimension] = r.total // r.n
    return books


def sums_by_entry(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """(part, entry, dimension, total, n) of the vectors in each task, by nearest entry."""
    parts, entries, size = books.shape

    def process(steps):
        search = [Codebook(book) for book in books]
        totals, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for vectors, in steps:
            cut = whole_numbers(vectors, parts * size).reshape(-1, parts, size)
            for part in range(parts):
                nearest, _ = search[part].nearest(cut[:, part])
                np.add.at(totals[part], nearest, cut[:, part])
                counts[part] += np.bincount(nearest, minlength=entries)
        part, entry, dimension = np.nonzero(np.broadcast_to(counts[:, :, None] > 0, books.shape))
        yield part, entry, dimension, totals[part, entry, dimension], counts[part, entry]

    return stream_columns(rows, "part int, entry int, dimension int, total long, n long", process)


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """The usable rows with ``code`` (a byte per part) and ``error`` in place of the vector.

    ``error`` is the squared distance between a vector and its entries. Repeated
    rows stay; input columns named ``code`` or ``error`` are replaced.
    """
    parts, entries, size = books.shape
    kept = [f for f in vectors.schema.fields if f.name not in (vector_col, "code", "error")]

    def make():
        search = [Codebook(book) for book in books] if entries else []

        def encode(column, *others):
            cut = whole_numbers(column, parts * size).reshape(-1, parts, size)
            found = [book.nearest(cut[:, part]) for part, book in enumerate(search)]
            codes = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
            return *others, [c.tobytes() for c in codes], sum(error for _, error in found)
        return encode

    schema = StructType([*kept, StructField("code", BinaryType()), StructField("error", LongType())])
    rows = usable(vectors, vector_col, parts * size).select(vector_col, *(f.name for f in kept))
    return map_columns(rows, schema, make)
