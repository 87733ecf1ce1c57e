"""Vector codes against a plain search over all entries."""

import math

import numpy as np

from revscore.llm.vector_codes import Codebook, encode_vectors, fit_codebooks


def plain(rows, parts, entries, rounds):
    """Codebooks and {id: (code, error)} by plain loops over Python integers."""
    vectors = {i: [math.floor(4096 * x) for x in v] for i, v, _ in rows
               if v and all(x is not None and math.isfinite(x) for x in v)}
    size = len(next(iter(vectors.values()))) // parts
    cut = {i: [v[p * size:(p + 1) * size] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            own = {}
            for x in cut.values():
                own.setdefault(nearest(p, x[p])[1], []).append(x[p])
            for k, xs in own.items():
                books[p][k] = [sum(c) // len(xs) for c in zip(*xs)]
    found = {i: [nearest(p, x[p]) for p in range(parts)] for i, x in cut.items()}
    return books, {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


def made_up_vectors():
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.round(draw.normal(size=8), 1 if i % 2 else 6)], i % 3 or None)
            for i in range(200)]
    rows[3] = (3, None, 1)
    rows[5] = (5, [1.0] * 7 + [None], 1)
    rows[8] = (8, [float("nan")] + [0.0] * 7, 1)
    rows[9] = (9, [0.0] * 7 + [float("-inf")], 1)
    rows[11:14] = [(i, rows[10][1], 2) for i in range(11, 14)]  # equal vectors, also as first entries
    return rows


def test_codes_equal_a_plain_search(spark):
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code int").repartition(5)
    rows = [(r.vec_id, r.embedding, r.code) for r in vectors.collect()]  # as floats of 32 bits
    books = fit_codebooks(vectors, parts=4, entries=7, rounds=3)
    want_books, want = plain(rows, 4, 7, 3)
    assert books.tolist() == want_books
    got = {r.vec_id: (bytes(r.code), r.error) for r in encode_vectors(vectors, books).collect()}
    assert got == want


def test_nearest_entry_among_many_and_equal_ones():
    draw = np.random.default_rng(4)
    for n, spread in ((1, 5), (16, 3), (150, 4), (150, 1000)):
        entries, rows = draw.integers(-spread, spread, (n, 3)), draw.integers(-spread, spread, (400, 3))
        distances = ((rows[:, None] - entries) ** 2).sum(axis=2)
        number, least = Codebook(entries).nearest(rows)
        assert (number == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def test_no_usable_vector(spark):
    vectors = spark.createDataFrame([(1, None), (2, [None])], "vec_id long, embedding array<double>")
    books = fit_codebooks(vectors)
    assert encode_vectors(vectors, books).collect() == []
