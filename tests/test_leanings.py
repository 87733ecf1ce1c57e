"""Reviewer leanings against a dense least-squares solution."""

import random
import tempfile

import numpy as np
import pytest

from revscore.operators.leanings import adjusted_scores


@pytest.mark.parametrize("penalty", [5.0, 0.1])
def test_equals_a_dense_solution(spark, penalty):
    """One product and one reviewer hold many reviews; some products share no reviewer with others."""
    draw = random.Random(6)
    rows = [(draw.choice(["p0", "p0", "p1", "p2", "p3"]), draw.choice(["r0", "r0", "r1", "r2", "r3", "r4"]),
             draw.uniform(-1, 1)) for _ in range(150)]
    rows += [("apart", "own", 0.9)] * 40 + [("apart", "other", -0.9)] + [("one", "once", 0.3)]
    missing = [(None, "r0", 1.0), ("p0", None, 1.0), ("p0", "r0", None), ("gone", "r0", None)]
    products, reviewers = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    a = np.zeros((len(rows) + len(reviewers), len(products) + len(reviewers)))
    b = np.zeros(len(a))
    for i, (p, r, s) in enumerate(rows):
        a[i, products.index(p)] = a[i, len(products) + reviewers.index(r)] = 1
        b[i] = s
    for j in range(len(reviewers)):
        a[len(rows) + j, len(products) + j] = penalty ** 0.5
    exact = np.linalg.lstsq(a, b, rcond=None)[0]
    scored = spark.createDataFrame(rows + missing, "asin string, reviewerID string, score double")
    target = tempfile.mkdtemp(prefix="revscore-lean-") + "/leanings"
    got = {r.asin: r for r in adjusted_scores(scored, target, penalty=penalty).collect()}
    assert sorted(got) == products
    for p, level in zip(products, exact):
        own = [s for q, _, s in rows if q == p]
        assert got[p].n == len(own) and got[p].mean_score == pytest.approx(np.mean(own))
        assert got[p].adjusted_score == pytest.approx(level, abs=1e-4)
    leanings = {r.reviewer: r.leaning for r in spark.read.parquet(target).collect()}
    assert leanings == pytest.approx(dict(zip(reviewers, exact[len(products):])), abs=1e-4)


def test_nothing_to_adjust(spark):
    scored = spark.createDataFrame([("p", "r", None)], "asin string, reviewerID string, score double")
    assert adjusted_scores(scored, tempfile.mkdtemp(prefix="revscore-lean-") + "/l").collect() == []
