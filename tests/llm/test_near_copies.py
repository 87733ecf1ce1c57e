import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from revscore.llm.components import components
from revscore.llm.near_copies import (classes_in_block, edits_within, near_copy_classes, near_pairs,
                                      pairs_in_groups, with_cells)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=14), st.lists(st.integers(0, 3), max_size=14),
       st.integers(0, 8))
def test_band_equals_full_alignment(a, b, most):
    assert edits_within(a, b, most) == (edit_distance(a, b) <= most)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=40), st.lists(st.integers(0, 3), max_size=40),
                          st.integers(0, 12)), min_size=1, max_size=8))
def test_pairs_aligned_together_equal_full_alignment(pairs):
    first, second = ([np.array(p[i], np.uint32) for p in pairs] for i in (0, 1))
    found = near_pairs(first, second, np.array([most for *_, most in pairs]))
    assert found.tolist() == [edit_distance(a, b) <= most for a, b, most in pairs]


def test_band_over_long_texts():
    rng = random.Random(1)
    a = [rng.randrange(500) for _ in range(5000)]
    b = a[:1500] + [99] * 20 + a[1510:4000] + a[4030:]
    assert edits_within(a, b, 60) and not edits_within(a, b, 40)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 130)]
    rows = components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == (
        {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)})
    assert len(rows) == 70


def test_classes_equal_brute_force(documents):
    rng = random.Random(3)
    made = [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 200)))
            for _ in range(30)]
    texts = list(made)
    for text in made[:12]:  # near-copies with two edits, in a chain
        for _ in range(3):
            words = texts[-1].split() if text == texts[-1] else text.split()
            words[rng.randrange(len(words))] = "new"
            del words[rng.randrange(len(words))]
            texts.append(" ".join(words))
    texts += [made[0].upper() + "!", made[20], None, "", " ... ", None, "one", "one", "One two"]
    rows = near_copy_classes(documents(enumerate(texts))).collect()
    assert len(rows) == len(texts)
    split = [(t or "").lower().replace("!", "").replace(".", "").split() for t in texts]
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            longest = max(len(split[i]), len(split[j]))
            if split[i] and split[j] and edit_distance(split[i], split[j]) <= 0.2 * longest:
                a, b = sorted((parent[i], parent[j]))
                parent = [a if p == b else p for p in parent]
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(parent))


def test_most_lone_pairs_at_the_least_similarity_are_found(documents):
    rng, texts, lengths = random.Random(8), [], (5, 10, 20, 38, 45, 100, 300)
    for n in lengths:
        for _ in range(60):
            words = [f"w{rng.randrange(10**9)}" for _ in range(n)]
            texts.append(" ".join(words))
            for place in rng.sample(range(n), n // 5):
                words[place] = "new"
            texts.append(" ".join(words))
    found = {r.doc_id: r.class_id for r in near_copy_classes(documents(enumerate(texts))).collect()}
    for i, n in enumerate(lengths):
        pairs = range(120 * i, 120 * (i + 1), 2)
        share = sum(found[a] == found[a + 1] for a in pairs) / len(pairs)
        print(n, round(share, 3))
        assert share >= 0.9, n


def test_odd_rows(documents):
    assert near_copy_classes(documents([])).count() == 0
    rows = near_copy_classes(documents([(None, "a b"), (5, "a b"), (5, "a b"), (None, "c"),
                                        (None, None)])).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in rows) == [
        (0, 0), (0, 0), (0, 5), (5, 5), (5, 5)]


def test_classes_within_blocks_equal_brute_force():
    rng, words, blocks = np.random.default_rng(5), [], []
    for block in range(12):
        base = rng.integers(0, 2**32, 40, dtype=np.uint32)
        for _ in range(int(rng.integers(1, 40))):
            text = base.copy()
            text[rng.random(40) < rng.choice([0.02, 0.1, 0.3])] = rng.integers(0, 2**32, dtype=np.uint32)
            words.append(text)
            blocks.append(block)
    expected = list(range(len(words)))
    for i in range(len(words)):
        for j in range(i):
            if blocks[i] == blocks[j] and edits_within(words[i].tolist(), words[j].tolist(), 8):
                a, b = sorted((expected[i], expected[j]))
                expected = [a if e == b else e for e in expected]
    known = [bytes([i % 256, i // 256]) for i in range(len(words))]
    assert classes_in_block(np.array(blocks), known, words, 0.8).tolist() == expected


def test_pairs_of_a_group_are_near_or_almost(spark):
    """Made-up texts of 800 words: 60 have a sixth of their words changed from the base, 10 a few."""
    rng = np.random.default_rng(7)
    vocabulary = rng.integers(0, 2**32, 50_000, dtype=np.uint32)
    base, texts = rng.choice(vocabulary, 800), []
    for i in range(70):
        text = base.copy()
        changed = rng.random(800) < (0.02 if i < 10 else 0.16)
        text[changed] = rng.choice(vocabulary, changed.sum())
        texts.append(text)
    names = [bytes([i]) for i in range(70)]
    words = spark.createDataFrame([(n, t.tobytes()) for n, t in zip(names, texts)], "digest binary, words binary")
    members = spark.createDataFrame([(key, n, n, 800, 0) for n in names for key in (1, 2)],
                                    "key long, digest binary, root binary, n_words long, begins int")
    found = {(r.a[0], r.b[0]) for r in pairs_in_groups(with_cells(members, words), 0.8).collect()}
    near = {(i, j) for j in range(70) for i in range(j)
            if edits_within(texts[i].tolist(), texts[j].tolist(), 160)}
    assert len(near) >= 600 and near <= found
    assert len(found - near) < 100  # of some 1,800 others
