"""Repeated passages against a plain comparison of all positions."""

import random

import numpy as np
import pytest

from revscore.llm import repeats


def plain(texts, length, keep_first):
    """(bytes, removed, runs, kept) of each text, from a table of all strings of ``length`` bytes."""
    places = {}
    for number, text in enumerate(texts):
        for i in range(len(text) - length + 1):
            places.setdefault(text[i:i + length], []).append((number, i))
    gone = [bytearray(len(t)) for t in texts]
    for own in places.values():
        for number, i in own[1:] if keep_first else own if len(own) > 1 else []:
            gone[number][i:i + length] = b"\1" * length
    return [(len(t), sum(g), (b"\0" + bytes(g)).count(b"\0\1"),
             bytes(c for c, x in zip(t, g) if not x)) for t, g in zip(texts, gone)]


def made_up_texts():
    """Random letters with shared passages, a long run of one letter, copies, accents and short texts."""
    draw = random.Random(5)
    letters = lambda n: "".join(draw.choices("abcdefé ", k=n))
    shared = [letters(n) for n in (45, 60, 200)]
    texts = ["", None, "short", "a" * 700, letters(300)]
    for i in range(60):
        texts.append(letters(draw.randrange(80)) + draw.choice(shared) + letters(draw.randrange(50))
                     + draw.choice(shared)[draw.randrange(30):] + letters(20))
    return texts + texts[5:8]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("block", [repeats.BLOCK, 7])
def test_equals_a_plain_comparison(spark, documents, monkeypatch, keep_first, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    texts = made_up_texts()
    docs = documents(list(enumerate(texts))).repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(
        docs, length=40, keep_first=keep_first).collect()}
    want = plain([(t or "").encode() for t in texts], 40, keep_first)
    assert {i: (a, b, c, bytes(d)) for i, (a, b, c, d) in got.items()} == dict(enumerate(want))


def test_texts_longer_than_a_slice(spark, documents, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE", 1000)
    monkeypatch.setattr(repeats, "STRETCH", 64)
    texts = ["".join(random.Random(i % 2).choices("abcd", k=5000 + 300 * i)) for i in range(3)] + ["ab" * 2500]
    got = sorted(map(tuple, repeats.remove_repeats(documents(list(enumerate(texts))), length=40).collect()))
    want = plain([t.encode() for t in texts], 40, True)
    assert [(a, b, c, bytes(d)) for _, a, b, c, d in got] == want


def test_repeated_and_missing_ids(spark, documents):
    text = "".join(random.Random(1).choices("abcd", k=100))
    docs = documents([(7, text), (7, text), (None, text[:90]), (None, None)])
    first = sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(docs, length=40).collect())
    both = sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(
        docs, length=40, keep_first=False).collect())
    assert first == [(0, 0), (0, 0), (7, 90), (7, 90)]  # a missing id comes before all others
    assert both == [(0, 0), (0, 90), (7, 100), (7, 100)]


def test_no_texts(spark, documents):
    assert repeats.remove_repeats(documents([])).count() == 0


def test_longest_previous_factors():
    draw = np.random.default_rng(3)
    for n, limit in ((1, 5), (30, 7), (60, 100), (200, 13)):
        text = draw.integers(0, 2, n).astype(np.uint8)
        best, source = repeats.previous_factors(text, np.arange(n), limit)
        data = text.tobytes()
        for i in range(n):
            match = [next((k for k in range(min(n - i, limit)) if data[i + k] != data[j + k]),
                          min(n - i, limit)) for j in range(i)]
            assert best[i] == max(match, default=0)
            assert best[i] == 0 or match[source[i]] == best[i]
