"""Source differences against plain counting."""

import random
import re
from collections import Counter

import pytest

from revscore.llm import count_trees


def plain(rows, least_documents, limit):
    """The result's rows from plain loops over Python integers."""
    groups, held = {}, {}
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(
            c.lower() if c.isascii() else c for c in text or ""))
        groups.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        held.setdefault(lang, Counter()).update(set(terms))
    out = []
    for lang, own in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least_documents]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 5) // total for t in kept}

        all_, each = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}
        for source in own:
            pairs = [(sum(abs(each[source][t] - each[o][t]) for t in kept), o) for o in own if o != source]
            terms = [(each[source][t] - all_[t], t) for t in kept
                     if own[source][t] and each[source][t] > all_[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, limit)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_terms, set_groups", [(4096, 32), (4, 4)])
def test_equals_plain_counting(spark, monkeypatch, block_terms, set_groups):
    monkeypatch.setattr(count_trees, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(count_trees, "SET_GROUPS", set_groups)
    monkeypatch.setattr(count_trees, "MOST_COUNTED", 40)
    draw = random.Random(3)
    words = ["The", "the", "été", "Été", "日本", "a", "b1c", "x_y", "lamp", "ÀB", "ß", "😀", "don't", "z"]
    rows = [(draw.choice(["en", "en", "fr", None]), draw.choice(["s1", "s2", "s3", "s4", "s5", "é", None]),
             " ".join(draw.choices(words, k=draw.randrange(12)))) for _ in range(150)]
    rows += [("en", "no words", "12 34"), ("en", "null", None), ("xx", "alone", "rare"), ("yy", "a", ""),
             ("yy", "b", None)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(4)
    got = sorted(map(tuple, count_trees.source_divergence(docs, least_documents=5, limit=3).collect()))
    assert got == plain(rows, 5, 3)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string, term int")
    assert count_trees.source_divergence(docs).collect() == []
