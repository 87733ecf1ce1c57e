"""How far the sources of a language differ in their words, priced on shared trees of counts.

Every group of documents (language, source) has a tree over the language's terms,
with the group's counts as leaves. Trees are hash-consed: equal subtrees, in any
group, are one node. Two trees are walked down together. A pair of nodes that
comes up several times is walked once and remembered with its number, so each
pair of counts is priced once, however many terms have it.

Terms are cut into blocks of bounded size, each a subtree of its own, and groups
into sets, so that a task sees a few thousand terms of a few dozen groups.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscore.llm.batches import stored, stream_columns

#: Bytes as they are compared: letters in lower case, anything else in ASCII as a space. Every
#: character beyond ASCII counts as a letter.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
#: A term counts if so many documents of its language hold it.
DOCUMENTS = 30
#: Added to every count; shares are whole numbers of billionths, from 1.
SMOOTHING, SCALE = 5, 1_000_000_000
#: Terms of a tree, and groups that meet in one task (half of them on either side).
BLOCK_TERMS, SET_GROUPS = 4096, 32
#: Different terms that a task counts before it hands them on.
MOST_COUNTED = 500_000
LIMIT = 50


def term_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(lang, source, term, n, docs) of all groups; every group also has a row for the term ''."""
    def rows(groups):
        out = ([], [], [], [], [])
        for (lang, source), (counts, found) in groups.items():
            for values, more in zip(out, ([lang] * len(counts), [source] * len(counts), counts,
                                          counts.values(), (found[term] for term in counts))):
                values.extend(more)
        return out

    def process(steps):
        groups = defaultdict(lambda: (Counter({b"": 0}), Counter()))
        for langs, sources, column in steps:
            for lang, source, text in zip(*(c.to_pylist() for c in (langs, sources, column))):
                counts, found = groups[lang, source]
                terms = text.translate(LETTERS).split()
                counts.update(terms)
                found.update(set(terms))
            if sum(len(counts) for counts, _ in groups.values()) > MOST_COUNTED:
                yield rows(groups)
                groups.clear()
        yield rows(groups)

    filled = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")),
                         F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")))
    return (stream_columns(filled, "lang string, source string, term string, n long, docs long", process)
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: Column, total: Column) -> Column:
    """A count's share of the smoothed ``total``, exact for counts of any size."""
    return F.lit(1) + F.call_function("div", (count + SMOOTHING).cast("decimal(28,0)") * SCALE, total)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays; a count of -1 stands for no term and has no share."""
    if counts.max(initial=0) > (2 ** 63 - 1) // SCALE - SMOOTHING:
        counts = counts.astype(object)
    return np.where(counts < 0, 0, 1 + (counts + SMOOTHING) * SCALE // totals).astype(np.int64)


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """(root of each row, children of the nodes level by level from the top, counts of the leaves).

    ``counts`` has a power of two of columns.
    """
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes, levels, n = nodes.reshape(counts.shape), [], len(leaves)
    while nodes.shape[1] > 1:
        pairs, nodes = np.unique(nodes[:, ::2] * n + nodes[:, 1::2], return_inverse=True)
        levels.insert(0, (pairs // n, pairs % n))
        nodes, n = nodes.reshape(len(counts), -1), len(pairs)
    return nodes[:, 0], levels, leaves


def walk(roots: np.ndarray, levels: list, leaves: np.ndarray, totals: np.ndarray, first: int,
         others: np.ndarray) -> np.ndarray:
    """The summed differences in share between tree ``first`` and each of the trees ``others``.

    The walks go side by side; what is remembered holds for one pair of trees. A pair
    of nodes and how often it came up are parts of one number, which makes equal pairs
    neighbours once the numbers are sorted.
    """
    node = max(len(leaves), *(len(left) for left, _ in levels), 1).bit_length()
    often = len(levels) + 1
    tree, times = np.arange(len(others)), np.ones(len(others), np.int64)
    a, b = np.full(len(others), roots[first]), roots[others]
    for left, right in levels:
        pairs = np.concatenate([(tree << node | side[a]) << node | side[b] for side in (left, right)])
        pairs = np.sort(pairs << often | np.tile(times, 2))
        key = pairs >> often
        new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        times, key = np.add.reduceat(pairs & (1 << often) - 1, new), key[new]
        tree, a, b = key >> 2 * node, key >> node & (1 << node) - 1, key & (1 << node) - 1
    price = np.abs(shares(leaves[a], totals[first]) - shares(leaves[b], totals[others[tree]]))
    total = np.zeros(len(others), np.int64)
    np.add.at(total, tree, price * times)
    return total


def compare_block(table: pa.Table) -> pa.Table:
    """(lang, source, other, value) of the pairs of groups that meet in a block of terms."""
    lang, left, right = (table[c][0].as_py() for c in ("lang", "left", "right"))
    terms, table = table["term"].combine_chunks().drop_null().unique(), table.filter(
        table["source"].is_valid())
    source, n, term = (table[c].combine_chunks() for c in ("source", "n", "term"))
    groups = source.dictionary_encode()
    row, names = groups.indices.to_numpy(), groups.dictionary
    totals, sets = np.ones(len(names), object), np.zeros(len(names), np.int64)
    totals[row] = [max(1, int(t)) for t in table["total"].to_pylist()]
    sets[row] = table["set"].to_numpy()
    if all(t < 2 ** 63 for t in totals):
        totals = totals.astype(np.int64)
    real = np.flatnonzero(term.is_valid().to_numpy(zero_copy_only=False))
    column = pc.index_in(term.take(pa.array(real)), terms).to_numpy()
    amount, n_terms = n.to_numpy()[real], len(terms)
    usual = np.argsort(-np.bincount(column, amount, n_terms), kind="stable")  # alike counts side by side
    place = np.empty(n_terms, np.int64)
    place[usual] = np.arange(n_terms)
    counts = np.full((len(names), 1 << max(0, n_terms - 1).bit_length()), -1, np.int64)
    counts[:, :n_terms] = 0
    counts[row[real], place[column]] = amount
    trees, found = shared_trees(counts) if len(counts) else (), ([], [], [])
    for first in np.flatnonzero(sets == left):
        others = np.flatnonzero(sets == right)
        others = others[others > first] if left == right else others
        if len(others):
            for values, more in zip(found, (np.full(len(others), first), others,
                                            walk(*trees, totals, first, others))):
                values.append(more)
    a, b, value = (np.concatenate(v) if v else np.zeros(0, np.int64) for v in found)
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": names.take(pa.array(a)),
                     "other": names.take(pa.array(b)), "value": pa.array(value, pa.int64())})


def kept_terms(counts: DataFrame, least_documents: int) -> DataFrame:
    """(lang, term, in_lang) of the terms that enough documents of their language hold."""
    return (counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"))
            .where((F.col("docs") >= least_documents) & (F.col("term") != "")).drop("docs"))


def small(table: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``table``, to be broadcast if it has few rows."""
    return F.broadcast(table) if table.count() <= most else table


def source_divergence(docs: DataFrame, text_col: str = "text", least_documents: int = DOCUMENTS,
                      limit: int = LIMIT) -> DataFrame:
    """Which sources of a language are unlike, and the terms that set each one apart.

    Columns: lang, source, part, item, value, rank. Part ``pair`` has every other
    source of the language, with the summed differences in term shares. Part
    ``term`` has up to ``limit`` terms that the source uses more than its language
    does, with the difference. Shares are billionths of all kept terms, each count
    raised by 5. A null text, lang or source is empty; repeated rows count again.
    Groups without any term have pairs, but no terms of their own.
    """
    counts = stored(term_counts(docs, text_col))
    kept = stored(kept_terms(counts, least_documents))
    own = stored(counts.join(kept, ["lang", "term"]))
    langs = counts.select("lang").distinct().join(
        kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("size")), "lang",
        "left").fillna(0)
    sizes = own.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = counts.where("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left").fillna(0)
    whole = (F.col("size") + SMOOTHING * F.col("terms").cast("decimal(20,0)"))
    langs = stored(langs.select("lang", "terms", whole.alias("lang_total")))
    per_lang = groups.groupBy("lang").agg(F.ceil(F.count("*") / (SET_GROUPS // 2)).alias("sets"))
    groups = stored(groups.join(small(langs), "lang").join(small(per_lang), "lang").select(
        "lang", "source", whole.alias("total"), "lang_total", "sets",
        F.ceil(F.col("terms") / BLOCK_TERMS).alias("blocks"),
        F.pmod(F.xxhash64("source"), "sets").alias("set")))
    return divergent_pairs(own, kept, groups).union(telling_terms(own, groups, limit))


def divergent_pairs(own: DataFrame, kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Part ``pair`` of the result, from the groups' counts of kept terms."""
    def upto(last: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), last))

    columns = ["lang", "source", "total", "set", "block", "term", "n", "left", "right"]
    block = F.pmod(F.xxhash64("term"), "blocks").alias("block")
    counted = own.join(small(groups), ["lang", "source"]).select("*", block)
    empty = groups.select("*", upto(F.greatest(F.col("blocks"), F.lit(1)) - 1).alias("block")).withColumns(
        {"term": F.lit(None).cast("string"), "n": F.lit(0).cast("long")})
    met = [rows.withColumn("partner", upto(F.col("sets") - 1)).withColumns(
        {"left": F.least("set", "partner"), "right": F.greatest("set", "partner")}).select(columns)
        for rows in (counted, empty)]
    # Terms that no group of a task has still count there, as their shares differ by the groups' sizes.
    known = (kept.join(small(groups.select("lang", "blocks", "sets").distinct()), "lang").select("*", block)
             .withColumn("right", upto(F.col("sets") - 1)).withColumn("left", upto(F.col("right"))))
    known = known.select(*(F.col(c) if c in known.columns else F.lit(None).alias(c) for c in columns))
    both = F.inline(F.array(F.struct("source", "other"), F.struct(F.col("other").alias("source"),
                                                                  F.col("source").alias("other"))))
    values = (met[0].union(met[1]).union(known).groupBy("lang", "block", "left", "right")
              .applyInArrow(compare_block, "lang string, source string, other string, value long")
              .select("lang", both, "value")
              .groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"),
                         "value").withColumn("rank", F.row_number().over(order))


def telling_terms(own: DataFrame, groups: DataFrame, limit: int) -> DataFrame:
    """Part ``term`` of the result. Each task ranks its own terms first and passes on ``limit`` a group."""
    more = share(F.col("n"), F.col("total")) - share(F.col("in_lang"), F.col("lang_total"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (own.where("n > 0").join(small(groups), ["lang", "source"])
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                    more.cast("long").alias("value"))
            .where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit))
