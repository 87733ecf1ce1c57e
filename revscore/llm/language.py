"""Language identification by rank-order profiles of character n-grams.

A text's most frequent n-grams, in order of frequency, are compared with
each language's list: every n-gram adds how far out of place it is.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscore.llm.batches import map_columns, texts

#: N-grams in a profile.
PROFILE = 400
GRAMS = 1 << 16
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(text: str) -> np.ndarray:
    """Numbers below ``GRAMS`` for all runs of 1 to 3 letters; a word's edges count as one letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    if not len(points):
        return points
    letter = letters()[points]
    if not letter.any():
        return points[:0]
    inside = np.concatenate([[False], letter, [False]])
    points = np.concatenate([[0], np.where(letter, points, 0), [0]]).astype(np.uint32)
    kept = inside | np.concatenate([[True], inside[:-1]])  # one mark between words
    points = points[kept]
    scale = np.uint32(0x9E3779B1)
    one = (points + np.uint32(1)) * scale
    two = (one[:-1] ^ np.uint32(7)) * scale + one[1:]
    three = (two[:-1] ^ np.uint32(11)) * scale + one[2:]
    return np.concatenate([one[points > 0], two, three]) * scale >> np.uint32(16)


def ranked(text: str) -> np.ndarray:
    """The text's most frequent n-grams, the most frequent first, ties by number."""
    counts = np.bincount(grams(text), minlength=GRAMS)
    found = np.flatnonzero(counts)
    order = counts[found] * GRAMS + (GRAMS - 1 - found)
    if len(order) > PROFILE:
        order = np.partition(order, len(order) - PROFILE)[-PROFILE:]
    return GRAMS - 1 - np.sort(order)[::-1] % GRAMS


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, gram, place): each language's most frequent n-grams over all its texts."""
    def make():
        def count(column, langs):
            langs = np.array(langs.to_pylist(), object)
            own = [grams(t) for t in texts(column)]
            out = ([], [], [])
            for lang in sorted(set(langs)):
                counts = np.bincount(np.concatenate([g for g, k in zip(own, langs == lang) if k]),
                                     minlength=GRAMS)
                found = np.flatnonzero(counts)
                for values, more in zip(out, ([lang] * len(found), found, counts[found])):
                    values.extend(more)
            return out
        return count

    labelled = docs.where(F.col(lang_col).isNotNull()).select(text_col, lang_col)
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (map_columns(labelled, "lang string, gram int, n long", make)
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("place", F.row_number().over(order) - 1)
            .where(F.col("place") < PROFILE).select("lang", "gram", "place"))


def predict(docs: DataFrame, profiles: DataFrame, id_col: str = "doc_id", text_col: str = "text"
            ) -> DataFrame:
    """(id, lang_pred, score): the nearest language of each text.

    ``score`` runs from 0 (no n-gram in common) to 1 (the same order). A text
    without letters, or any text when no language was learned, is ``und``
    with score 0. A tie goes to the first language by name. The profiles hold
    ``PROFILE`` rows a language, so they fit in every task.
    """
    known = profiles.toPandas()
    langs = sorted(known.lang.unique())
    places = np.full((len(langs), GRAMS), PROFILE, np.int32)
    for i, lang in enumerate(langs):
        own = known[known.lang == lang]
        places[i, own.gram] = own.place
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def make():
        places = shared.value

        def nearest(ids, column):
            found, scores = [], []
            for text in texts(column):
                top = ranked(text)
                if not len(top) or not langs:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                there = places[:, top]
                away = np.where(there < PROFILE, np.abs(there - np.arange(len(top))), PROFILE)
                total = away.sum(axis=1)
                best = int(total.argmin())
                found.append(langs[best])
                scores.append(1 - float(total[best]) / (PROFILE * len(top)))
            return ids, found, scores
        return nearest

    return map_columns(docs.select(F.col(id_col).cast("long"), text_col),
                       f"`{id_col}` long, lang_pred string, score double", make)
