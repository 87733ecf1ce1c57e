"""How the review vocabulary relates to the word lists.

Token counts are aggregated per token with partial aggregation, so the most
frequent words (a handful of tokens holding a large share of all rows) are
counted per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscore.operators.scoring import raw_tokens, tokenize
from revscore.session import job_location
from revscore.sources.sinks import write_once
from revscore.sources.wordlists import LIST_NAMES, WordLists


def lexicon_coverage(tokens: DataFrame, words: WordLists) -> DataFrame:
    """Per field: tokens, tokens in the lexicon, coverage and reviews with a hit.

    ``tokens`` are scorer tokens (``id, field, token, masked``); masked
    emoticons are left out.
    """
    lex = words.lexicon.select(F.col("token").alias("_k"), F.lit(True).alias("_hit"))
    t = tokens.filter(~F.col("masked")).select("id", "field", F.lower("token").alias("_l"))
    j = t.join(lex, t["_l"] == lex["_k"], "left")
    hit = F.coalesce("_hit", F.lit(False))
    per_review = j.groupBy("field", "id").agg(F.count(F.lit(1)).alias("_n"),
                                              F.sum(hit.cast("long")).alias("_h"))
    agg = per_review.groupBy("field").agg(
        F.sum("_n").cast("bigint").alias("n_tokens"),
        F.sum("_h").cast("bigint").alias("n_in_lexicon"),
        F.count_if(F.col("_h") > 0).alias("n_reviews_with_hit"))
    return agg.select("field", "n_tokens", "n_in_lexicon",
                      (F.col("n_in_lexicon") / F.col("n_tokens")).alias("coverage"),
                      "n_reviews_with_hit")


def unknown_token_frequency(tokens: DataFrame, words: WordLists, k: int = 100) -> DataFrame:
    """The ``k`` most frequent lower-cased word tokens that no word list knows.

    Tokens must contain a letter; a token is known when its lower-cased form
    is a lexicon, modifier or negation key. Ranked by occurrences, then token.
    """
    known = (words.lexicon.select("token").unionByName(words.modifiers.select("token"))
             .unionByName(words.negations.select("token")).distinct()
             .select(F.col("token").alias("_k")))
    t = tokens.filter(~F.col("masked") & F.col("token").rlike(r"\p{L}")).select(
        "id", F.lower("token").alias("token"))
    unknown = t.join(known, t["token"] == known["_k"], "left_anti")
    counts = unknown.groupBy("token").agg(F.count(F.lit(1)).alias("n"),
                                          F.count_distinct("id").alias("n_reviews"))
    top = counts.orderBy(F.desc("n"), "token").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n"), "token")).alias("rank"),
                      "token", "n", "n_reviews")


def word_list_use(segments: DataFrame, words: WordLists) -> DataFrame:
    """(list, token, used) for every key of the five lists.

    A key is used if the scorer ever finds it where it looks that list up:
    emoticons among the pieces between spaces, slang among the tokens before
    slang is replaced, lexicon and negations among the lower-cased final tokens,
    modifiers there too, also as written. ``segments`` are the scorer's. The distinct
    final tokens are stored, so that the lists share one pass over the texts.
    """
    tokens = write_once(tokenize(segments, words).where(~F.col("masked")).select("token").distinct(),
                        job_location(segments.sparkSession, "review_vocabulary"))
    lower = tokens.select(F.lower("token").alias("token"))
    places = {
        "lexicon": (words.lexicon, lower),
        "emoticons": (words.emoticons, segments.select(F.explode(F.split("emph_str", " ")).alias("token"))),
        "modifiers": (words.modifiers, lower.union(tokens)),
        "slang": (words.slang, raw_tokens(segments, words).where(~F.col("masked")).select(
            F.col("raw_token").alias("token"))),
        "negations": (words.negations, lower),
    }
    found = None
    for name, (keys, seen) in places.items():
        keys = keys.select("token")
        hits = seen.join(keys, "token", "left_semi").distinct().withColumn("used", F.lit(True))
        own = keys.join(hits, "token", "left").select(
            F.lit(name).alias("list"), "token", F.coalesce("used", F.lit(False)).alias("used"))
        found = own if found is None else found.union(own)
    return found


def word_list_coverage(use: DataFrame) -> DataFrame:
    """Per list: keys, used keys and their share, from :func:`word_list_use`; all lists, also empty ones."""
    lists = use.sparkSession.createDataFrame([(n,) for n in LIST_NAMES], "list string")
    counts = use.groupBy("list").agg(F.count("*").alias("n_keys"), F.count_if("used").alias("n_used"))
    return lists.join(counts, "list", "left").fillna(0).select(
        "list", "n_keys", "n_used", F.try_divide("n_used", "n_keys").alias("share_used"))


def learned_word_valence(reviews: DataFrame, words: WordLists,
                         prior_reviews: float = 20.0) -> DataFrame:
    """A valence for each word learned from star ratings.

    Each word's valence is the shrunken mean star deviation of the reviews
    using it, ``sum(stars - mean) / (n + prior_reviews)``, scaled so that a
    full star above the mean maps to +2 on the lexicon's scale. Words are the
    distinct lower-cased letter tokens of a review's text and title; every
    word a review uses counts once for it. ``lexicon_valence`` shows the
    lexicon's value for comparison. Rare words are kept: the prior pulls them
    towards 0, and ``n_reviews`` tells how many reviews a valence rests on.
    """
    rated = reviews.filter(F.col("overall").isNotNull())
    mu = rated.agg(F.avg("overall")).first()[0] or 0.0
    text = F.concat_ws(" ", F.coalesce("review_text", F.lit("")), F.coalesce("title", F.lit("")))
    toks = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+(?:'\p{L}+)*"), 0))
    per = rated.select("overall", F.explode(toks).alias("word"))
    agg = per.groupBy("word").agg(F.count(F.lit(1)).alias("n_reviews"),
                                  F.avg("overall").alias("mean_stars"),
                                  F.sum(F.col("overall") - F.lit(float(mu))).alias("_dev"))
    valence = F.greatest(F.lit(-4.0), F.least(F.lit(4.0),
                                              2.0 * F.col("_dev") / (F.col("n_reviews") + prior_reviews)))
    lex = words.lexicon.select(F.col("token").alias("word"), F.col("valence").alias("lexicon_valence"))
    return agg.select("word", "n_reviews", "mean_stars", valence.alias("learned_valence")) \
        .join(lex, "word", "left")
