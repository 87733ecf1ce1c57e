"""Rule-based review sentiment, scored as relational Spark work.

A review's text is split into sentences and its title kept whole; each piece
of text becomes rows of tokens. Word lists are looked up by broadcast joins and
the look-back rules (boosters, negation, capitals, contrast) are ``lag``
windows inside one sentence. Sentence scores are summed per sentence and
averaged per review.

Every window and aggregate is keyed by the review id first, and the review rows
are hash-partitioned on that id before anything is exploded. Token rows
therefore never cross the network: one shuffle of review rows serves the whole
scorer, and the final join back to the review rows is co-partitioned.

Scoring rules, per token after masking, tokenizing, slang expansion and
punctuation removal:

1. A token that is a modifier (exact case), or whose lower-cased form is not in
   the lexicon, scores 0 and skips rules 2 and 3. Otherwise its valence is the
   lexicon value.
2. An all-capitals token in a sentence that mixes capitals and other tokens
   gains 0.733 in the direction of its sign.
3. For each distance d = 1, 2, 3 back, unless that token is itself in the
   lexicon: a modifier there adds +/-0.293 (sign-following, with its own
   capitals bonus), damped by 1, 0.95, 0.90; then a negator there multiplies
   by -0.74, except the "never so/this" (x1.25) and "without doubt" (x1)
   patterns.
4. Tokens before the first "but" are halved; those after it count 1.5 times.

A sentence's sum, rounded to 9 places, gains punctuation emphasis in the
direction of its sign and is squashed by S / sqrt(S^2 + 15).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscore.functions.text import (
    EMOTICON_PLACEHOLDER,
    PUNCTUATION_MARKS,
    SENTENCE_PATTERN,
    count_char,
    has_content,
    is_upper_word,
    split_on_spaces,
    strip_ws,
    word_tokens,
)
from revscore.sources.reviews import distinct_documents
from revscore.sources.wordlists import WordLists

# Scoring constants of the rule set.
CAPS_SCALAR = 0.733
NEGATION_SCALAR = -0.74
DISTANCE_DAMPING = {1: 1.0, 2: 0.95, 3: 0.90}
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
EXCLAMATION_STEP = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_STEP = 0.18
MANY_QUESTIONS = 0.96
NORMALIZE_ALPHA = 15.0
SUM_DECIMALS = 9

#: Reviews that one task scores, about.
REVIEWS_PER_PARTITION = 5000

SENTENCE_KEY = ["id", "field", "sent_pos"]
TOKEN_ORDER = ["piece_pos", "tok_in_piece", "sub_pos"]


def _sentence_window():
    return Window.partitionBy(*SENTENCE_KEY).orderBy(*TOKEN_ORDER)


def _whole_sentence():
    return _sentence_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def scoring_partitions(spark, n_reviews: int = 0) -> int:
    """Partitions for ``n_reviews`` id-partitioned review rows.

    Not left to adaptive coalescing: a review row becomes tens of token rows
    after the shuffle, so shuffled bytes understate the work. At least the
    configured shuffle partitions and twice the default parallelism, and enough
    that a task's memory does not grow with the number of reviews.
    """
    conf = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(conf, 2 * spark.sparkContext.defaultParallelism,
               -(-n_reviews // REVIEWS_PER_PARTITION))


def partition_by_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Hash-partition on the id."""
    return df.repartition(scoring_partitions(df.sparkSession, df.count()), id_col)


def prepare_reviews(reviews: DataFrame, id_col: str = "id", text_col: str = "review_text",
                    title_col: str = "title", partition: bool = True) -> DataFrame:
    """Rename to ``id, review_text, title`` and hash-partition on ``id``.

    The one shuffle of the scorer happens here, on review rows; everything
    downstream keeps this partitioning.
    """
    df = reviews.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("review_text"),
        F.col(title_col).alias("title"),
    )
    return partition_by_id(df) if partition else df


def segments(reviews: DataFrame, fields: tuple[str, ...] = ("text", "title")) -> DataFrame:
    """One row per text sentence and per title.

    ``reviews`` has ``id, review_text, title``. Text is split into trimmed
    sentences; a title is tokenized from its first sentence only, but its
    punctuation emphasis is counted on the whole title. Blank or null fields
    give no rows. Columns: ``id, field, sent_pos, n_sentences, tok_str,
    emph_str``.
    """
    # Sentences are computed once per review in their own projection; the
    # array functions below only read the resulting columns.
    text = F.coalesce(F.col("review_text"), F.lit("")) if "text" in fields else F.lit("")
    pre = reviews.select(
        "id",
        F.transform(F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0), strip_ws).alias("_sents"),
        F.when(F.coalesce(has_content(F.col("title")), F.lit(False)), F.col("title"))
        .alias("_title") if "title" in fields else F.lit(None).cast("string").alias("_title"),
    ).select("id", "_sents", F.size("_sents").alias("_n"), "_title",
             strip_ws(F.regexp_extract(F.col("_title"), SENTENCE_PATTERN, 0)).alias("_first"))
    text_rows = F.transform(F.col("_sents"), lambda s, i: F.struct(
        F.lit("text").alias("field"), i.alias("sent_pos"), F.col("_n").alias("n_sentences"),
        s.alias("tok_str"), s.alias("emph_str")))
    title_rows = F.filter(
        F.array(F.struct(F.lit("title").alias("field"), F.lit(0).alias("sent_pos"),
                         F.lit(1).alias("n_sentences"), F.col("_first").alias("tok_str"),
                         F.col("_title").alias("emph_str"))),
        lambda x: x["emph_str"].isNotNull())
    return pre.select("id", F.inline(F.concat(text_rows, title_rows)))


def _with_raw_emphasis(seg: DataFrame) -> DataFrame:
    return seg.withColumn("n_excl", count_char(F.col("emph_str"), "!")).withColumn(
        "n_quest", count_char(F.col("emph_str"), "?"))


def masked_punctuation(seg: DataFrame, words: WordLists) -> DataFrame | None:
    """Counts of '!' and '?' inside masked emoticons, per segment.

    Emphasis is counted on the masked string, so emoticons holding '!' or '?'
    must not count. Returns None when no emoticon key holds either mark,
    which lets callers skip the join entirely.
    """
    emo = words.emoticons.filter(F.col("token").rlike(r"[!?]"))
    if not words.emoticons_hold_marks:
        return None
    pieces = seg.select(*SENTENCE_KEY, F.explode(F.filter(
        F.split("emph_str", " "), lambda p: p.rlike(r"[!?]"))).alias("piece"))
    hits = pieces.join(emo.select(F.col("token").alias("piece")), "piece")
    return hits.groupBy(*SENTENCE_KEY).agg(
        F.sum(count_char(F.col("piece"), "!")).alias("masked_excl"),
        F.sum(count_char(F.col("piece"), "?")).alias("masked_quest"),
    )


def raw_tokens(seg: DataFrame, words: WordLists) -> DataFrame:
    """Tokens of each segment before slang is replaced, in the column ``raw_token``.

    Space-separated pieces that equal an emoticon key are masked; the rest are
    split into word tokens.
    """
    carry = [c for c in seg.columns if c not in ("tok_str", "emph_str")]
    pieces = seg.select(*carry, F.posexplode(F.split("tok_str", " ")).alias("piece_pos", "piece"))
    pieces = pieces.filter(F.col("piece") != "")
    emo = words.emoticons.select(F.col("token").alias("piece"), F.lit(True).alias("masked"))
    pieces = pieces.join(emo, "piece", "left").withColumn(
        "masked", F.coalesce("masked", F.lit(False)))

    toks = F.when(F.col("masked"), F.array(F.lit(EMOTICON_PLACEHOLDER))).otherwise(
        word_tokens(F.col("piece")))
    return pieces.select(*carry, "piece_pos", "masked",
                         F.posexplode(toks).alias("tok_in_piece", "raw_token"))


def tokenize(seg: DataFrame, words: WordLists) -> DataFrame:
    """Scorer tokens of each segment, in order.

    From :func:`raw_tokens`, slang tokens become the words of their expansion
    (one pass); listed punctuation is dropped, except that in a run of marks
    every second one stays. Columns carried from ``seg`` other than the
    strings ride along.
    """
    carry = [c for c in seg.columns if c not in ("tok_str", "emph_str")]
    raw = raw_tokens(seg, words)
    slang = words.slang.select(F.col("token").alias("raw_token"), "expansion")
    raw = raw.join(slang, "raw_token", "left")
    expanded = F.when(F.col("expansion").isNotNull() & ~F.col("masked"),
                      split_on_spaces(F.col("expansion"))).otherwise(F.array("raw_token"))
    toks = raw.select(*carry, "piece_pos", "tok_in_piece", "masked",
                      F.posexplode(expanded).alias("sub_pos", "token"))

    w = _sentence_window()
    is_mark = F.col("token").isin(PUNCTUATION_MARKS) & ~F.col("masked")
    toks = toks.withColumn("is_mark", is_mark).withColumn("rn", F.row_number().over(w))
    toks = toks.withColumn("last_kept", F.max(F.when(~F.col("is_mark"), F.col("rn"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    run_offset = F.col("rn") - F.coalesce("last_kept", F.lit(0)) - 1
    kept = toks.filter(~F.col("is_mark") | (run_offset % 2 == 1))
    return kept.drop("is_mark", "rn", "last_kept")


def _caps_bonus(v: Column) -> Column:
    return F.when(v > 0, F.lit(CAPS_SCALAR)).otherwise(F.lit(-CAPS_SCALAR))


def _in(c: Column, *words: str) -> Column:
    return F.coalesce(c.isin(*words), F.lit(False))


def _negation_factor(d: int, p1: Column, p2: Column, p3: Column) -> Column:
    l1, l2, l3 = p1["lower"], p2["lower"], p3["lower"]
    if d == 1:
        return F.when(p1["neg"], F.lit(NEGATION_SCALAR)).otherwise(F.lit(1.0))
    if d == 2:
        return (F.when((l2 == "never") & _in(l1, "so", "this"), F.lit(1.25))
                .when((l2 == "without") & (l1 == "doubt"), F.lit(1.0))
                .when(p2["neg"], F.lit(NEGATION_SCALAR)).otherwise(F.lit(1.0)))
    never_so = ((l3 == "never") & _in(l2, "so", "this")) | _in(l1, "so", "this")
    without_doubt = (l3 == "without") & ((l2 == "doubt") | (l1 == "doubt"))
    return (F.when(never_so, F.lit(1.25)).when(without_doubt, F.lit(1.0))
            .when(p3["neg"], F.lit(NEGATION_SCALAR)).otherwise(F.lit(1.0)))


def score_tokens(tokens: DataFrame, words: WordLists) -> DataFrame:
    """Valence of every token after rules 1-4.

    Adds ``tok_pos`` (position among the kept tokens), ``token_lower``, ``listed``
    (whether the lexicon, the modifiers or the negations hold it) and ``valence``.
    """
    vocab = words.lookup
    exact_mods = words.modifiers.select(F.col("token"), F.lit(True).alias("is_mod_exact"))
    t = tokens.withColumn("token_lower", F.lower("token"))
    t = t.join(vocab, t["token_lower"] == vocab["key"], "left").drop("key")
    t = t.join(exact_mods, "token", "left")
    live = ~F.col("masked")
    t = t.select(
        *[c for c in t.columns if c not in ("in_lexicon", "is_negation", "mod_scalar",
                                             "valence", "is_mod_exact")],
        (F.coalesce("in_lexicon", F.lit(False)) & live).alias("in_lex"),
        F.col("in_lexicon").isNotNull().alias("listed"),
        F.when(live, F.col("valence")).alias("lex_valence"),
        F.when(live, F.col("mod_scalar")).alias("mod_scalar"),
        (live & (F.coalesce("is_negation", F.lit(False)) | (F.col("token_lower") == "n't"))).alias("neg"),
        (F.coalesce("is_mod_exact", F.lit(False)) & live).alias("is_mod_exact"),
        is_upper_word(F.col("token")).alias("upper"),
    )

    w = _sentence_window()
    whole = _whole_sentence()
    ctx = F.struct(F.col("token_lower").alias("lower"), "in_lex", "mod_scalar", "upper", "neg")
    order_key = F.struct(*TOKEN_ORDER)
    t = t.select(
        *t.columns,
        (F.row_number().over(w) - 1).alias("tok_pos"),
        *[F.lag(ctx, d).over(w).alias(f"p{d}") for d in (1, 2, 3)],
        F.count(F.lit(1)).over(whole).alias("n_tok"),
        F.sum(F.col("upper").cast("int")).over(whole).alias("n_upper"),
        F.min(F.when(F.col("token_lower") == "but", order_key)).over(whole).alias("first_but"),
    )

    mixed = (F.col("n_upper") > 0) & (F.col("n_upper") < F.col("n_tok"))
    scored = ~F.col("is_mod_exact") & F.col("in_lex")
    t = t.withColumn("mixed", mixed).withColumn("scored", scored)
    v = F.when(F.col("scored"), F.col("lex_valence")).otherwise(F.lit(0.0))
    v = F.when(F.col("scored") & F.col("upper") & F.col("mixed"), v + _caps_bonus(v)).otherwise(v)
    t = t.withColumn("v", v)
    p1, p2, p3 = F.col("p1"), F.col("p2"), F.col("p3")
    for d, p in ((1, p1), (2, p2), (3, p3)):
        cur = F.col("v")
        scalar = F.when(
            p["mod_scalar"].isNotNull(),
            F.when(cur < 0, -p["mod_scalar"]).otherwise(p["mod_scalar"])
            + F.when(p["upper"] & F.col("mixed"), _caps_bonus(cur)).otherwise(F.lit(0.0)),
        ).otherwise(F.lit(0.0)) * F.lit(DISTANCE_DAMPING[d])
        applies = F.col("scored") & p.isNotNull() & ~p["in_lex"]
        t = t.withColumn("v", F.when(applies, (cur + scalar) * _negation_factor(d, p1, p2, p3))
                         .otherwise(cur))

    contrast = (F.when(F.col("first_but").isNull(), F.lit(1.0))
                .when(order_key < F.col("first_but"), F.lit(BEFORE_BUT))
                .when(order_key > F.col("first_but"), F.lit(AFTER_BUT))
                .otherwise(F.lit(1.0)))
    t = t.withColumn("valence", F.col("v") * contrast)
    return t.drop("p1", "p2", "p3", "n_tok", "n_upper", "first_but", "mixed", "scored", "v",
                  "in_lex", "lex_valence", "mod_scalar", "neg", "is_mod_exact", "upper")


def emphasis(n_excl: Column, n_quest: Column) -> Column:
    """Punctuation amplifier from the counts of '!' and '?'."""
    excl = F.least(n_excl, F.lit(MAX_EXCLAMATIONS)) * F.lit(EXCLAMATION_STEP)
    quest = (F.when(n_quest <= 1, F.lit(0.0))
             .when(n_quest <= 3, n_quest * F.lit(QUESTION_STEP))
             .otherwise(F.lit(MANY_QUESTIONS)))
    return excl + quest


def compound(valence_sum: Column, amp: Column) -> Column:
    """S = sum + sign(sum) * emphasis, squashed into [-1, 1]; 0 for a zero sum."""
    s = valence_sum + F.signum(valence_sum) * amp
    norm = s / F.sqrt(s * s + F.lit(NORMALIZE_ALPHA))
    return F.when(valence_sum == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), norm)))


def _sentence_sums(scored_tokens: DataFrame, gathered: Column | None = None) -> DataFrame:
    more = [] if gathered is None else [F.collect_set(gathered).alias("gathered")]
    return scored_tokens.groupBy(*SENTENCE_KEY).agg(
        F.round(F.sum("valence"), SUM_DECIMALS).alias("valence_sum"),
        F.max("n_sentences").alias("n_sentences"),
        F.max("n_excl").alias("n_excl"),
        F.max("n_quest").alias("n_quest"),
        *more,
    )


def _merge_by_sentence(*parts: DataFrame) -> DataFrame:
    """Combine per-sentence rows from several branches into one row per sentence.

    A union followed by an aggregate keeps the id partitioning (a join on the
    three sentence keys would re-shuffle both sides). ``valence_sum`` stays
    null for a sentence no part scored.
    """
    cols = ["valence_sum", "n_sentences", "n_excl", "n_quest", "masked_excl", "masked_quest",
            "has_tokens"]
    types = {"has_tokens": "boolean", "valence_sum": "double", "gathered": "array<string>"}
    more = []
    if "gathered" in parts[0].columns:
        cols.append("gathered")
        more.append(F.flatten(F.collect_list("gathered")).alias("gathered"))
    aligned = [p.select(*SENTENCE_KEY, *[(F.col(c) if c in p.columns else F.lit(None)).cast(
        types.get(c, "int")).alias(c) for c in cols]) for p in parts]
    both = aligned[0]
    for p in aligned[1:]:
        both = both.unionByName(p)
    return both.groupBy(*SENTENCE_KEY).agg(
        F.max("valence_sum").alias("valence_sum"),
        F.max("n_sentences").alias("n_sentences"),
        F.max("n_excl").alias("n_excl"),
        F.max("n_quest").alias("n_quest"),
        F.coalesce(F.sum("masked_excl"), F.lit(0)).alias("masked_excl"),
        F.coalesce(F.sum("masked_quest"), F.lit(0)).alias("masked_quest"),
        F.coalesce(F.max("has_tokens"), F.lit(False)).alias("has_tokens"),
        *more,
    )


def _apply_emphasis(merged: DataFrame) -> DataFrame:
    amp = emphasis(F.col("n_excl") - F.col("masked_excl"), F.col("n_quest") - F.col("masked_quest"))
    out = merged.withColumn("valence_sum", F.coalesce("valence_sum", F.lit(0.0))) \
        .withColumn("emphasis", amp) \
        .withColumn("compound", compound(F.col("valence_sum"), F.col("emphasis")))
    return out.drop("masked_excl", "masked_quest", "has_tokens")


class Scorer:
    """Scores prepared reviews (``id, review_text, title``) with one set of word lists."""

    def __init__(self, words: WordLists):
        self.words = words

    def segments(self, reviews: DataFrame, fields=("text", "title")) -> DataFrame:
        return _with_raw_emphasis(segments(reviews, fields))

    def tokens(self, seg: DataFrame) -> DataFrame:
        return tokenize(seg, self.words)

    def token_scores(self, seg: DataFrame) -> DataFrame:
        return score_tokens(self.tokens(seg), self.words)

    def sentence_scores(self, seg: DataFrame, all_sentences: bool = False,
                        gathered: Column | None = None) -> DataFrame:
        """``id, field, sent_pos, n_sentences, valence_sum, emphasis, compound``.

        By default only sentences with tokens get a row (the others score 0);
        ``all_sentences`` adds the rest with a zero sum. ``gathered`` is an
        expression over scored tokens: its distinct values in a sentence, without
        nulls, become the array column of that name.
        """
        sums = _sentence_sums(self.token_scores(seg), gathered).withColumn("has_tokens", F.lit(True))
        parts = [sums]
        if all_sentences:
            parts.append(seg.select(*SENTENCE_KEY, "n_sentences", "n_excl", "n_quest"))
        masked = masked_punctuation(seg, self.words)
        if masked is not None:
            parts.append(masked)
        merged = _merge_by_sentence(*parts)
        if not all_sentences:
            merged = merged.filter("has_tokens")
        return _apply_emphasis(merged)

    def field_scores(self, reviews: DataFrame) -> DataFrame:
        """Per review id: ``text_score`` and ``title_score`` (null when absent).

        Only reviews whose text or title had tokens get a row.
        """
        sc = self.sentence_scores(self.segments(reviews))
        return sc.groupBy("id").agg(
            (F.sum(F.when(F.col("field") == "text", F.col("compound")))
             / F.max(F.when(F.col("field") == "text", F.col("n_sentences")))).alias("text_score"),
            F.max(F.when(F.col("field") == "title", F.col("compound"))).alias("title_score"),
        )


def scorable(text: Column, title: Column) -> Column:
    """Both text and title hold a non-blank character."""
    return F.coalesce(has_content(text) & has_content(title), F.lit(False))


def score_reviews(reviews: DataFrame, words: WordLists, id_col: str = "id",
                  text_col: str = "review_text", title_col: str = "title",
                  out_col: str = "polarity", columns: Sequence[str] | None = None,
                  copies: bool = False) -> DataFrame:
    """Every review row with ``out_col``: mean of text and title scores in [-1, 1].

    Null when the text or the title is null or blank. ``columns`` are the input
    columns to keep, all by default. ``id_col`` must identify a review; with
    ``copies``, rows with the same id are copies of one review, of which one is kept.

    Texts to score and kept columns are partitioned on the id apart from each
    other, so a text that nobody reads later is shuffled once. Copies are
    dropped inside these partitions, whose size does not grow with the input.
    """
    columns = list(columns or reviews.columns)
    n = scoring_partitions(reviews.sparkSession, reviews.count())

    def dealt(df: DataFrame) -> DataFrame:
        df = df.repartition(n, id_col)
        return distinct_documents(df, id_col) if copies else df

    ready = scorable(F.col(text_col), F.col(title_col))
    base = dealt(reviews.select(*columns, ready.alias("_scorable")))
    if copies and {text_col, title_col} <= set(columns):
        texts = base.where("_scorable")  # the score belongs to the copy that is kept
    else:
        texts = dealt(reviews.where(ready).select(id_col, text_col, title_col))
    fs = Scorer(words).field_scores(prepare_reviews(texts, id_col, text_col, title_col, partition=False))
    out = base.join(fs.withColumnRenamed("id", id_col), id_col, "left")
    polarity = F.when(
        F.col("_scorable"),
        (F.coalesce("text_score", F.lit(0.0)) + F.coalesce("title_score", F.lit(0.0))) / 2.0,
    )
    return out.select(*columns, polarity.alias(out_col))
