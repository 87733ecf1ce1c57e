"""Reference SQL (DuckDB) for the scorer and the queries built directly on it.

The same rules as :mod:`revscore.operators.scoring`, stated as one chain of
SQL steps over the input tables registered as views: sentences, pieces,
masked emoticons, tokens, clitics, slang, punctuation runs, look-ups,
look-backs, sentence sums, review polarity.
"""

from __future__ import annotations

from revscore.functions.text import (CLITICS, EMOTICON_PLACEHOLDER, PUNCTUATION_MARKS,
                                     SENTENCE_PATTERN)
from revscore.sources.wordlists import (LOAD_EMOTICONS_SQL, LOAD_LEXICON_SQL,
                                        LOAD_MODIFIERS_SQL, LOAD_NEGATIONS_SQL, LOAD_SLANG_SQL)


# Words with inner apostrophes or hyphens, runs of '!' and '?', ellipses, single other characters.
_TOKEN = r"[\p{L}\p{N}]+(?:['-][\p{L}\p{N}]+)*|[!?]+|\.{3,}|[^ \t\r\n]"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_WS = "E' \\t\\r\\n'"
_CONTRACTION = _q(r"(?i)^(.+?)(" + "|".join(CLITICS) + r")$")
_MARKS = ", ".join(_q(m) for m in PUNCTUATION_MARKS)
_HAS = "regexp_matches({c}, '[^ \\t\\r\\n]')"
_SCORABLE = (f"review_text IS NOT NULL AND title IS NOT NULL AND {_HAS.format(c='review_text')} "
             f"AND {_HAS.format(c='title')}")
_SENTENCE_KEY = "id, field, sent_pos"
_W = f"PARTITION BY {_SENTENCE_KEY} ORDER BY rn"


def _lagged(d: int) -> str:
    return ", ".join(f"lag({c}, {d}) OVER (PARTITION BY {_SENTENCE_KEY} ORDER BY pos) AS {c}{d}"
                     for c in ("low", "inlex", "mods", "upper", "neg", "present"))


def _context(d: int, v: str) -> str:
    """One look-back step at distance ``d`` applied to the running value ``v``."""
    damp = {1: "1.0", 2: "0.95", 3: "0.9"}[d]
    caps = f"(CASE WHEN {v} > 0 THEN 0.733 ELSE -0.733 END)"
    scalar = (f"(CASE WHEN mods{d} IS NOT NULL THEN ((CASE WHEN {v} < 0 THEN -mods{d} ELSE mods{d} END)"
              f" + CASE WHEN upper{d} AND mixed THEN {caps} ELSE 0.0 END) ELSE 0.0 END) * {damp}")
    if d == 1:
        factor = "CASE WHEN neg1 THEN -0.74 ELSE 1.0 END"
    elif d == 2:
        factor = ("CASE WHEN low2 = 'never' AND low1 IN ('so', 'this') THEN 1.25 "
                  "WHEN low2 = 'without' AND low1 = 'doubt' THEN 1.0 "
                  "WHEN neg2 THEN -0.74 ELSE 1.0 END")
    else:
        factor = ("CASE WHEN (low3 = 'never' AND low2 IN ('so', 'this')) OR low1 IN ('so', 'this') "
                  "THEN 1.25 WHEN low3 = 'without' AND (low2 = 'doubt' OR low1 = 'doubt') THEN 1.0 "
                  "WHEN neg3 THEN -0.74 ELSE 1.0 END")
    applies = f"scored AND present{d} AND NOT inlex{d}"
    return f"CASE WHEN {applies} THEN ({v} + {scalar}) * ({factor}) ELSE {v} END"


SCORED_REVIEWS_CTE = f"""
lex AS ({LOAD_LEXICON_SQL}),
emo AS ({LOAD_EMOTICONS_SQL}),
mods AS ({LOAD_MODIFIERS_SQL}),
slang AS ({LOAD_SLANG_SQL}),
negs AS ({LOAD_NEGATIONS_SQL}),
sarr AS (SELECT id, regexp_extract_all(review_text, {_q(SENTENCE_PATTERN)}) AS arr FROM reviews
         WHERE review_text IS NOT NULL AND {_HAS.format(c='review_text')}),
seg AS (
  SELECT id, 'text' AS field, i - 1 AS sent_pos, len(arr) AS n_sentences,
         trim(arr[i], {_WS}) AS tok_str, trim(arr[i], {_WS}) AS emph_str
  FROM (SELECT id, arr, generate_subscripts(arr, 1) AS i FROM sarr)
  UNION ALL
  SELECT id, 'title', 0, 1, trim(regexp_extract(title, {_q(SENTENCE_PATTERN)}), {_WS}), title
  FROM reviews WHERE title IS NOT NULL AND {_HAS.format(c='title')}),
pieces AS (
  SELECT {_SENTENCE_KEY}, j - 1 AS piece_pos, parts[j] AS piece
  FROM (SELECT *, generate_subscripts(parts, 1) AS j
        FROM (SELECT {_SENTENCE_KEY}, string_split(tok_str, ' ') AS parts FROM seg))
  WHERE parts[j] <> ''),
mpieces AS (
  SELECT p.*, e.token IS NOT NULL AS masked,
         CASE WHEN e.token IS NOT NULL THEN [{_q(EMOTICON_PLACEHOLDER)}]
              ELSE regexp_extract_all(p.piece, {_q(_TOKEN)}) END AS toks
  FROM pieces p LEFT JOIN emo e ON e.token = p.piece),
raw1 AS (
  SELECT {_SENTENCE_KEY}, piece_pos, masked, k, toks[k] AS t
  FROM (SELECT *, generate_subscripts(toks, 1) AS k FROM mpieces)),
raw2 AS (
  SELECT *, CASE WHEN masked THEN [t]
                 WHEN lower(t) = 'cannot' THEN [substr(t, 1, 3), substr(t, 4)]
                 WHEN regexp_matches(t, {_CONTRACTION})
                   THEN [regexp_extract(t, {_CONTRACTION}, 1), regexp_extract(t, {_CONTRACTION}, 2)]
                 ELSE [t] END AS cl FROM raw1),
raw3 AS (
  SELECT {_SENTENCE_KEY}, piece_pos, masked, k, c, cl[c] AS t
  FROM (SELECT *, generate_subscripts(cl, 1) AS c FROM raw2)),
raw4 AS (
  SELECT r.*, CASE WHEN s.expansion IS NOT NULL AND NOT r.masked THEN
                 (CASE WHEN regexp_matches(s.expansion, '^ +$') THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(s.expansion, ' +$', ''), ' ') END)
               ELSE [r.t] END AS ex
  FROM raw3 r LEFT JOIN slang s ON s.token = r.t),
toks AS (
  SELECT {_SENTENCE_KEY}, masked, ex[w] AS tok,
         row_number() OVER (PARTITION BY {_SENTENCE_KEY} ORDER BY piece_pos, k, c, w) AS rn
  FROM (SELECT *, generate_subscripts(ex, 1) AS w FROM raw4)),
marked AS (
  SELECT *, (NOT masked AND tok IN ({_MARKS})) AS is_mark FROM toks),
runs AS (
  SELECT *, max(CASE WHEN NOT is_mark THEN rn END)
              OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_kept
  FROM marked),
kept AS (
  SELECT {_SENTENCE_KEY}, masked, tok, lower(tok) AS low,
         row_number() OVER ({_W}) - 1 AS pos
  FROM runs WHERE NOT is_mark OR (rn - coalesce(last_kept, 0) - 1) % 2 = 1),
looked AS (
  SELECT k.*, (l.token IS NOT NULL AND NOT k.masked) AS inlex, l.valence,
         CASE WHEN NOT k.masked THEN m.scalar END AS mods,
         (NOT k.masked AND (n.token IS NOT NULL OR k.low = 'n''t')) AS neg,
         (me.token IS NOT NULL AND NOT k.masked) AS mod_exact,
         NOT regexp_matches(k.tok, '[\\p{{Ll}}\\p{{Lt}}\\p{{Lm}}\\p{{Lo}}]') AS upper,
         true AS present
  FROM kept k LEFT JOIN lex l ON l.token = k.low LEFT JOIN mods m ON m.token = k.low
       LEFT JOIN negs n ON n.token = k.low LEFT JOIN mods me ON me.token = k.tok),
ctx AS (
  SELECT *, {_lagged(1)}, {_lagged(2)}, {_lagged(3)},
         count(*) OVER (PARTITION BY {_SENTENCE_KEY}) AS n_tok,
         sum(CASE WHEN upper THEN 1 ELSE 0 END) OVER (PARTITION BY {_SENTENCE_KEY}) AS n_up,
         min(CASE WHEN low = 'but' THEN pos END) OVER (PARTITION BY {_SENTENCE_KEY}) AS first_but
  FROM looked),
v0 AS (
  SELECT *, coalesce(present1, false) AS _p1, (n_up > 0 AND n_up < n_tok) AS mixed,
         (NOT mod_exact AND inlex) AS scored FROM ctx),
v1 AS (
  SELECT *, CASE WHEN scored AND upper AND mixed
                 THEN valence + (CASE WHEN valence > 0 THEN 0.733 ELSE -0.733 END)
                 WHEN scored THEN valence ELSE 0.0 END AS va FROM v0),
v2 AS (SELECT *, {_context(1, 'va')} AS vb FROM v1),
v3 AS (SELECT *, {_context(2, 'vb')} AS vc FROM v2),
v4 AS (SELECT *, {_context(3, 'vc')} AS vd FROM v3),
tokscores AS (
  SELECT {_SENTENCE_KEY}, pos, tok, low,
         vd * (CASE WHEN first_but IS NULL THEN 1.0 WHEN pos < first_but THEN 0.5
                    WHEN pos > first_but THEN 1.5 ELSE 1.0 END) AS valence
  FROM v4),
sums AS (
  SELECT {_SENTENCE_KEY}, round(sum(valence), 9) AS valence_sum FROM tokscores
  GROUP BY {_SENTENCE_KEY}),
emph_pieces AS (
  SELECT {_SENTENCE_KEY}, parts[j] AS piece
  FROM (SELECT *, generate_subscripts(parts, 1) AS j
        FROM (SELECT {_SENTENCE_KEY}, string_split(emph_str, ' ') AS parts FROM seg))),
masked_counts AS (
  SELECT {_SENTENCE_KEY},
         sum(length(piece) - length(replace(piece, '!', ''))) AS mx,
         sum(length(piece) - length(replace(piece, '?', ''))) AS mq
  FROM emph_pieces p WHERE p.piece IN (SELECT token FROM emo) GROUP BY {_SENTENCE_KEY}),
sent AS (
  SELECT s.id, s.field, s.sent_pos, s.n_sentences, coalesce(u.valence_sum, 0.0) AS valence_sum,
         least(length(s.emph_str) - length(replace(s.emph_str, '!', '')) - coalesce(mc.mx, 0), 4)
           * 0.292
         + (CASE WHEN (length(s.emph_str) - length(replace(s.emph_str, '?', '')) - coalesce(mc.mq, 0)) <= 1
                 THEN 0.0
                 WHEN (length(s.emph_str) - length(replace(s.emph_str, '?', '')) - coalesce(mc.mq, 0)) <= 3
                 THEN (length(s.emph_str) - length(replace(s.emph_str, '?', '')) - coalesce(mc.mq, 0)) * 0.18
                 ELSE 0.96 END) AS emphasis
  FROM seg s LEFT JOIN sums u USING (id, field, sent_pos)
       LEFT JOIN masked_counts mc USING (id, field, sent_pos)),
compounds AS (
  SELECT *, CASE WHEN valence_sum = 0 THEN 0.0 ELSE greatest(-1.0, least(1.0,
              (valence_sum + sign(valence_sum) * emphasis)
              / sqrt((valence_sum + sign(valence_sum) * emphasis) ^ 2 + 15))) END AS compound
  FROM sent),
fields AS (
  SELECT id, sum(CASE WHEN field = 'text' THEN compound END)
             / max(CASE WHEN field = 'text' THEN n_sentences END) AS text_score,
         max(CASE WHEN field = 'title' THEN compound END) AS title_score
  FROM compounds GROUP BY id),
scored AS (
  SELECT r.id, r.reviewer_name, r.review_text, r.title, r.review_time, r.asin, r.overall,
         CASE WHEN {_SCORABLE.replace('review_text', 'r.review_text').replace('title', 'r.title')}
              THEN (coalesce(f.text_score, 0.0) + coalesce(f.title_score, 0.0)) / 2.0 END AS polarity
  FROM reviews r LEFT JOIN fields f ON f.id = r.id)
"""

SCORE_REVIEWS_SQL = f"WITH {SCORED_REVIEWS_CTE} SELECT * FROM scored"

RATING_CORRELATION_SQL = f"""
WITH {SCORED_REVIEWS_CTE},
p AS (SELECT overall, polarity FROM scored WHERE overall IS NOT NULL AND polarity IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(overall) > 0 AND stddev_samp(polarity) > 0
            THEN covar_samp(overall, polarity) / (stddev_samp(overall) * stddev_samp(polarity))
       END AS pearson
FROM p
"""

PRODUCT_SCORES_SQL = f"""
WITH {SCORED_REVIEWS_CTE}
SELECT p.id, p.description, p.title, avg(s.polarity) AS polarity_avg
FROM scored s JOIN products p ON s.asin = p.id
WHERE s.polarity IS NOT NULL
GROUP BY p.id, p.description, p.title
ORDER BY p.id
"""

POLARITY_HISTOGRAM_SQL = f"""
WITH {SCORED_REVIEWS_CTE},
b AS (SELECT CAST(least(floor((polarity + 1.0) * 10), 19) AS INTEGER) AS bin FROM scored
      WHERE polarity IS NOT NULL)
SELECT CAST(g.bin AS INTEGER) AS bin, -1.0 + g.bin / 10.0 AS lower, count(b.bin) AS n
FROM range(20) g(bin) LEFT JOIN b ON b.bin = g.bin GROUP BY g.bin
"""

STAR_SCORE_DISAGREEMENT_SQL = f"""
WITH {SCORED_REVIEWS_CTE}
SELECT id, asin, overall, polarity, 2 * polarity + 3 AS score_stars,
       2 * polarity + 3 - overall AS gap
FROM scored WHERE polarity IS NOT NULL AND overall IS NOT NULL
  AND abs(2 * polarity + 3 - overall) >= 2
"""

SENTENCE_SCORES_SQL = f"""
WITH {SCORED_REVIEWS_CTE}
SELECT id, field, CAST(sent_pos AS INTEGER) AS sent_pos, CAST(valence_sum AS DOUBLE) AS valence_sum,
       CAST(emphasis AS DOUBLE) AS emphasis, CAST(compound AS DOUBLE) AS compound
FROM compounds
"""

TEXT_SCORES_SQL = f"WITH {SCORED_REVIEWS_CTE} SELECT id, text_score FROM fields WHERE text_score IS NOT NULL"

TITLE_SCORES_SQL = f"WITH {SCORED_REVIEWS_CTE} SELECT id, title_score FROM fields WHERE title_score IS NOT NULL"

TOKENIZE_SENTENCES_SQL = f"""
WITH {SCORED_REVIEWS_CTE}
SELECT id, field, CAST(sent_pos AS INTEGER) AS sent_pos, CAST(pos AS INTEGER) AS tok_pos,
       tok AS token, masked FROM kept
"""

TOKEN_SCORES_SQL = f"""
WITH {SCORED_REVIEWS_CTE}
SELECT id, field, CAST(sent_pos AS INTEGER) AS sent_pos, CAST(pos AS INTEGER) AS tok_pos,
       tok AS token, low AS token_lower, CAST(valence AS DOUBLE) AS valence FROM tokscores
"""
