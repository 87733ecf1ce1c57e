"""Loading and validating the five word lists the scorer uses.

Each list arrives as lines ``(line_no, line)``: a Parquet table of lines or a
plain text file read with :func:`read_lines`. Parsing is a handful of column
expressions plus one small aggregate that lets the latest line win for a
repeated key. Rejected and overridden lines are kept for curation.
"""

from __future__ import annotations

from dataclasses import dataclass
from importlib.resources import files

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Scalar a booster adds (a dampener subtracts) to the word it modifies.
BOOSTER_SCALAR = 0.293

# Word lists with more rows than this in all are joined without a broadcast.
MAX_BROADCAST_ROWS = 2_000_000

_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as ``(line_no, line)``, numbering lines from 1.

    The file is read whole so that line order is kept; word lists are small.
    A final line break does not start another line.
    """
    raw = spark.read.text(path, wholetext=True)
    body = F.regexp_replace("value", r"\n\z", "")
    return raw.select(F.posexplode(F.split(body, "\n")).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def _keyed(lines: DataFrame, token: Column, value_cols: dict[str, Column], ok: Column):
    """Split lines into accepted ``(line_no, line, token, values...)`` and rejected."""
    parsed = lines.select(
        "line_no",
        "line",
        token.alias("token"),
        *[v.alias(k) for k, v in value_cols.items()],
        ok.alias("ok"),
    )
    return parsed


def _latest_wins(parsed: DataFrame, value_names: list[str]) -> DataFrame:
    accepted = parsed.filter("ok")
    aggs = [F.max_by(F.col(v), F.col("line_no")).alias(v) for v in value_names]
    return accepted.groupBy("token").agg(*aggs)


def _rejects(parsed: DataFrame, list_name: str, with_overrides: bool = True) -> DataFrame:
    rejected = parsed.filter(~F.col("ok")).select(
        F.lit(list_name).alias("list"), "line_no", "line", F.lit("rejected").alias("reason")
    )
    if not with_overrides:
        return rejected
    accepted = parsed.filter("ok")
    last = accepted.groupBy("token").agg(F.max("line_no").alias("last_line_no"))
    overridden = (
        accepted.join(last, "token")
        .filter(F.col("line_no") < F.col("last_line_no"))
        .select(F.lit(list_name).alias("list"), "line_no", "line",
                F.lit("overridden").alias("reason"))
    )
    return rejected.unionByName(overridden)


def parse_valence_lines(lines: DataFrame) -> DataFrame:
    """``token<TAB>valence[<TAB>...]`` lines, with an ``ok`` flag per line."""
    body = _strip_cr(F.col("line"))
    fields = F.split(body, "\t")
    val_txt = F.btrim(F.get(fields, F.lit(1)), F.lit(" "))
    token = F.get(fields, F.lit(0))
    ok = (F.instr(body, "\t") > 0) & (token != "") & F.coalesce(val_txt.rlike(_DECIMAL), F.lit(False))
    return _keyed(lines, token, {"valence": F.when(ok, val_txt.try_cast("double"))}, ok)


def parse_modifier_lines(lines: DataFrame) -> DataFrame:
    """``token<TAB>+`` (booster) or any other second field (dampener)."""
    body = _strip_cr(F.col("line"))
    fields = F.split(body, "\t")
    token = F.get(fields, F.lit(0))
    ok = (F.instr(body, "\t") > 0) & (token != "")
    scalar = F.when(F.get(fields, F.lit(1)) == "+", F.lit(BOOSTER_SCALAR)).otherwise(
        F.lit(-BOOSTER_SCALAR)
    )
    return _keyed(lines, token, {"scalar": scalar}, ok)


def parse_slang_lines(lines: DataFrame) -> DataFrame:
    """``token;expansion[;...]`` lines."""
    body = _strip_cr(F.col("line"))
    fields = F.split(body, ";")
    token = F.get(fields, F.lit(0))
    ok = (F.instr(body, ";") > 0) & (token != "")
    return _keyed(lines, token, {"expansion": F.get(fields, F.lit(1))}, ok)


def parse_negation_lines(lines: DataFrame) -> DataFrame:
    body = _strip_cr(F.col("line"))
    return _keyed(lines, body, {}, body != "")


def load_valences(lines: DataFrame) -> DataFrame:
    """Lexicon or emoticon list: one ``(token, valence)`` per token, latest line wins."""
    return _latest_wins(parse_valence_lines(lines), ["valence"])


def load_modifiers(lines: DataFrame) -> DataFrame:
    """``(token, scalar)``: +0.293 for boosters, -0.293 for anything else."""
    return _latest_wins(parse_modifier_lines(lines), ["scalar"])


def load_slang(lines: DataFrame) -> DataFrame:
    """``(token, expansion)``, latest line wins."""
    return _latest_wins(parse_slang_lines(lines), ["expansion"])


def load_negations(lines: DataFrame) -> DataFrame:
    """Distinct negating tokens, exactly as written."""
    return parse_negation_lines(lines).filter("ok").select("token").distinct()


def word_list_rejects(
    lexicon_lines: DataFrame,
    emoticon_lines: DataFrame,
    modifier_lines: DataFrame,
    slang_lines: DataFrame,
    negation_lines: DataFrame,
) -> DataFrame:
    """Lines each loader rejects, and accepted lines a later line overrides."""
    return (
        _rejects(parse_valence_lines(lexicon_lines), "lexicon")
        .unionByName(_rejects(parse_valence_lines(emoticon_lines), "emoticons"))
        .unionByName(_rejects(parse_modifier_lines(modifier_lines), "modifiers"))
        .unionByName(_rejects(parse_slang_lines(slang_lines), "slang"))
        .unionByName(_rejects(parse_negation_lines(negation_lines), "negations", False))
    )


LIST_NAMES = ("lexicon", "emoticons", "modifiers", "slang", "negations")


def _local(spark: SparkSession, columns: dict[str, pa.Array]) -> DataFrame:
    """A small table held in the plan itself, to be broadcast."""
    return F.broadcast(spark.createDataFrame(pa.table(columns)))


@dataclass
class WordLists:
    """The five parsed word lists.

    ``lexicon`` and ``emoticons`` are ``(token, valence)``, ``modifiers``
    ``(token, scalar)``, ``slang`` ``(token, expansion)`` and ``negations``
    ``(token)``. Keys are kept exactly as written. ``lookup`` has one row per
    key for lower-cased tokens: ``in_lexicon`` and ``valence`` from the lexicon,
    ``mod_scalar`` from the modifiers, ``is_negation`` from the negation list.
    """

    lexicon: DataFrame
    emoticons: DataFrame
    modifiers: DataFrame
    slang: DataFrame
    negations: DataFrame
    lookup: DataFrame
    emoticons_hold_marks: bool

    @classmethod
    def from_lines(
        cls,
        lexicon_lines: DataFrame,
        emoticon_lines: DataFrame,
        modifier_lines: DataFrame,
        slang_lines: DataFrame,
        negation_lines: DataFrame,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> "WordLists":
        """Parse the lists as they are now, in one job.

        Lists of up to ``max_broadcast_rows`` rows in all become part of the
        plans that use them; nothing is cached. Larger ones are parsed by each
        query and joined without a broadcast.
        """
        parsed = (load_valences(lexicon_lines), load_valences(emoticon_lines),
                  load_modifiers(modifier_lines), load_slang(slang_lines),
                  load_negations(negation_lines))
        none = {"value": F.lit(None).cast("double"), "expansion": F.lit(None).cast("string")}
        rows = None
        for number, df in enumerate(parsed):
            named = df.withColumnsRenamed({"valence": "value", "scalar": "value"})
            part = named.select(F.lit(number).alias("list"), "token", *(
                c if c in named.columns else none[c].alias(c) for c in none))
            rows = part if rows is None else rows.union(part)
        found = rows.limit(max_broadcast_rows + 1).toArrow()
        if found.num_rows > max_broadcast_rows:
            marks = parsed[1].filter(F.col("token").rlike("[!?]")).limit(1).count() > 0
            return cls(*parsed, lookup=_lookup(*parsed), emoticons_hold_marks=marks)
        return cls._from_rows(lexicon_lines.sparkSession, found, [df.columns for df in parsed])

    @classmethod
    def _from_rows(cls, spark: SparkSession, found: pa.Table, columns: list[list[str]]) -> "WordLists":
        source = {"token": "token", "valence": "value", "scalar": "value", "expansion": "expansion"}
        lists = [found.filter(pc.equal(found["list"], n)) for n in range(len(LIST_NAMES))]
        lexicon, _, modifiers, _, negations = (
            dict(zip(t["token"].to_pylist(), t["value"].to_pylist())) for t in lists)
        keys = list(lexicon | modifiers | negations)
        lookup = _local(spark, {
            "key": pa.array(keys, pa.string()), "in_lexicon": pa.array([k in lexicon for k in keys], pa.bool_()),
            "valence": pa.array(map(lexicon.get, keys), pa.float64()),
            "mod_scalar": pa.array(map(modifiers.get, keys), pa.float64()),
            "is_negation": pa.array([k in negations for k in keys], pa.bool_())})
        marks = any("!" in t or "?" in t for t in lists[1]["token"].to_pylist())
        return cls(*(_local(spark, {c: t[source[c]] for c in own}) for t, own in zip(lists, columns)),
                   lookup=lookup, emoticons_hold_marks=marks)

    @classmethod
    def from_files(cls, spark: SparkSession, lexicon: str, emoticons: str, modifiers: str,
                   slang: str, negations: str) -> "WordLists":
        """Load the lists from text files in their native line formats."""
        return cls.from_lines(*(read_lines(spark, p) for p in
                                (lexicon, emoticons, modifiers, slang, negations)))


def starter_lists(spark: SparkSession) -> WordLists:
    """The word lists that come with this package, for a first look without a lexicon of one's own.

    They hold common English words of product reviews, on a scale from -3 to 3, in the
    files of ``revscore/starter_lists``, which have the same line formats as other lists.
    """
    folder = files("revscore") / "starter_lists"
    tables = []
    for name in LIST_NAMES:
        lines = (folder / f"{name}.txt").read_text(encoding="utf-8").splitlines()
        tables.append(spark.createDataFrame(pa.table({
            "line_no": pa.array(range(1, len(lines) + 1), pa.int64()), "line": lines})))
    return WordLists.from_lines(*tables)


def _lookup(lexicon: DataFrame, emoticons: DataFrame, modifiers: DataFrame, slang: DataFrame,
            negations: DataFrame) -> DataFrame:
    """:attr:`WordLists.lookup` for lists too large to fetch."""
    lex = lexicon.select("token", F.lit(True).alias("in_lexicon"), "valence")
    mod = modifiers.select("token", F.col("scalar").alias("mod_scalar"))
    neg = negations.select("token", F.lit(True).alias("is_negation"))
    return lex.join(mod, "token", "full").join(neg, "token", "full").select(
        F.col("token").alias("key"), F.coalesce("in_lexicon", F.lit(False)).alias("in_lexicon"),
        "valence", "mod_scalar", F.coalesce("is_negation", F.lit(False)).alias("is_negation"))


# Reference SQL (DuckDB) for the loaders, over the line tables as views.
_BODY = "regexp_replace(line, '\\r$', '')"

LOAD_LEXICON_SQL = f"""
WITH l AS (SELECT line_no, {_BODY} AS body FROM lexicon_lines),
p AS (SELECT line_no, split_part(body, E'\\t', 1) AS token,
             trim(split_part(body, E'\\t', 2), ' ') AS v
      FROM l WHERE strpos(body, E'\\t') > 0)
SELECT token, CAST(arg_max(v, line_no) AS DOUBLE) AS valence FROM p
WHERE token <> '' AND regexp_matches(v, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
GROUP BY token
"""

LOAD_EMOTICONS_SQL = LOAD_LEXICON_SQL.replace("FROM lexicon_lines", "FROM emoticon_lines")

LOAD_MODIFIERS_SQL = f"""
WITH l AS (SELECT line_no, {_BODY} AS body FROM modifier_lines),
p AS (SELECT line_no, split_part(body, E'\\t', 1) AS token,
             CASE WHEN split_part(body, E'\\t', 2) = '+' THEN 0.293 ELSE -0.293 END AS s
      FROM l WHERE strpos(body, E'\\t') > 0)
SELECT token, CAST(arg_max(s, line_no) AS DOUBLE) AS scalar FROM p WHERE token <> '' GROUP BY token
"""

LOAD_SLANG_SQL = f"""
WITH l AS (SELECT line_no, {_BODY} AS body FROM slang_lines),
p AS (SELECT line_no, split_part(body, ';', 1) AS token, split_part(body, ';', 2) AS e
      FROM l WHERE strpos(body, ';') > 0)
SELECT token, arg_max(e, line_no) AS expansion FROM p WHERE token <> '' GROUP BY token
"""

LOAD_NEGATIONS_SQL = f"""
SELECT DISTINCT {_BODY} AS token FROM negation_lines WHERE {_BODY} <> ''
"""


def _rejects_sql(table: str, name: str, sep: str, value_ok: str) -> str:
    return f"""
SELECT '{name}' AS list, line_no, line, 'rejected' AS reason FROM (
  SELECT line_no, line, {_BODY} AS body FROM {table})
WHERE NOT (strpos(body, {sep}) > 0 AND split_part(body, {sep}, 1) <> '' AND {value_ok})
UNION ALL
SELECT '{name}', line_no, line, 'overridden' FROM (
  SELECT line_no, line, max(line_no) OVER (PARTITION BY split_part(body, {sep}, 1)) AS last
  FROM (SELECT line_no, line, {_BODY} AS body FROM {table})
  WHERE strpos(body, {sep}) > 0 AND split_part(body, {sep}, 1) <> '' AND {value_ok})
WHERE line_no < last"""


_VALENCE_OK = ("regexp_matches(trim(split_part(body, E'\\t', 2), ' '), "
               "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')")

WORD_LIST_REJECTS_SQL = " UNION ALL ".join([
    _rejects_sql("lexicon_lines", "lexicon", "E'\\t'", _VALENCE_OK),
    _rejects_sql("emoticon_lines", "emoticons", "E'\\t'", _VALENCE_OK),
    _rejects_sql("modifier_lines", "modifiers", "E'\\t'", "true"),
    _rejects_sql("slang_lines", "slang", "';'", "true"),
    f"\nSELECT 'negations', line_no, line, 'rejected' FROM negation_lines WHERE {_BODY} = ''",
])
