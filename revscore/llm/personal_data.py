"""Finding and redacting personal data: plain patterns, and boosted trees for what they miss.

The patterns find e-mail addresses, IP addresses, payment card numbers and
phone numbers in their usual form. Looser generators then propose further,
overlapping spans. Trees that learned from the patterns' own finds, also
rewritten into other usual forms, judge them by format and context, and a
threshold calibrated per kind decides.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscore.llm.batches import map_columns, stored, texts
from revscore.llm.boosted_trees import BoostedTrees, train

KINDS = ("email", "ip", "card", "phone")
#: Share of right finds that a kind's threshold must keep on rows not trained on.
PRECISION = 0.98

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where no digit stands before it; this keeps long digit runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
# Generators: groups of digits with what may stand between two of them, and spelled-out addresses.
GROUP = re.compile(r"[0-9]+")
GAP = re.compile(r"[ ().\-/]{1,2}")
SPELLED = re.compile(r"(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]++)++")

#: Country codes of one and two digits; all others have three.
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})[ .-]?")
#: What may stand for the @ and for the dots of a domain.
SPELLINGS = ((" (at) ", " (dot) "), (" [at] ", " [dot] "), ("(at)", "."), ("[at]", "[dot]"), (" (at) ", "."))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def emails(text: str) -> list[tuple[int, int, str]]:
    """Addresses, each found from its @ outwards, so that long words cost no retries."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            found.append((start, domain.end(), "email"))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all plain finds, by start, then kind."""
    found = emails(text)
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                   for p in m[0].split(".")):
                found.append((*m.span(), "ip"))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def digit_spans(text: str) -> list[tuple[int, int]]:
    """Every stretch of neighbouring digit groups with 4 to 19 digits, however long their run is."""
    groups, found = [m.span() for m in GROUP.finditer(text)], []
    joined = [bool(GAP.fullmatch(text, a[1], b[0])) for a, b in zip(groups, groups[1:])] + [False]
    for i, (start, _) in enumerate(groups):
        start -= text[start - 1:start] in ("+", "(")
        digits = 0
        for j in range(i, len(groups)):
            digits += groups[j][1] - groups[j][0]
            if digits > 19:
                break
            if digits >= 4:
                found.append((start, groups[j][1]))
            if not joined[j]:
                break
    return found


def candidates(text: str) -> list[tuple[int, int, str]]:
    """Spans that may be personal data; they overlap, and most are not."""
    found = {(*span, kind) for span in digit_spans(text) for kind in KINDS[1:]}
    if "(at)" in text or "[at]" in text:
        found.update((*m.span(), "email") for m in SPELLED.finditer(text))
    found.update(emails(text))
    return sorted(found)


def other_forms(span: str, kind: str) -> list[str]:
    """The same address or number as people also write it: @ spelled out, no country code."""
    if kind == "email":
        name, domain = span.split("@", 1)
        return [name + at + domain.replace(".", dot) for at, dot in SPELLINGS]
    if kind == "phone":
        local = COUNTRY.sub("", span, count=1)
        return [local] if local.startswith(("(", "0")) else [local, "0" + local]
    return []


def shape(span: str, kind: str) -> str:
    """The format of a span: its digits as zeros; spelled-out addresses are all of one format."""
    return GROUP.sub(lambda m: "0" * min(20, len(m[0])), span) if kind != "email" else (
        "@" if "@" in span else "at")


def features(text: str, start: int, end: int, kind: str) -> list[float]:
    """Format and context of one span."""
    span = text[start:end]
    digits = "".join(c for c in span if c in "0123456789")
    groups = re.findall("[0-9]+", span)
    before, after = text[start - 1:start], text[end:end + 1]
    return [float(x) for x in (
        KINDS.index(kind), len(digits), bool(digits) and luhn(digits), len(groups),
        max(map(len, groups), default=0), min(map(len, groups), default=0),
        bool(groups) and all(len(g) < 4 and int(g) < 256 for g in groups), span.count("."),
        span.count(" "), span.count("-"), span.count("("), len(span),
        before.isalnum(), after.isalnum(), bool(DIGIT.search(text[max(0, start - 2):start])),
        bool(DIGIT.search(text[end:end + 2])))]


class Detector:
    """Finds spans by pattern, then those that the trees accept."""

    def __init__(self, trees: BoostedTrees | None, thresholds: dict[str, float]):
        self.trees, self.thresholds = trees, thresholds

    def spans(self, text: str) -> tuple[list, list]:
        """(pattern spans, all spans), both by start, then kind."""
        plain = pattern_spans(text)
        taken = bytearray(len(text))
        for a, b, _ in plain:
            taken[a:b] = b"\1" * (b - a)
        free = [c for c in candidates(text) if c[2] in self.thresholds
                and 1 not in taken[c[0]:c[1]]] if self.trees else []
        if not free:
            return plain, plain
        scores = self.trees.probability(np.array([features(text, *c) for c in free]))
        added = []
        for score, span in sorted(zip(scores, free), key=lambda s: (-s[0], s[1])):
            a, b, kind = span
            if score >= self.thresholds[kind] and 1 not in taken[a:b]:
                added.append(span)
                taken[a:b] = b"\1" * (b - a)
        return plain, sorted(plain + added, key=lambda s: (s[0], KINDS.index(s[2])))


def calibrated(trees: BoostedTrees, samples: DataFrame) -> dict[str, float]:
    """For each kind, the lowest score from which on ``PRECISION`` of the samples are right."""
    shared = samples.sparkSession.sparkContext.broadcast(trees)

    def make():
        def score(features, *others):
            rows = features.flatten().to_numpy().reshape(len(features), -1)
            return shared.value.probability(rows), *others
        return score

    # Trees give few different scores, so these sums are small however many samples there are.
    scores = (map_columns(samples.select("features", "kind", "label", "n"),
                          "score double, kind string, label double, n long", make)
              .groupBy("kind", "score").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right"))
              .toPandas().sort_values("score", ascending=False))
    thresholds = {}
    for kind, own in scores.groupby("kind"):
        good = own.score[(own.right > 0) & (own.right.cumsum() >= PRECISION * own.n.cumsum())]
        if len(good):
            thresholds[kind] = max(0.5, float(good.min()))
    return thresholds


def train_detector(docs: DataFrame, text_col: str = "text") -> Detector:
    """Learn from all texts. Equal examples are counted, not repeated.

    A proposed span is a right one where a pattern found the same span.
    One that overlaps a find in part is wrong, which teaches where a find ends.
    Other spans with digits close by are left out, as the patterns may have
    missed a part of them. Each find is also a right one in its other forms. A
    span that only looks like one of these may be right or wrong, so it is left
    out. A kind without finds gets no threshold: nothing is added.
    """
    def make():
        def label(column):
            found = Counter()

            def put(row, *others):
                found[tuple(row), *others] += 1

            for text in texts(column):
                fold = zlib.crc32(text.encode("utf-8", "replace")) % 4
                right = set(pattern_spans(text))
                whole, taken = {s[:2] for s in right}, bytearray(len(text))
                for a, b in whole:
                    taken[a:b] = b"\1" * (b - a)
                for span in candidates(text):
                    row = features(text, *span)
                    if span[:2] not in whole and 1 in taken[span[0]:span[1]]:
                        row[-2:] = 0.0, 0.0  # digits close by are no sign of a wrong span
                    if not (row[-1] or row[-2]):
                        put(row, float(span in right), span[2], fold,
                            shape(text[span[0]:span[1]], span[2]), False)
                for a, b, kind in right:
                    before, after = text[max(0, a - 2):a], text[b:b + 2]
                    for form in other_forms(text[a:b], kind):
                        row = features(before + form + after, len(before), len(before + form), kind)
                        if not (row[-1] or row[-2]):
                            put(row, 1.0, kind, fold, shape(form, kind), True)
            return *(zip(*found) if found else [()] * 6), found.values()
        return label

    samples = map_columns(docs.select(text_col), "features array<double>, label double, kind string, "
                          "fold int, shape string, made boolean, n long", make)
    samples = stored(samples.groupBy(samples.columns[:-1]).agg(F.sum("n").alias("n")))
    lookalikes = samples.where("made").select("kind", "shape", F.lit(0.0).alias("label")).distinct()
    samples = stored(samples.join(lookalikes, ["kind", "shape", "label"], "left_anti")
                     .groupBy("features", "label", "kind", "fold").agg(F.sum("n").alias("n")))
    trees = train(samples.where("fold != 0"))
    return Detector(trees, calibrated(trees, samples.where("fold = 0")) if trees else {})


def redacted(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each span replaced by its kind in brackets, overlapping ones by the first."""
    pieces, end = [], 0
    for a, b, kind in spans:
        if a >= end:
            pieces += [text[end:a], f"[{kind}]"]
        end = max(end, b)
    return "".join([*pieces, text[end:]])


def find_personal_data(docs: DataFrame, detector: Detector, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, found, spans) per row, repeated rows included.

    ``found`` lists the pattern finds and ``spans`` all finds, as structs of
    kind, start and end in code points. A null text has no finds.
    """
    shared = docs.sparkSession.sparkContext.broadcast(detector)

    def make():
        def find(ids, column):
            finds = [shared.value.spans(text) for text in texts(column)]
            return ids, *([[{"kind": k, "start": a, "end": b} for a, b, k in own] for own in side]
                          for side in (zip(*finds) if finds else ((), ())))
        return find

    span = "array<struct<kind: string, start: int, end: int>>"
    return map_columns(docs.select(F.col(id_col).cast("long"), text_col),
                       f"`{id_col}` long, found {span}, spans {span}", make)


def redact(docs: DataFrame, detector: Detector, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in its texts replaced; a null text stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(detector)
    place = docs.columns.index(text_col)

    def make():
        def replace(*columns):
            columns = list(columns)
            columns[place] = [t and redacted(t, shared.value.spans(t)[1])
                              for t in columns[place].to_pylist()]
            return columns
        return replace

    return map_columns(docs, docs.schema, make)
