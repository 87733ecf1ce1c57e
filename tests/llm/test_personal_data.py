import random
import re

from pyspark.sql import functions as F

from revscore.llm import personal_data as P

# All addresses and numbers here are made up for the tests.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_finds_equal_the_plain_patterns():
    rng = random.Random(2)
    for _ in range(20000):
        text = "".join(rng.choice("a1@..-+ 2é") for _ in range(rng.randrange(30)))
        assert P.emails(text) == [(*m.span(), "email") for m in EMAIL.finditer(text)], text
        assert [m.span() for m in P.IP.finditer(text)] == [m.span() for m in IP.finditer(text)]


def test_checks_of_each_kind():
    text = ("a.b@mail.example 10.0.0.255, 10.0.0.256, 4242 4242-4242 4242, 4242424242424241; "
            "+1 (555) 010-7788 or +12 3")
    assert [(text[a:b], k) for a, b, k in P.pattern_spans(text)] == [
        ("a.b@mail.example", "email"), ("10.0.0.255", "ip"), ("4242 4242-4242 4242", "card"),
        ("+1 (555) 010-7788", "phone")]


def test_trees_add_what_patterns_merge_away(documents):
    rng = random.Random(4)

    def card():
        body = "".join(rng.choice("0123456789") for _ in range(15))
        return next(body + c for c in "0123456789" if P.luhn(body + c))

    rows = [(i, f"pay {card()} or {rng.randrange(10**15, 10**16)} now, {rng.randrange(9999)}")
            for i in range(400)]
    detector = P.train_detector(documents(rows))
    one, two = card(), card()
    docs = documents([(1, f"from {one} {two} x"), (2, None), (3, ""), (None, f"é {one}"),
                      (3, "5" * 100_000), (4, "a" * 200_000 + "@")])
    found = P.find_personal_data(docs, detector).collect()
    assert [len(r.found) for r in found] == [0, 0, 0, 1, 0, 0]
    assert [(s.start, s.end) for s in found[0].spans] == [(5, 21), (22, 38)]
    texts = [r.text for r in P.redact(docs, detector).collect()]
    assert texts[:4] == ["from [card] [card] x", None, "", "é [card]"]


def test_card_numbers_in_groups_beside_other_digits(documents):
    rng = random.Random(5)

    def card():
        body = "".join(rng.choice("0123456789") for _ in range(15))
        whole = next(body + c for c in "0123456789" if P.luhn(body + c))
        return " ".join(whole[i:i + 4] for i in range(0, 16, 4))

    def other():
        return " ".join(str(rng.randrange(1000, 10000)) for _ in range(4))

    detector = P.train_detector(documents(
        [(i, f"pay {card()} or {other()} now, {rng.randrange(9999)}") for i in range(400)]))
    texts = ["card 4242 4242 4242 4242 12/27 ok", "4242 4242 4242 4242 5555 5555 5555 4444"]
    assert [P.pattern_spans(t) for t in texts] == [[], []]
    assert [P.redacted(t, detector.spans(t)[1]) for t in texts] == [
        "card [card] 12/27 ok", "[card] [card]"]


def test_other_forms_are_found_where_the_corpus_holds_them(documents):
    rng = random.Random(6)

    def text(i):
        phone = f"({rng.randrange(200, 999)}) {rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
        return (f"ask ann{i}@mail.example or bob{i} (at) host (dot) example, call +1 {phone} or "
                f"{phone} by {rng.randrange(1990, 2030)}-{rng.randrange(10, 13)}-{rng.randrange(10, 29)}")

    detector = P.train_detector(documents([(i, text(i)) for i in range(400)]))
    made = "eve (at) site (dot) example, (555) 010-7788, 2021-11-12"
    assert P.pattern_spans(made) == []
    assert P.redacted(made, detector.spans(made)[1]) == "[email], [phone], 2021-11-12"


def test_nothing_to_learn_from(documents):
    docs = documents([(1, "a@b.example c")])
    row = P.find_personal_data(docs, P.train_detector(docs)).first()
    assert row.found == row.spans and row.spans[0].kind == "email"
    assert P.train_detector(documents([])).trees is None


def test_trees_learn_from_every_text(spark, monkeypatch):
    """Made-up numbers: the counted examples are those of all texts, equal ones included."""
    learned = []
    monkeypatch.setattr(P, "train", lambda samples: learned.append(samples.agg(F.sum("n")).first()[0]))
    for n in (1000, 30_000):
        P.train_detector(spark.range(n).select(
            F.format_string("call +49 30 123456%d now", F.col("id") % 10).alias("text")))
    assert learned[1] == 30 * learned[0] > 0
