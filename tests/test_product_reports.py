"""Reports per product and category against plain loops over small made-up tables."""

import datetime
import math
import random
import re

import pytest

from revscore.operators import market
from revscore.operators.scoring import Scorer, prepare_reviews
from revscore.operators.topics import product_topic_sentiment, sentence_topics


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def test_topics_stand_out_by_the_formula(spark, small_words):
    draw = random.Random(2)
    things, moods = ["Lamp", "cord", "été", "box's", "b2", "42"], ["good", "bad", "not good", "very nice", "plain"]
    rows = [(i, draw.choice(["a", "a", "b", "c", None]),
             " ".join(f"The {draw.choice(things)} and {draw.choice(things)} is {draw.choice(moods)}."
                      for _ in range(draw.randrange(4))), draw.choice(["Nice cord", "", None]))
            for i in range(80)]
    reviews = spark.createDataFrame(rows, "id long, asin string, review_text string, title string")
    scorer, asins = Scorer(small_words), {r[0]: r[1] for r in rows}
    segments = scorer.segments(prepare_reviews(reviews))
    known = {r.key for r in small_words.lookup.collect()}
    sentences = {(r.id, r.field, r.sent_pos): (r.compound, set())
                 for r in scorer.sentence_scores(segments, all_sentences=True).collect() if asins[r.id]}
    for r in scorer.tokens(segments).collect():
        word = r.token.lower()
        if asins[r.id] and not r.masked and "'" not in word and word not in known and any(map(str.isalpha, word)):
            sentences[r.id, r.field, r.sent_pos][1].add(word)
    rows = [(asins[k[0]], c, t) for k, (c, t) in sentences.items()]
    want = {}
    for asin in {a for a, *_ in rows}:
        found = []
        for topic in set().union(*(t for a, _, t in rows if a == asin)):
            own = [c for a, c, t in rows if a == asin and topic in t]
            difference = (mean(own) - mean(c for a, c, _ in rows if a == asin)
                          - mean(c for _, c, t in rows if topic in t) + mean(c for _, c, _ in rows))
            found.append((round(difference * math.sqrt(len(own)), 9), topic, len(own), mean(own)))
        for side, sign in (("praise", 1), ("complaint", -1)):
            best = sorted((-sign * s, t, n, m) for s, t, n, m in found if sign * s > 0)[:5]
            want |= {(asin, side, i): (t, n, m, -sign * s) for i, (s, t, n, m) in enumerate(best, 1)}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in product_topic_sentiment(reviews, small_words).collect()}
    assert len(want) > 10 and got.keys() == want.keys()
    for key, (topic, *values) in want.items():
        assert got[key][0] == topic and got[key][1:] == pytest.approx(values, abs=2e-9)


def test_a_review_counts_once_per_group(spark):
    products = spark.createDataFrame(
        [("a", "X", ["toys", "toys", "home"]), ("a", "X", ["toys"]), ("a", None, ["toys", None]), ("b", None, []),
         ("c", "X", None), ("d", "X", ["unreviewed"])], "asin string, brand string, categories array<string>")
    rows = [("a", 5.0, 0.5), ("a", None, None), ("b", 1.0, -0.5), ("c", 2.0, None), ("none", 3.0, 0.9), (None, 3.0, 0.1)]
    scored = spark.createDataFrame(rows, "asin string, overall double, score double")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in market.category_brand_sentiment(scored, products).collect()}
    assert got == {
        ("all", None, None): (3, 4, pytest.approx(8 / 3), 2, 0.0),
        ("category", "toys", None): (1, 2, 5.0, 1, 0.5), ("category", "home", None): (1, 2, 5.0, 1, 0.5),
        ("category", None, None): (3, 4, pytest.approx(8 / 3), 2, 0.0),
        ("brand", "toys", "X"): (1, 2, 5.0, 1, 0.5), ("brand", "toys", None): (1, 2, 5.0, 1, 0.5),
        ("brand", "home", "X"): (1, 2, 5.0, 1, 0.5), ("brand", None, "X"): (1, 1, 2.0, 0, None),
        ("brand", None, None): (2, 3, 3.0, 2, 0.0)}


def test_trend_over_calendar_months(spark):
    def month(i):
        return datetime.date(2014 + i // 12, i % 12 + 1, 1)

    def near(x):
        return pytest.approx(x, abs=1e-9)

    rows = [("up", month(i), 0.1 * i - 0.3) for i in (0, 2, 3, 9)] + [("flat", month(i), 0.7) for i in range(5)]
    rows += [("one", month(3), 0.2), ("one", month(4), None), ("two", month(10), 0.5), ("two", month(14), 0.1),
             ("bent", month(0), 0.0), ("bent", month(1), 1.0), ("bent", month(2), 0.5), ("none", month(1), None)]
    table = spark.createDataFrame(rows, "asin string, month date, mean_polarity double")
    got = {r.asin: tuple(r)[1:] for r in market.sentiment_trend(table).collect()}
    assert got == {"up": (month(0), month(9), 4, near(0.1), near(0)), "flat": (month(0), month(4), 5, near(0), near(0)),
                   "one": (month(3), month(3), 1, None, None), "two": (month(10), month(14), 2, near(-0.1), None),
                   "bent": (month(0), month(2), 3, near(0.25), near((0.375 / 2) ** 0.5))}


def test_most_helpful_reviews(spark):
    rows = [("1", "a", [3, 4], 0.5, 10), ("2", "a", [3, 3], 0.6, 20), ("3", "a", [3, 9], 0.7, None),
            ("0", "a", [3, 3], 0.1, 20), ("4", "a", [2, 2], -0.1, 5), ("5", "a", [9, 9], 1e-12, 5), ("6", "a", None, -0.9, 5),
            ("7", "b", [], 0.9, 5), ("8", "b", [None, 1], 0.9, 5), ("9", None, [8, 8], 0.9, 5), ("10", "b", [1, 1], None, 5)]
    scored = spark.createDataFrame([(*r, "t" + r[0], None) for r in rows], "_id string, asin string, helpful array<bigint>, "
                                   "score double, unixReviewTime long, summary string, reviewText string")
    got = sorted(map(tuple, market.product_page_highlights(scored).collect()))
    assert got == [("a", "critical", "4", 2, -0.1, "t4", None), ("a", "favourable", "0", 3, 0.1, "t0", None)]


def test_only_chosen_reviews_fetch_their_texts(spark):
    scored = spark.createDataFrame([("1", "a", [3], 0.5, 10), ("2", "a", [4], 0.4, 10), ("3", "b", [1], -0.5, None)],
                                   "_id string, asin string, helpful array<bigint>, score double, unixReviewTime long")
    documents = spark.createDataFrame([(i, "t" + i, "x" + i) for i in "122334"],
                                      "_id string, summary string, reviewText string")
    got = sorted(map(tuple, market.product_page_highlights(scored, documents).collect()))
    assert got == [("a", "favourable", "2", 4, 0.4, "t2", "x2"), ("b", "critical", "3", 1, -0.5, "t3", "x3")]


def test_texts_are_split_once_for_scores_and_topics(spark, small_words):
    reviews = spark.createDataFrame([(1, "a", "Good lamp.", "Nice")],
                                    "id long, asin string, review_text string, title string")
    plan = sentence_topics(reviews, small_words)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\) Generate posexplode|- Generate posexplode", plan)) == 3  # pieces, tokens, slang
