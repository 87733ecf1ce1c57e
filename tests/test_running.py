"""Running figures over ranges of rows against plain scans in time order."""

import random

import pytest

from revscore.operators import running


def made_up_reviews():
    """One product with most reviews, equal seconds, and missing products, times, stars and scores."""
    draw = random.Random(4)
    rows = []
    for i in range(600):
        time = draw.randrange(40) * 2500 + draw.randrange(9) if draw.random() < 0.6 else draw.randrange(100_000)
        rows.append((i, draw.choice(["hot"] * 6 + ["b", "c", "d", None]), time if draw.random() > 0.05 else None,
                     draw.choice([1.0, 4.0, 5.0, None]), draw.choice([-0.5, 0.25, 0.75, None])))
    return rows + [(900 + i, "same second", 77, 5.0, 0.5) for i in range(4)] + [(950, "single", 5, 1.0, 0.1)]


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame(made_up_reviews(), "id long, asin string, review_time int, overall double, "
                                 "polarity double").repartition(3)


@pytest.mark.parametrize("ranges", [1, 7])
def test_stars_before_each_review(reviews, ranges):
    rows, want = made_up_reviews(), {}
    for i, asin, time, *_ in rows:
        earlier = [s for _, a, t, s, _ in rows if None not in (asin, time, t, s) and a == asin and t < time]
        want[i] = (None, None) if None in (asin, time) else (len(earlier), mean(earlier))
    got = {r.id: (r.n_before, r.stars_before) for r in running.stars_before_review(reviews, ranges).collect()}
    assert got.keys() == want.keys()
    for i, (n, stars) in want.items():
        assert got[i] == (n, stars if stars is None else pytest.approx(stars))


@pytest.mark.parametrize("ranges", [1, 7])
def test_bursts(reviews, ranges):
    rows, want = made_up_reviews(), {}
    for asin in {r[1] for r in rows} - {None}:
        own = sorted((r for r in rows if r[1] == asin and r[2] is not None), key=lambda r: r[2])
        runs = [[own[0]]]
        for before, row in zip(own, own[1:]):
            close = 10 * (row[2] - before[2]) * (len(own) - 1) <= own[-1][2] - own[0][2]
            runs[-1].append(row) if close else runs.append([row])
        for run in runs:
            if len(run) >= 4:
                others = [r[4] for r in rows if r[1] == asin and r not in run]
                want[asin, run[0][2]] = (run[-1][2], len(run), mean(r[4] for r in run), mean(others))
    got = {(r.asin, r.first_time): tuple(r)[2:] for r in running.review_bursts(reviews, ranges=ranges).collect()}
    assert len(want) > 5 and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values)


def test_reviews_are_scored_once_for_bursts(spark, reviews):
    from pyspark.sql import functions as F
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(polarity):
        scored.add(1)
        return polarity

    rows = reviews.where("asin IS NOT NULL")
    n = rows.count()
    running.review_bursts(rows.withColumn("polarity", score("polarity"))).collect()
    assert scored.value == n
