"""Patterns across comments, on small made-up rows with the edges that the tables may lack."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from remarksift.operators.bursts import copies_in_bursts, count_by_stretch, join_runs
from remarksift.operators.calibration import calibrate
from remarksift.operators.feed import scores_at_ages
from remarksift.operators.phrases import match_phrases

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def test_phrases_overlap_and_repeat(spark):
    texts = [(1, ["NE", "NE", "NE"]), (2, ["LABAI", "GERAI", "NE"]), (3, ["LABAI", "JAU", "GERAI"]), (4, []), (5, None)]
    phrases = [(0, ["NE", "NE"]), (1, ["LABAI", "GERAI"]), (2, []), (3, ["GERAI"]), (4, ["NE", "NE"]), (5, ["NE"] * 4)]
    found = match_phrases(spark.createDataFrame(texts, "id long, words array<string>"), spark.createDataFrame(phrases, "term_idx int, words array<string>"), ["id"])
    assert sorted(map(tuple, found.collect())) == [(1, 0, 2, 2), (1, 4, 2, 2), (2, 1, 2, 1), (2, 3, 1, 1), (3, 3, 1, 1)]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_runs_that_are_no_phrase_are_not_counted(spark):
    texts = spark.createDataFrame([(1, ["NE", "JAU"])], "id long, words array<string>")
    found = match_phrases(texts, spark.createDataFrame([(0, ["NE"])], "term_idx int, words array<string>"), ["id"])
    plan = _plan(found)
    assert plan.index("Aggregate [id") < plan.index("Join LeftSemi") < plan.index("Generate explode")


def test_ratings_at_an_age(spark):
    at = lambda hours, us=0: T0 + dt.timedelta(hours=hours, microseconds=us)
    schema = "comment_id long, article_id long, author string, posted_at timestamp, version int, score int, text string, ingested_at timestamp"
    feed = [(1, 1, "a", T0, 1, 5, "x", at(0)), (1, 1, "a", T0, 2, 6, "xy", at(1)), (2, 1, "a", T0, 1, None, "x", at(0)), (3, 1, "a", T0, 1, 4, "x", at(25))]
    updates = [(1, at(1), 9), (1, at(1), 9), (1, at(24, 1), 1), (1, at(2), None), (2, at(1, 1), 3), (9, at(1), 8)]
    rows = scores_at_ages(spark.createDataFrame(feed, schema), spark.createDataFrame(updates, "comment_id long, observed_at timestamp, score int"), [1, 24])
    got = {(r["comment_id"], r["age_hours"]): (r["score"], r["read_at"]) for r in rows.collect()}
    assert got == {(1, 1): (9, at(1)), (1, 24): (9, at(1)), (2, 1): (None, None), (2, 24): (3, at(1, 1)), (3, 1): (None, None), (3, 24): (None, None)}


def test_bursts_equal_all_pairs(spark):
    rng = random.Random(6)
    posts = [(i, rng.choice("ab"), rng.choice(["u", "v", "w", "x"]), T0 + dt.timedelta(seconds=rng.choice([0, 1, 299, 300, 600, 601, rng.randint(0, 20_000)]))) for i in range(400)]
    expected = {}
    for i, content, author, at in posts:
        partners = [q for q in posts if q[1] == content and q[2] != author and abs((q[3] - at).total_seconds()) <= 600]
        if partners:
            expected[i] = (len(partners), len({q[2] for q in partners}))
    found = copies_in_bursts(spark.createDataFrame(posts, "post_id long, content string, author string, posted_at timestamp"), 600)
    assert {r["post_id"]: (r["n_copies"], r["n_authors"]) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_runs_join_in_any_order(spark):
    minutes = [0, 30, 60, 91, 120, 151, 200, 229]
    events = spark.createDataFrame([(1, T0 + dt.timedelta(minutes=m)) for m in minutes] + [(2, T0)], "key long, at timestamp")
    from pyspark.sql import functions as F

    parts = count_by_stretch(events, "key", "at", 1800, [F.count("*").alias("n")])
    whole = sorted(map(tuple, join_runs(parts, "key", 1800, ["n"]).collect()))
    at = lambda m: T0 + dt.timedelta(minutes=m)
    assert whole == [(1, at(0), at(60), 3), (1, at(91), at(120), 2), (1, at(151), at(151), 1), (1, at(200), at(229), 2), (2, at(0), at(0), 1)]
    odd, even = (events.where(F.minute("at") % 2 == k) for k in (0, 1))
    stored = join_runs(count_by_stretch(even, "key", "at", 1800, [F.count("*").alias("n")]), "key", 1800, ["n"])
    again = join_runs(stored.unionByName(count_by_stretch(odd, "key", "at", 1800, [F.count("*").alias("n")])), "key", 1800, ["n"])
    assert sorted(map(tuple, again.collect())) == whole


def _isotonic(margins, labels):
    """Distinct margins and their non-decreasing least-squares fit, by pooling neighbours."""
    x = np.unique(margins)
    pools = [[labels[margins == v].sum(), (margins == v).sum(), 1] for v in x]
    at = 1
    while at < len(pools):
        if at and pools[at - 1][0] / pools[at - 1][1] > pools[at][0] / pools[at][1]:
            pools[at - 1] = [a + b for a, b in zip(pools[at - 1], pools.pop(at))]
            at = max(1, at - 1)
        else:
            at += 1
    return x, np.concatenate([[s / n] * k for s, n, k in pools])


def test_nothing_to_calibrate_by(spark):
    scored = spark.createDataFrame([(1, 0.5, 1.0)], "line_id long, margin double, label double")
    assert calibrate(scored, scored.limit(0)).first()["chance"] is None
