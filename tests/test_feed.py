"""Merging the comment feed: current versions and rating snapshots, in any batching and order."""

import datetime as dt
import itertools

from remarksift.operators.feed import apply_snapshots, current_versions, upsert_versions
from remarksift.plans import comment_feed

SCHEMA = (
    "comment_id long, article_id long, author string, posted_at timestamp, version int, "
    "score int, text string, ingested_at timestamp"
)
T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _row(cid, version, score, text, minutes):
    return (cid, 7, "Ab_1", T0, version, score, text, T0 + dt.timedelta(minutes=minutes))


# Made-up feed rows: a re-delivery, an edit, a null score and a null text.
FEED = [
    _row(1, 1, 3, "pirmas", 1),
    _row(1, 1, 3, "pirmas", 1),
    _row(1, 2, -2, "pirmas ilgesnis", 5),
    _row(2, 1, None, None, 2),
    _row(3, 1, 0, "", 3),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_current_versions_keep_the_highest_version(spark):
    cur = {r.comment_id: r for r in current_versions(spark.createDataFrame(FEED, SCHEMA)).collect()}
    assert set(cur) == {1, 2, 3}
    assert cur[1].version == 2 and cur[1].text == "pirmas ilgesnis"
    assert cur[2].score is None and cur[2].text is None


def test_upsert_is_order_independent_and_idempotent(spark):
    expected = _rows(current_versions(spark.createDataFrame(FEED, SCHEMA)))
    batches = [FEED[0:2], FEED[2:3], FEED[3:5]]
    for order in itertools.permutations(batches):
        table = None
        for batch in order:
            table = upsert_versions(table, spark.createDataFrame(batch, SCHEMA))
        table = upsert_versions(table, spark.createDataFrame(order[0], SCHEMA))
        assert _rows(table) == expected


def test_snapshots_apply_latest_non_null_score(spark):
    current = current_versions(spark.createDataFrame(FEED, SCHEMA))
    updates = spark.createDataFrame(
        [
            (1, T0 + dt.timedelta(hours=2), 4),
            (1, T0 + dt.timedelta(hours=1), -9),
            (1, T0 + dt.timedelta(hours=3), None),
            (1, T0 + dt.timedelta(hours=2), 4),
            (2, T0 + dt.timedelta(hours=1), -1),
            (99, T0, 5),
        ],
        "comment_id long, observed_at timestamp, score int",
    )
    got = {r.comment_id: (r.old_score, r.score, r.scored_at, r.label) for r in apply_snapshots(current, updates).collect()}
    assert got == {
        1: (-2, 4, T0 + dt.timedelta(hours=2), 1),
        2: (None, -1, T0 + dt.timedelta(hours=1), 0),
        3: (0, 0, None, 1),
    }


def test_tokens_are_counted_without_a_group_for_each_comment(spark, small_tables):
    plan = comment_feed.token_frequencies(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1 and "Aggregate [comment_id" not in plan
