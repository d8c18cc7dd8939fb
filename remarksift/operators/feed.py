"""Merging the comment feed: current versions, rating snapshots and upserts.

The feed delivers comments more than once (exact re-deliveries) and again after
an edit (a higher version). Rating snapshots arrive late, repeated and out of
order. Every merge here keeps, per key, the row that wins by an order column,
so merging is idempotent and gives the same table whatever the batching and
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remarksift.functions.text import label_from_score

COMMENT_COLUMNS = ["comment_id", "article_id", "author", "posted_at", "version", "score", "text", "ingested_at"]


def keep_latest(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` values.

    A shuffle on the key followed by a per-partition sort; rows tied on the
    order columns are identical in this feed, so any of them may win.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_versions(comments: DataFrame) -> DataFrame:
    """The current row of every comment: its highest version, re-deliveries collapsed."""
    return keep_latest(comments.select(*COMMENT_COLUMNS), ["comment_id"], ["version"])


def upsert_versions(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of feed rows into a current-comments table keyed by comment_id.

    A stored row is replaced only by a strictly higher version; a repeated
    batch changes nothing.
    """
    rows = batch.select(*COMMENT_COLUMNS)
    if table is not None:
        rows = table.select(*COMMENT_COLUMNS).unionByName(rows)
    return current_versions(rows)


def latest_snapshots(updates: DataFrame) -> DataFrame:
    """``comment_id, scored_at, new_score``: the latest non-null rating per comment."""
    rated = updates.where(F.col("score").isNotNull())
    best = rated.groupBy("comment_id").agg(F.max(F.struct("observed_at", "score")).alias("s"))
    return best.select("comment_id", F.col("s.observed_at").alias("scored_at"), F.col("s.score").alias("new_score"))


def with_latest_scores(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Current comments, all columns kept, whose score is their latest rating snapshot where there is one."""
    joined = current.join(latest_snapshots(updates), "comment_id", "left")
    return joined.withColumn("score", F.coalesce("new_score", "score").cast("int")).drop("new_score", "scored_at")


def apply_snapshots(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Current comments with their latest known score: ``comment_id, old_score, score, scored_at, label``.

    A snapshot replaces the comment's own score; without one the own score
    stays and scored_at is null. Snapshots of comments not in ``current`` are
    not applied.
    """
    latest = latest_snapshots(updates)
    joined = current.select("comment_id", F.col("score").alias("old_score")).join(latest, "comment_id", "left")
    score = F.when(F.col("scored_at").isNotNull(), F.col("new_score")).otherwise(F.col("old_score"))
    return joined.select(
        "comment_id",
        "old_score",
        score.cast("int").alias("score"),
        "scored_at",
        label_from_score(score).alias("label"),
    )


def merge_comments(table: DataFrame, comments: DataFrame) -> DataFrame:
    """The table of current comments and their latest ratings after feed rows were merged into it.

    ``table`` has the feed's columns, ``scored_at`` and ``latest_score``. Only a higher
    version replaces a comment, and its rating stays.
    """
    ratings = table.where(F.col("scored_at").isNotNull()).select("comment_id", "scored_at", "latest_score")
    return upsert_versions(table, comments).join(ratings, "comment_id", "left")


def merge_snapshots(table: DataFrame, updates: DataFrame) -> DataFrame:
    """The same table after rating snapshots were merged into it.

    Only a later snapshot replaces a rating. Snapshots without a score and those of
    comments that the table lacks change nothing.
    """
    latest = latest_snapshots(updates).withColumnRenamed("scored_at", "observed_at")
    joined = table.join(latest, "comment_id", "left")
    newer = F.col("observed_at").isNotNull() & (F.col("scored_at").isNull() | (F.col("observed_at") > F.col("scored_at")))
    ratings = {
        "latest_score": F.when(newer, F.col("new_score")).otherwise(F.col("latest_score")),
        "scored_at": F.when(newer, F.col("observed_at")).otherwise(F.col("scored_at")),
    }
    return joined.withColumns(ratings).drop("observed_at", "new_score")


def latest_ratings(table: DataFrame) -> DataFrame:
    """``comment_id, score, scored_at, label`` of the same table: the latest snapshot, else the comment's own score."""
    score = F.when(F.col("scored_at").isNotNull(), F.col("latest_score")).otherwise(F.col("score")).cast("int")
    return table.select("comment_id", score.alias("score"), "scored_at", label_from_score(score).alias("label"))


def scores_at_ages(comments: DataFrame, updates: DataFrame, ages_hours: list[int]) -> DataFrame:
    """``comment_id, age_hours, score, read_at``: each current comment's rating as it stood at each age.

    A rating is read from a snapshot at its ``observed_at`` or from any delivered
    version of the comment at its ``ingested_at``. The latest reading up to the age
    counts; at the same moment a snapshot goes before the feed, and a higher version
    before a lower one. Both columns are null where nothing was read in time. One
    aggregate per comment finds all ages at once, whatever the order of the rows.
    """
    columns = ["comment_id", "read_at", "is_snapshot", "version", "score"]
    delivered = comments.select("comment_id", F.col("ingested_at").alias("read_at"), F.lit(0).alias("is_snapshot"), "version", "score")
    snapshots = updates.select("comment_id", F.col("observed_at").alias("read_at"), F.lit(1).alias("is_snapshot"), F.lit(0).alias("version"), "score")
    readings = delivered.unionByName(snapshots).where(F.col("score").isNotNull()).select(*columns)
    posted = current_versions(comments).select("comment_id", "posted_at")
    age = F.unix_micros("read_at") - F.unix_micros("posted_at")
    reading = F.struct("read_at", "is_snapshot", "version", "score")
    latest = [F.max(F.when(age <= hours * 3_600_000_000, reading)).alias(f"at_{hours}") for hours in ages_hours]
    found = posted.join(readings, "comment_id", "left").groupBy("comment_id").agg(*latest)
    rows = F.array(*[F.struct(F.lit(hours).alias("age_hours"), F.col(f"at_{hours}").alias("r")) for hours in ages_hours])
    return found.select("comment_id", F.explode(rows).alias("x")).select(
        "comment_id", "x.age_hours", F.col("x.r.score").alias("score"), F.col("x.r.read_at").alias("read_at")
    )
