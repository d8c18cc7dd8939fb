"""Streams over the comment feed, the rating snapshots and the features file.

Each job takes the tables folder and a ``state_dir`` that holds its checkpoint
and output table; ``files_per_batch`` bounds how many newly landed files one
micro-batch reads, so a large backlog is worked off in bounded batches. Running it again with the same ``state_dir`` resumes: rows
already processed are neither lost nor repeated. Without ``state_dir`` a fresh
folder under the shared checkpoint root is used.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from remarksift.functions.vectors import ones_positions, shift
from remarksift.operators.bursts import count_by_stretch, join_runs
from remarksift.operators.feed import current_versions, keep_latest, latest_ratings, latest_snapshots, merge_comments, merge_snapshots
from remarksift.operators.naive_bayes import NaiveBayesModel, naive_bayes_parameters
from remarksift.plans.comment_feed import VERSION_KEY, comment_features, comments_table
from remarksift.session import read_table, scratch_path, table_path
from remarksift.sources.dictionary import parse_dictionary
from remarksift.sources.merged_table import MergedTable
from remarksift.streaming.tables import path_exists, read_batches, read_merged, run_to_end, stream_source, write_batch

# Rows ingested more than this long after posting are too late for hourly counts.
LATE_LIMIT_MICROS = 24 * 3600 * 1_000_000

def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields])


FEATURE_SCHEMA = _schema(
    ("comment_id", LongType()), ("version", IntegerType()), ("label", IntegerType()), ("term_ids", ArrayType(IntegerType()))
)
PREDICTION_SCHEMA = _schema(("comment_id", LongType()), ("version", IntegerType()), ("prediction", DoubleType()))
HOURLY_SCHEMA = _schema(
    ("window_start", TimestampType()),
    ("article_id", LongType()),
    ("n_worth", LongType()),
    ("n_worthless", LongType()),
    ("n_unrated", LongType()),
)
SESSION_SCHEMA = _schema(
    ("article_id", LongType()),
    ("first_at", TimestampType()),
    ("last_at", TimestampType()),
    ("n_worth", LongType()),
    ("n_worthless", LongType()),
    ("n_unrated", LongType()),
)
SNAPSHOT_SCHEMA = _schema(("comment_id", LongType()), ("observed_at", TimestampType()), ("score", IntegerType()))
PARAMETER_SCHEMA = _schema(("label", DoubleType()), ("slot", IntegerType()), ("log_prior", DoubleType()), ("log_theta", DoubleType()))
SLOT_COUNT_SCHEMA = _schema(("label", DoubleType()), ("slot", IntegerType()), ("n", LongType()))


def _state(spark: SparkSession, job: str, state_dir: str | None) -> tuple[str, str]:
    root = state_dir or scratch_path(spark, job)
    return os.path.join(root, "checkpoint"), os.path.join(root, "table")


def _dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_dictionary(spark.read.parquet(table_path(tables_dir, "dictionary_lines")))


def comment_feed_dedup_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Pass on each comment version exactly once, however late its re-delivery.

    The deduplication state keeps only the (comment_id, version) keys. The file
    sink commits each micro-batch atomically with the checkpoint.
    """
    checkpoint, table = _state(spark, "comment_feed_dedup_stream", state_dir)
    src = stream_source(spark, tables_dir, "comments", files_per_batch)
    writer = src.dropDuplicates(VERSION_KEY).writeStream.format("parquet").option("path", table).outputMode("append")
    run_to_end(writer, checkpoint)
    return spark.read.schema(src.schema).parquet(table)


def _new_on_time(comments: DataFrame) -> DataFrame:
    """Original comments on articles, once each, that reached the feed within 24 hours of posting."""
    return comments.where(
        (F.col("version") == 1)
        & F.col("article_id").isNotNull()
        & (F.unix_micros("ingested_at") - F.unix_micros("posted_at") <= F.lit(LATE_LIMIT_MICROS))
    ).dropDuplicates(["comment_id", "version"])


def _label_counts() -> list:
    return [
        F.count(F.when(F.col("score") >= 0, 1)).alias("n_worth"),
        F.count(F.when(F.col("score") < 0, 1)).alias("n_worthless"),
        F.count(F.when(F.col("score").isNull(), 1)).alias("n_unrated"),
    ]


def discussion_sessions_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_per_batch: int | None = None, gap: int = 1800
) -> DataFrame:
    """Bursts of discussion under each article with their counts so far, from the comment feed as a stream.

    A session ends where nobody posts for more than ``gap`` seconds. Each micro-batch
    counts its new comments in short stretches and joins them with the stored
    sessions, so a late comment can lengthen a session or join two of them, and the
    order in which files land makes no difference. A replayed batch is not counted twice.
    """
    checkpoint, path = _state(spark, "discussion_sessions_stream", state_dir)
    table = MergedTable(spark, path, SESSION_SCHEMA)
    src = _new_on_time(stream_source(spark, tables_dir, "comments", files_per_batch))

    def store(batch: DataFrame, batch_id: int) -> None:
        parts = count_by_stretch(batch, "article_id", "posted_at", gap, _label_counts())
        table.merge(lambda sessions: join_runs(sessions.unionByName(parts), "article_id", gap, SESSION_SCHEMA.fieldNames()[3:]), batch_id)

    run_to_end(src.writeStream.foreachBatch(store), checkpoint)
    return table.read().withColumnsRenamed({"first_at": "session_start", "last_at": "session_end"})


def hourly_label_counts_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Hourly worth/worthless/unrated counts of new comments per article by posting time.

    Rows ingested more than 24 hours after posting are dropped. Each micro-batch
    stores the counts of the comments that are new in it, and reading adds the
    batches up, so comments count in whatever order their files land and a
    replayed batch replaces itself. Every (comment_id, version) seen stays in the
    stream's state, because a re-delivery may come at any time.
    """
    checkpoint, table = _state(spark, "hourly_label_counts_stream", state_dir)
    on_time = _new_on_time(stream_source(spark, tables_dir, "comments", files_per_batch))

    def store(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("posted_at", "1 hour").alias("w"), "article_id").agg(*_label_counts())
        write_batch(counts.select(F.col("w.start").alias("window_start"), "article_id", "n_worth", "n_worthless", "n_unrated"), table, batch_id)

    run_to_end(on_time.writeStream.foreachBatch(store), checkpoint)
    sums = [F.sum(name).alias(name) for name in ("n_worth", "n_worthless", "n_unrated")]
    return read_batches(spark, table, HOURLY_SCHEMA).groupBy("window_start", "article_id").agg(*sums)


def stream_upsert_comment_scores(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Merge rating snapshots into the stored table of current comments as they stream in.

    The table keeps each comment's latest snapshot, so late, repeated or replayed ones
    never overwrite a newer one. Each micro-batch also stores its latest snapshots by
    themselves: a comment that reaches the feed after its ratings gets them on the
    next start, when the feed is merged into the table.
    """
    checkpoint, snapshots = _state(spark, "stream_upsert_comment_scores", state_dir)
    table = comments_table(spark, os.path.join(os.path.dirname(snapshots), "comments"))
    earlier = read_batches(spark, snapshots, SNAPSHOT_SCHEMA)
    table.merge(lambda stored: merge_snapshots(merge_comments(stored, read_table(spark, tables_dir, "comments")), earlier))

    def store(batch: DataFrame, batch_id: int) -> None:
        latest = latest_snapshots(batch).select("comment_id", F.col("scored_at").alias("observed_at"), F.col("new_score").alias("score"))
        write_batch(latest, snapshots, batch_id)
        written = batch.sparkSession.read.parquet(os.path.join(snapshots, f"batch_id={batch_id}"))
        table.merge(lambda stored: merge_snapshots(stored, written))

    src = stream_source(spark, tables_dir, "score_updates", files_per_batch)
    run_to_end(src.writeStream.foreachBatch(store), checkpoint)
    return latest_ratings(table.read())


def _feature_stream(
    spark: SparkSession, tables_dir: str, checkpoint: str, store: Callable[[DataFrame, int], None], files_per_batch: int | None = None
) -> None:
    """Give ``store`` the presence features of each micro-batch's new comment versions."""
    dictionary_path = table_path(tables_dir, "dictionary_lines")
    comments = stream_source(spark, tables_dir, "comments", files_per_batch)
    # A micro-batch holds every column of its stream, so only those that features need go through the shuffle.
    src = comments.select(*VERSION_KEY, "score", "text").dropDuplicates(VERSION_KEY)

    def featurize(batch: DataFrame, batch_id: int) -> None:
        terms = parse_dictionary(batch.sparkSession.read.parquet(dictionary_path))
        store(comment_features(batch, terms), batch_id)

    run_to_end(src.writeStream.foreachBatch(featurize), checkpoint)


def extract_features_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Presence features of every distinct comment version, computed as the feed streams in."""
    checkpoint, table = _state(spark, "extract_features_stream", state_dir)
    _feature_stream(spark, tables_dir, checkpoint, lambda features, batch_id: write_batch(features, table, batch_id), files_per_batch)
    return read_batches(spark, table, FEATURE_SCHEMA).select(*FEATURE_SCHEMA.fieldNames())


def merge_comment_features(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """A features table keyed by comment_id holding the features of its highest version.

    Batches of any size and order may arrive; a lower or equal version never
    replaces a stored one, and replaying a batch changes nothing.
    """
    checkpoint, path = _state(spark, "merge_comment_features", state_dir)
    table = MergedTable(spark, path, FEATURE_SCHEMA)

    def upsert(features: DataFrame, batch_id: int) -> None:
        table.merge(lambda stored: keep_latest(stored.unionByName(features.select(*FEATURE_SCHEMA.fieldNames())), ["comment_id"], ["version"]))

    _feature_stream(spark, tables_dir, checkpoint, upsert, files_per_batch)
    return table.read()


def feed_classifier_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes parameters from the rated current comments, with the pad slot (W = D + 1)."""
    terms = _dictionary(spark, tables_dir)
    width = terms.count() + 1
    feats = comment_features(current_versions(read_table(spark, tables_dir, "comments")), terms)
    rated = feats.where(F.col("label").isNotNull()).select(
        F.col("label").cast("double").alias("label"), shift("term_ids", 1).alias("slots")
    )
    return naive_bayes_parameters(rated, width)


def train_feed_classifier(spark: SparkSession, tables_dir: str) -> NaiveBayesModel:
    """Naive Bayes on the rated current comments."""
    return NaiveBayesModel.from_parameters(feed_classifier_parameters(spark, tables_dir))


def _kept_classifier(spark: SparkSession, tables_dir: str, path: str) -> NaiveBayesModel:
    """The classifier stored at ``path``, trained and stored there first if there is none.

    The parameters go into one file, so a start that dies while writing leaves none.
    """
    if not path_exists(spark, path) or spark.read.schema(PARAMETER_SCHEMA).parquet(path).isEmpty():
        feed_classifier_parameters(spark, tables_dir).coalesce(1).write.mode("append").parquet(path)
    return NaiveBayesModel.from_parameters(spark.read.schema(PARAMETER_SCHEMA).parquet(path))


def stream_classify_comments(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Classify each distinct comment version as it streams in with a model trained beforehand.

    The model is trained on the first start and kept beside the checkpoint, so a
    resumed stream scores new comments by the same model.
    """
    checkpoint, table = _state(spark, "stream_classify_comments", state_dir)
    model = _kept_classifier(spark, tables_dir, os.path.join(os.path.dirname(checkpoint), "model"))
    dictionary_path = table_path(tables_dir, "dictionary_lines")
    src = stream_source(spark, tables_dir, "comments", files_per_batch).dropDuplicates(VERSION_KEY)

    def classify(batch: DataFrame, batch_id: int) -> None:
        terms = parse_dictionary(batch.sparkSession.read.parquet(dictionary_path))
        feats = comment_features(batch, terms)
        vectors = feats.select(*VERSION_KEY, shift("term_ids", 1).alias("slots"))
        out = model.with_prediction(vectors, VERSION_KEY).select(*VERSION_KEY, "prediction")
        write_batch(out, table, batch_id)

    run_to_end(src.writeStream.foreachBatch(classify), checkpoint)
    return read_batches(spark, table, PREDICTION_SCHEMA).select(*PREDICTION_SCHEMA.fieldNames())


def naive_bayes_counts_stream(
    spark: SparkSession,
    tables_dir: str,
    line_length: int = 302,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Naive Bayes counts per label and slot, kept in durable stream state over the features file.

    Only lines of exactly ``line_length`` characters count. The state holds one
    counter per (label, slot) plus one line counter per label.
    """
    checkpoint, table = _state(spark, "naive_bayes_counts_stream", state_dir)
    n_slots = line_length - 1
    src = stream_source(spark, tables_dir, "feature_lines", files_per_batch).where(F.length("value") == line_length)
    label = F.when(F.substring("value", 1, 1) == "1", 1.0).otherwise(0.0)
    entries = src.select(
        label.alias("label"),
        F.explode(F.concat(F.array(F.lit(-1)), ones_positions("value", 2, n_slots))).alias("slot"),
    )
    counts = entries.groupBy("label", "slot").agg(F.count("*").alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, i: write_batch(df, table, i))
    run_to_end(writer, checkpoint)
    merged = read_merged(spark, table, SLOT_COUNT_SCHEMA, ["label", "slot"], ["batch_id"])
    lines = merged.where(F.col("slot") == -1).select("label", F.col("n").alias("n_lines"))
    ones = merged.where(F.col("slot") >= 0).select("label", "slot", F.col("n").alias("n_ones"))
    grid = lines.select("label", "n_lines", F.explode(F.sequence(F.lit(0), F.lit(n_slots - 1))).alias("slot"))
    return grid.join(ones, ["label", "slot"], "left").select(
        "label", "slot", F.coalesce("n_ones", F.lit(0)).cast("long").alias("n_ones"), F.col("n_lines").cast("long")
    )


