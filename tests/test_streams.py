"""Streams resume after a stop without losing or repeating rows, and end equal to the batch jobs."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from remarksift.operators.feed import current_versions, latest_ratings
from remarksift.plans import comment_feed
from remarksift.sources.merged_table import MergedTable
from remarksift.streaming import feed as streams
from remarksift.streaming import files as file_streams
from remarksift.streaming.files import incremental_extract_features
from remarksift.plans.comment_files import extract_features


def _stage(spark, source_tables, scratch, parts):
    """A tables folder whose comments table is a folder that receives ``parts`` files one at a time."""
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    for name in ("dictionary_lines", "articles", "score_updates", "comment_lines", "feature_lines"):
        shutil.copy(os.path.join(source_tables, f"{name}.parquet"), tables)
    comments = spark.read.parquet(os.path.join(source_tables, "comments.parquet"))
    chunks = comments.withColumn("_part", F.pmod(F.col("comment_id"), F.lit(parts)))
    staged = os.path.join(scratch, "staged")
    chunks.write.partitionBy("_part").parquet(staged)
    return tables, staged


def _land(staged, tables, part):
    target = os.path.join(tables, "comments.parquet")
    os.makedirs(target, exist_ok=True)
    for name in os.listdir(os.path.join(staged, f"_part={part}")):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(staged, f"_part={part}", name), os.path.join(target, f"p{part}-{name}"))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_feed_streams_resume_and_match_batch(spark, small_tables, scratch):
    tables, staged = _stage(spark, small_tables, scratch, 3)
    state = {name: os.path.join(scratch, name) for name in ("dedup", "features", "hourly")}
    for part in range(3):
        _land(staged, tables, part)
        dedup = streams.comment_feed_dedup_stream(spark, tables, state["dedup"])
        feats = streams.extract_features_stream(spark, tables, state["features"])
        hourly = streams.hourly_label_counts_stream(spark, tables, state["hourly"])
    # A run with nothing new changes nothing.
    again = streams.comment_feed_dedup_stream(spark, tables, state["dedup"])
    cols = ["comment_id", "version", "text"]
    batch_versions = spark.read.parquet(os.path.join(tables, "comments.parquet")).dropDuplicates(["comment_id", "version"])
    assert _rows(dedup, cols) == _rows(batch_versions, cols) == _rows(again, cols)
    feature_cols = ["comment_id", "version", "label", "term_ids"]
    expected = comment_feed.comment_features(batch_versions, comment_feed._terms(spark, tables))
    assert _rows(feats, feature_cols) == _rows(expected, feature_cols)
    whole = streams.hourly_label_counts_stream(spark, small_tables, os.path.join(scratch, "whole"))
    hourly_cols = ["window_start", "article_id", "n_worth", "n_worthless", "n_unrated"]
    assert _rows(hourly, hourly_cols) == _rows(whole, hourly_cols)


def test_incremental_extraction_processes_each_file_once(spark, medium_tables, scratch):
    state = os.path.join(scratch, "state")
    first = incremental_extract_features(spark, medium_tables, state, files_per_run=1)
    second = incremental_extract_features(spark, medium_tables, state, files_per_run=1)
    cols = ["export_file", "line_no", "label", "term_ids", "features"]
    expected = _rows(extract_features(spark, medium_tables, os.path.join(scratch, "out")), cols)
    assert _rows(first, cols) == expected
    assert _rows(second, cols) == expected


def test_extraction_over_several_files_survives_a_stop_before_recording(spark, small_tables, scratch, monkeypatch):
    """Three export files; the run stops once after a file's features are written but not yet recorded."""
    tables, state = os.path.join(scratch, "tables"), os.path.join(scratch, "state")
    os.makedirs(tables)
    shutil.copy(os.path.join(small_tables, "dictionary_lines.parquet"), tables)
    lines = spark.read.parquet(os.path.join(small_tables, "comment_lines.parquet"))
    part = F.concat(F.lit("export-"), F.pmod("line_no", F.lit(3)))
    lines.withColumn("export_file", part).write.parquet(os.path.join(tables, "comment_lines.parquet"))

    quarantine = file_streams.quarantined_comment_lines

    def stop(_):
        raise RuntimeError("stopped")

    first_two = file_streams.pending_files(spark, lines.withColumn("export_file", part), os.path.join(state, "registry"), 2)
    assert sorted(r.export_file for r in first_two.collect()) == ["export-0", "export-1"]
    monkeypatch.setattr(file_streams, "quarantined_comment_lines", stop)
    with pytest.raises(RuntimeError):
        incremental_extract_features(spark, tables, state, files_per_run=1)
    monkeypatch.setattr(file_streams, "quarantined_comment_lines", quarantine)
    cols = ["export_file", "line_no", "label", "term_ids", "features"]
    expected = _rows(extract_features(spark, tables, os.path.join(scratch, "out")), cols)
    assert _rows(incremental_extract_features(spark, tables, state, files_per_run=2), cols) == expected
    recorded = spark.read.parquet(os.path.join(state, "registry")).collect()
    assert sorted(r.export_file for r in recorded) == ["export-0", "export-1", "export-2"]


def _stage_table(spark, source_tables, scratch, name, parts, key):
    """Copy all tables but ``name``; stage ``name`` in ``parts`` chunks to land one at a time."""
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    for other in ("dictionary_lines", "articles", "score_updates", "comment_lines", "feature_lines", "comments"):
        if other != name:
            shutil.copy(os.path.join(source_tables, f"{other}.parquet"), tables)
    df = spark.read.parquet(os.path.join(source_tables, f"{name}.parquet"))
    staged = os.path.join(scratch, "staged")
    df.withColumn("_part", F.pmod(F.col(key), F.lit(parts))).write.partitionBy("_part").parquet(staged)
    return tables, staged


def _land_table(staged, tables, name, part):
    target = os.path.join(tables, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in os.listdir(os.path.join(staged, f"_part={part}")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(staged, f"_part={part}", f), os.path.join(target, f"p{part}-{f}"))


def test_naive_bayes_counts_resume_across_landings(spark, small_tables, scratch):
    from remarksift.plans import feature_file

    tables, staged = _stage_table(spark, small_tables, scratch, "feature_lines", 3, "line_id")
    state = os.path.join(scratch, "nb")
    for part in range(3):
        _land_table(staged, tables, "feature_lines", part)
        counts = streams.naive_bayes_counts_stream(spark, tables, state_dir=state)
    again = streams.naive_bayes_counts_stream(spark, tables, state_dir=state)
    slots = {r.slot: (r.ones_label0, r.ones_label1) for r in feature_file.feature_slot_counts(spark, small_tables).collect()}
    got = {(r.label, r.slot): r.n_ones for r in counts.collect()}
    for slot, (zeros, ones) in slots.items():
        assert got.get((0.0, slot), 0) == zeros and got.get((1.0, slot), 0) == ones
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, counts.collect()))


def test_score_upserts_resume_across_landings(spark, small_tables, scratch):
    tables, staged = _stage_table(spark, small_tables, scratch, "score_updates", 3, "comment_id")
    state = os.path.join(scratch, "scores")
    for part in (2, 0, 1):
        _land_table(staged, tables, "score_updates", part)
        merged = streams.stream_upsert_comment_scores(spark, tables, state)
    cols = ["comment_id", "score", "scored_at", "label"]
    expected = comment_feed.upsert_comment_scores(spark, small_tables)
    assert _rows(merged, cols) == _rows(expected, cols)


def test_sessions_join_whatever_the_landing_order(spark, small_tables, scratch):
    tables, staged = _stage(spark, small_tables, scratch, 3)
    state = os.path.join(scratch, "sessions")
    for part in (2, 0, 1):
        _land(staged, tables, part)
        sessions = streams.discussion_sessions_stream(spark, tables, state, files_per_batch=1)
    whole = streams.discussion_sessions_stream(spark, small_tables)
    assert _rows(sessions, whole.columns) == _rows(whole, whole.columns)


def test_stored_tables_hold_one_row_per_comment(spark, small_tables, scratch):
    tables, staged = _stage(spark, small_tables, scratch, 3)
    features, scores, current = (os.path.join(scratch, name) for name in ("features", "scores", "current"))
    for part in (1, 2, 0, None):
        if part is not None:
            _land(staged, tables, part)
        streams.merge_comment_features(spark, tables, features)
        streams.stream_upsert_comment_scores(spark, tables, scores)
        comment_feed.current_comments(spark, tables, current)
    stored = MergedTable(spark, os.path.join(features, "table"), streams.FEATURE_SCHEMA).read()
    expected = streams.merge_comment_features(spark, small_tables)
    assert _rows(stored, expected.columns) == _rows(expected, expected.columns)
    # Comments that landed after their ratings have them, too.
    rated = latest_ratings(comment_feed.comments_table(spark, os.path.join(scores, "comments")).read())
    expected = comment_feed.upsert_comment_scores(spark, small_tables)
    assert _rows(rated, expected.columns) == _rows(expected, expected.columns)
    expected = current_versions(spark.read.parquet(os.path.join(small_tables, "comments.parquet")))
    assert _rows(comment_feed.comments_table(spark, current).read(), expected.columns) == _rows(expected, expected.columns)


def test_merged_table_skips_what_is_done_and_half_written(spark, scratch):
    table = MergedTable(spark, os.path.join(scratch, "table"), "key int, n int")
    add = lambda rows: lambda stored: stored.unionByName(spark.createDataFrame(rows, "key int, n int"))
    assert table.read().isEmpty()
    table.merge(add([(1, 1)]), number=3)
    table.merge(add([(2, 2)]), number=3)
    os.makedirs(os.path.join(scratch, "table", "000000000009-half", "_temporary"))
    assert table.read().count() == 1
    for n in range(4, 8):
        table.merge(add([(n, n)]), number=n)
    assert sorted(r["key"] for r in MergedTable(spark, table.path, "key int, n int").read().collect()) == [1, 4, 5, 6, 7]
    assert len(os.listdir(table.path)) == 3


def test_bounded_micro_batches_give_the_same_result(spark, small_tables, scratch):
    tables, staged = _stage(spark, small_tables, scratch, 4)
    for part in range(4):
        _land(staged, tables, part)
    one_go = streams.comment_feed_dedup_stream(spark, tables, os.path.join(scratch, "one"))
    bounded = streams.comment_feed_dedup_stream(spark, tables, os.path.join(scratch, "bounded"), files_per_batch=1)
    cols = ["comment_id", "version", "text"]
    assert _rows(bounded, cols) == _rows(one_go, cols)
    assert len([f for f in os.listdir(os.path.join(scratch, "bounded", "checkpoint", "commits")) if f.isdigit()]) >= 4


def test_a_resumed_classifier_keeps_its_first_model(spark, small_tables, scratch):
    tables, staged = _stage(spark, small_tables, scratch, 2)
    state = os.path.join(scratch, "classify")
    _land(staged, tables, 0)
    first = streams.train_feed_classifier(spark, tables)
    streams.stream_classify_comments(spark, tables, state)
    _land(staged, tables, 1)
    streams.stream_classify_comments(spark, tables, state)
    kept = streams.NaiveBayesModel.from_parameters(spark.read.parquet(os.path.join(state, "model")))
    assert kept == first
    assert kept != streams.train_feed_classifier(spark, tables)
    versions = spark.read.parquet(os.path.join(tables, "comments.parquet")).select("comment_id", "version").distinct().count()
    assert streams.stream_classify_comments(spark, tables, state).count() == versions


def test_feature_streams_carry_only_the_columns_they_need(spark, small_tables, scratch, monkeypatch):
    seen, features = [], streams.comment_features

    def noted(batch, terms):
        seen.append(batch.columns)
        return features(batch, terms)

    monkeypatch.setattr(streams, "comment_features", noted)
    streams.extract_features_stream(spark, small_tables, os.path.join(scratch, "features"))
    streams.merge_comment_features(spark, small_tables, os.path.join(scratch, "merged"))
    assert seen == [["comment_id", "version", "score", "text"]] * 2
