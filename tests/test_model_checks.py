"""Cross-validated jobs against models fitted one fold at a time in NumPy."""

import collections

import numpy as np
from pyspark.sql import functions as F

from remarksift.operators.cross_validation import fold_totals
from remarksift.operators.feed import current_versions, with_latest_scores
from remarksift.plans import model_checks
from remarksift.plans.comment_feed import comment_features
from remarksift.plans.comment_files import line_features, read_comment_lines, read_dictionary
from remarksift.session import read_table


def _totals(vectors, labels, folds, s):
    """Class totals of every row from a model of all other folds."""
    out = np.full((len(labels), 2), np.nan)
    for fold in set(folds.tolist()):
        train, own = folds != fold, folds == fold
        present = [c for c in (0, 1) if (labels[train] == c).any()]
        for c in present:
            x = vectors[train & (labels == c)]
            theta = np.log(x.sum(axis=0) + s) - np.log(x.sum() + s * vectors.shape[1])
            out[own, c] = np.log(len(x) + s) - np.log(train.sum() + s * len(present)) + vectors[own] @ theta
    return out


def _vectors(rows, width):
    vectors = np.zeros((len(rows), width))
    for at, row in enumerate(rows):
        vectors[at, [i + 1 for i in row["term_ids"]]] = 1
    return vectors, np.array([r["label"] for r in rows])


def test_settings_equal_models_of_each_fold(spark, small_tables):
    terms = read_dictionary(spark, small_tables)
    width = terms.count() + 1
    got = {(r["match_limit"], r["smoothing"]): r for r in model_checks.tune_classifier(spark, small_tables).collect()}
    assert len(got) == 9 and sorted(r["rank"] for r in got.values()) == list(range(1, 10))
    for limit in (0, 2):
        rows = line_features(read_comment_lines(spark, small_tables), terms, limit).collect()
        vectors, labels = _vectors(rows, width)
        for s in (0.1, 1.0, 10.0):
            totals = _totals(vectors, labels, np.array([r["line_no"] % 5 for r in rows]), s)
            cells = collections.Counter(zip(labels.tolist(), (totals[:, 1] > totals[:, 0]).astype(int).tolist()))
            r = got[limit, s]
            assert [r["worth_as_worth"], r["worth_as_worthless"], r["worthless_as_worth"], r["worthless_as_worthless"]] == [
                cells[1, 1], cells[1, 0], cells[0, 1], cells[0, 0]
            ]
            assert abs(r["balanced_accuracy"] - (cells[1, 1] / (cells[1, 1] + cells[1, 0]) + cells[0, 0] / (cells[0, 0] + cells[0, 1])) / 2) < 1e-12


def test_suspects_equal_models_of_each_fold(spark, small_tables):
    terms = read_dictionary(spark, small_tables)
    rated = with_latest_scores(current_versions(read_table(spark, small_tables, "comments")), read_table(spark, small_tables, "score_updates"))
    rows = comment_features(rated.where(F.col("score").isNotNull()), terms).collect()
    vectors, labels = _vectors(rows, terms.count() + 1)
    totals = _totals(vectors, labels, np.array([r["comment_id"] % 5 for r in rows]), 1.0)
    predicted = (totals[:, 1] > totals[:, 0]).astype(int)
    expected = {rows[i]["comment_id"]: round(abs(totals[i, 1] - totals[i, 0]), 6) for i in np.flatnonzero(predicted != labels)}
    found = model_checks.suspect_ratings(spark, small_tables).collect()
    assert {r["comment_id"]: round(r["evidence"], 6) for r in found} == expected and expected
    assert all((r["score"] >= 0) == bool(r["label"]) for r in found)


def test_folds_without_others_or_without_a_class(spark):
    schema = "fold int, label int, slots array<int>"
    assert fold_totals(spark.createDataFrame([(0, 1, [1])], schema), 3, [1.0]).count() == 0
    rows = fold_totals(spark.createDataFrame([(0, 1, [1]), (1, 1, []), (1, 0, [2])], schema), 3, [1.0]).collect()
    assert {(r["fold"], r["total_0"] is None) for r in rows} == {(0, False), (1, True)}
