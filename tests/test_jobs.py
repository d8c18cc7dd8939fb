"""End-to-end jobs: held-out predictions come from models trained on exactly the other rows."""

import math
import os

import numpy as np
import pytest

from remarksift.plans import comment_feed, comment_files, feature_file
from remarksift.streaming import feed as streams


def dense(slots_list, width):
    x = np.zeros((len(slots_list), width))
    for i, s in enumerate(slots_list):
        x[i, list(s)] = 1.0
    return x


def numpy_bayes(x, y):
    labels = sorted(set(y))
    n, w = len(y), x.shape[1]
    prior, theta = [], []
    for c in labels:
        rows = x[np.asarray(y) == c]
        prior.append(math.log(len(rows) + 1) - math.log(n + len(labels)))
        k = rows.sum(axis=0)
        theta.append(np.log(k + 1) - math.log(k.sum() + w))
    def predict(v):
        scores = [p + v @ t for p, t in zip(prior, theta)]
        best = max(scores)
        return labels[scores.index(best)]
    return predict


def numpy_descent(x, y, hinge, iterations=100):
    w = np.zeros(x.shape[1])
    y = np.asarray(y)
    for t in range(1, iterations + 1):
        eta = 1 / math.sqrt(t)
        m = x @ w
        if hinge:
            s = 2 * y - 1
            w = w * (1 - 0.01 * eta) - eta * ((-s * (s * m < 1))[:, None] * x).mean(axis=0)
        else:
            w = w - eta * ((m - y)[:, None] * x).mean(axis=0)
    return w


@pytest.fixture(scope="module")
def feature_rows(spark, medium_tables):
    decoded = feature_file._decoded(spark, medium_tables)
    rows = {r.line_id: (r.label, r.term_ids) for r in decoded.vectors.collect()}
    return rows, decoded.n_slots


def _split(rows, held_ids):
    train = [rows[i] for i in rows if i not in held_ids]
    return [t[0] for t in train], [t[1] for t in train]


def test_train_score_jobs_use_the_complement_of_their_output(spark, medium_tables, feature_rows, scratch):
    rows, width = feature_rows
    compared = feature_file.compare_models(spark, medium_tables).collect()
    held = {r.line_id for r in compared}
    assert 0.37 <= len(held) / len(rows) <= 0.43
    y, slots = _split(rows, held)
    x = dense(slots, width)
    nb = numpy_bayes(x, y)
    svm = numpy_descent(x, y, True)
    ls = numpy_descent(x, y, False)
    for r in compared:
        v = dense([rows[r.line_id][1]], width)[0]
        assert r.label == rows[r.line_id][0]
        assert r.naive_bayes == nb(v)
        assert r.svm == (1.0 if v @ svm > 0 else 0.0)
        assert r.least_squares == pytest.approx(v @ ls, rel=1e-9, abs=1e-12)
    bayes = {r.line_id: r.prediction for r in feature_file.train_score_naive_bayes(spark, medium_tables, scratch).collect()}
    assert bayes == {r.line_id: r.naive_bayes for r in compared}
    written = spark.read.text(os.path.join(scratch, "results_bayes")).count()
    assert written == len(held)


def test_feed_classifiers_agree(spark, small_tables, scratch):
    unrated = {r.comment_id: r.prediction for r in comment_feed.classify_unscored_comments(spark, small_tables).collect()}
    streamed = streams.stream_classify_comments(spark, small_tables, os.path.join(scratch, "stream"))
    current = comment_feed.current_comments(spark, small_tables).select("comment_id", "version")
    now = {r.comment_id: r.prediction for r in streamed.join(current, ["comment_id", "version"]).collect()}
    assert unrated and all(now[c] == p for c, p in unrated.items())
    assert streamed.count() == streamed.select("comment_id", "version").distinct().count()


def test_classify_comment_lines_scores_held_out_rows(spark, small_tables, scratch):
    feats = comment_files.extract_features(spark, small_tables, os.path.join(scratch, "f"))
    width = feats.first()["features"].__len__() + 1
    rows = {(r.export_file, r.line_no): (float(r.label), [j + 1 for j in r.term_ids]) for r in feats.collect()}
    out = comment_files.classify_comment_lines(spark, small_tables, "least_squares", os.path.join(scratch, "c")).collect()
    held = {(r.export_file, r.line_no) for r in out}
    y, slots = _split(rows, held)
    w = numpy_descent(dense(slots, width), y, False)
    for r in out:
        v = dense([rows[(r.export_file, r.line_no)][1]], width)[0]
        assert r.prediction == pytest.approx(v @ w, rel=1e-9, abs=1e-12)
        assert r.label == rows[(r.export_file, r.line_no)][0]
    lines = spark.read.text(os.path.join(scratch, "c", "features")).collect()
    assert len(lines) == len(rows) and all(len(line.value) == width + 1 for line in lines)
    assert spark.read.text(os.path.join(scratch, "c", "results_logistic")).count() == len(out)


def _feed_vectors(spark, tables):
    current = comment_feed.current_comments(spark, tables)
    feats = comment_feed.comment_features(current, comment_feed._terms(spark, tables))
    return {r.comment_id: (r.label, [j + 1 for j in r.term_ids]) for r in feats.collect()}


def test_feed_naive_bayes_jobs_match_numpy(spark, small_tables, scratch):
    vectors = _feed_vectors(spark, small_tables)
    width = comment_feed._terms(spark, small_tables).count() + 1
    rated = {c: v for c, v in vectors.items() if v[0] is not None}
    model = numpy_bayes(dense([v[1] for v in rated.values()], width), [float(v[0]) for v in rated.values()])
    unrated = {r.comment_id: r.prediction for r in comment_feed.classify_unscored_comments(spark, small_tables).collect()}
    assert set(unrated) == {c for c, v in vectors.items() if v[0] is None}
    for c, p in unrated.items():
        assert p == model(dense([vectors[c][1]], width)[0])
    scored = comment_feed.train_score_comments(spark, small_tables, scratch).collect()
    held = {r.comment_id for r in scored}
    train = [rated[c] for c in rated if c not in held]
    split_model = numpy_bayes(dense([v[1] for v in train], width), [float(v[0]) for v in train])
    for r in scored:
        assert r.label == float(rated[r.comment_id][0])
        assert r.prediction == split_model(dense([rated[r.comment_id][1]], width)[0])


def test_model_jobs_on_all_lines_match_numpy(spark, small_tables):
    decoded = feature_file._decoded(spark, small_tables)
    rows = [(r.label, r.term_ids) for r in decoded.vectors.collect()]
    x = dense([r[1] for r in rows], decoded.n_slots)
    y = [r[0] for r in rows]
    svm = {r.slot: r.weight for r in feature_file.linear_svm_model(spark, small_tables).collect()}
    assert np.allclose([svm[j] for j in range(decoded.n_slots)], numpy_descent(x, y, True), rtol=1e-9, atol=1e-12)
    ls = {r.slot: r.weight for r in feature_file.least_squares_model(spark, small_tables).collect()}
    w = numpy_descent(x, y, False)
    assert np.allclose([ls[j] for j in range(decoded.n_slots)], w, rtol=1e-9, atol=1e-12)
    trace = {r.step: r for r in feature_file.least_squares_training_trace(spark, small_tables).collect()}
    assert sorted(trace) == list(range(1, 101))
    assert trace[100].mse == pytest.approx(float(((x @ w - np.asarray(y)) ** 2).mean()), rel=1e-9)
    assert trace[100].max_abs_weight == pytest.approx(float(np.abs(w).max()), rel=1e-12)
