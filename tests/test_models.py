"""Naive Bayes and the gradient-descent models, against hand-worked and NumPy references."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from remarksift.operators.linear import HINGE, SQUARED, fit_gradient_descent, fit_gradient_descent_many, gram_statistics, slot_products
from remarksift.operators.naive_bayes import NaiveBayesModel, naive_bayes_parameters
from remarksift.operators.split import split_train_test, train_flag
from remarksift.plans import feature_file

# Four labelled comments over a five-term dictionary, as slots with the pad at 0.
ROWS = [(1.0, [1, 2, 3]), (0.0, [4, 5]), (1.0, [1]), (0.0, [3, 5])]


@pytest.fixture()
def train(spark):
    return spark.createDataFrame(ROWS, "label double, slots array<int>")


def test_naive_bayes_parameters(spark, train):
    params = {(r.label, r.slot): r for r in naive_bayes_parameters(train, 6).collect()}
    assert math.exp(params[(0.0, 0)].log_prior) == pytest.approx(0.5)
    assert [math.exp(params[(0.0, j)].log_theta) for j in range(6)] == pytest.approx([0.1, 0.1, 0.1, 0.2, 0.2, 0.3])
    assert [math.exp(params[(1.0, j)].log_theta) for j in range(6)] == pytest.approx([0.1, 0.3, 0.2, 0.2, 0.1, 0.1])
    model = NaiveBayesModel.from_parameters(naive_bayes_parameters(train, 6))
    assert [r[0] for r in train.select(model.predict("slots")).collect()] == [1.0, 0.0, 1.0, 0.0]


def test_naive_bayes_ties_go_to_the_smaller_label_and_absent_labels_are_never_predicted(spark):
    balanced = spark.createDataFrame([(0.0, [1]), (1.0, [2])], "label double, slots array<int>")
    model = NaiveBayesModel.from_parameters(naive_bayes_parameters(balanced, 3))
    assert balanced.sparkSession.createDataFrame([([],)], "slots array<int>").select(model.predict("slots")).first()[0] == 0.0
    only_ones = spark.createDataFrame([(1.0, [1]), (1.0, [])], "label double, slots array<int>")
    model = NaiveBayesModel.from_parameters(naive_bayes_parameters(only_ones, 3))
    assert {r[0] for r in only_ones.select(model.predict("slots")).collect()} == {1.0}


def test_one_svm_step(spark, train):
    model = fit_gradient_descent(train, 6, HINGE, iterations=1)
    assert model.weights == pytest.approx([0, 0.5, 0.25, 0, -0.25, -0.5])


def test_one_least_squares_step(spark, train):
    model = fit_gradient_descent(train, 6, SQUARED, iterations=1)
    assert model.weights == pytest.approx([0, 0.5, 0.25, 0.25, 0, 0])


def numpy_descent(labels, slots, width, loss, iterations=100):
    x = np.zeros((len(labels), width))
    for i, s in enumerate(slots):
        x[i, s] = 1.0
    y = np.asarray(labels)
    w = np.zeros(width)
    trace = []
    reg = 0.01 if loss == HINGE else 0.0
    for t in range(1, iterations + 1):
        eta = 1.0 / math.sqrt(t)
        m = x @ w
        if loss == HINGE:
            ys = 2 * y - 1
            g = ((-ys * (ys * m < 1))[:, None] * x).mean(axis=0)
        else:
            g = ((m - y)[:, None] * x).mean(axis=0)
        w = w * (1 - eta * reg) - eta * g
        m = x @ w
        if loss == HINGE:
            trace.append(np.maximum(0, 1 - (2 * y - 1) * m).mean() + 0.5 * reg * (w @ w))
        else:
            trace.append(((m - y) ** 2).mean())
    return w, trace


def test_descent_matches_numpy_on_real_feature_lines(spark, small_tables):
    decoded = feature_file._decoded(spark, small_tables)
    rows = feature_file._rows(decoded)
    data = rows.collect()
    labels = [r.label for r in data]
    slots = [r.slots for r in data]
    svm, ls = fit_gradient_descent_many(rows, decoded.n_slots, [HINGE, SQUARED], trace=True)
    for model, loss, key in ((svm, HINGE, "objective"), (ls, SQUARED, "mean_loss")):
        w, trace = numpy_descent(labels, slots, decoded.n_slots, loss)
        assert np.allclose(model.weights, w, rtol=1e-9, atol=1e-12)
        assert np.allclose([r[key] for r in model.trace], trace, rtol=1e-9, atol=1e-12)
        assert [r["step"] for r in model.trace] == list(range(1, 101))


def test_split_is_disjoint_complete_repeatable_and_partition_free(spark):
    df = spark.range(5000).withColumnRenamed("id", "line_id")
    train, test = split_train_test(df, ["line_id"])
    a = {r.line_id for r in train.collect()}
    b = {r.line_id for r in test.collect()}
    assert not a & b and len(a | b) == 5000
    assert 0.57 <= len(a) / 5000 <= 0.63
    again = {r.line_id for r in df.repartition(13).where(train_flag(["line_id"])).collect()}
    assert again == a


def test_least_squares_per_step_path_equals_statistics_path(spark, small_tables, monkeypatch):
    from remarksift.operators import linear

    decoded = feature_file._decoded(spark, small_tables)
    rows = feature_file._rows(decoded)
    by_stats = fit_gradient_descent(rows, decoded.n_slots, SQUARED, iterations=20, trace=True)
    monkeypatch.setattr(linear, "MAX_GRAM_WIDTH", 1)
    stepped = fit_gradient_descent(rows, decoded.n_slots, SQUARED, iterations=20, trace=True)
    assert np.allclose(by_stats.weights, stepped.weights, rtol=1e-9, atol=1e-12)
    assert np.allclose([r["mean_loss"] for r in by_stats.trace], [r["mean_loss"] for r in stepped.trace], rtol=1e-9)


def test_model_metrics_agree_with_confusion_counts(spark, small_tables):
    cells = {(r.model, r.label, r.prediction): r.n for r in feature_file.model_confusion(spark, small_tables).collect()}
    for r in feature_file.model_metrics(spark, small_tables).collect():
        c = {k[1:]: v for k, v in cells.items() if k[0] == r.model}
        n = sum(c.values())
        assert r.n == n
        assert r.accuracy == pytest.approx((c[(0.0, 0.0)] + c[(1.0, 1.0)]) / n)
        tp, fp, fn = c[(1.0, 1.0)], c[(0.0, 1.0)], c[(1.0, 0.0)]
        assert r.precision == pytest.approx(tp / (tp + fp)) if tp + fp else r.precision is None
        assert r.recall == pytest.approx(tp / (tp + fn)) if tp + fn else r.recall is None


def test_wide_models_score_by_join_exactly_as_by_literal(spark, train, monkeypatch):
    from remarksift.operators import linear, naive_bayes

    keyed = train.withColumn("row", F.monotonically_increasing_id())
    keyed = keyed.union(spark.createDataFrame([(1.0, [], 99)], "label double, slots array<int>, row long")).cache()
    nb = NaiveBayesModel.from_parameters(naive_bayes_parameters(train, 6))
    svm, ls = fit_gradient_descent_many(train, 6, [HINGE, SQUARED], iterations=3)
    narrow = {}
    for name, model in (("nb", nb), ("svm", svm), ("ls", ls)):
        narrow[name] = {r.row: r.prediction for r in model.with_prediction(keyed, ["row"]).collect()}
    monkeypatch.setattr(naive_bayes, "MAX_LITERAL_WEIGHTS", 1)
    monkeypatch.setattr(linear, "MAX_LITERAL_WEIGHTS", 1)
    for name, model in (("nb", nb), ("svm", svm), ("ls", ls)):
        wide = {r.row: r.prediction for r in model.with_prediction(keyed, ["row"]).collect()}
        assert wide.keys() == narrow[name].keys()
        for k in wide:
            assert wide[k] == pytest.approx(narrow[name][k], rel=1e-12, abs=1e-12)


def test_empty_training_set_gives_empty_parameters(spark):
    empty = spark.createDataFrame([], "label double, slots array<int>")
    assert naive_bayes_parameters(empty, 0).count() == 0
    assert naive_bayes_parameters(empty, 5).count() == 0
    assert fit_gradient_descent(empty, 3, HINGE, iterations=2).weights == [0.0, 0.0, 0.0]


def test_ml_naive_bayes_trained_on_one_class_predicts_it(spark):
    from remarksift.operators.ml_solvers import fit_and_score

    rows = spark.createDataFrame([(1, 1.0, [0]), (2, 1.0, [1])], "line_id long, label double, slots array<int>")
    assert {r["prediction"] for r in fit_and_score(rows, rows, 3, "naive_bayes", ["line_id"]).collect()} == {1.0}


def test_train_score_sets_unusable_lines_aside(spark, small_tables, scratch):
    import os

    from remarksift.plans import feature_file

    out = os.path.join(scratch, "out")
    feature_file.train_score_naive_bayes(spark, small_tables, out)
    kept = spark.read.parquet(os.path.join(out, "quarantine_naive_bayes"))
    assert kept.count() == feature_file.quarantine_feature_lines(spark, small_tables).count() > 0


def test_least_squares_statistics_of_weighted_rows(spark):
    rows = spark.createDataFrame([(1.0, [0, 2], 3.0), (0.0, [2], 1.0), (1.0, [], 2.0)], "label double, slots array<int>, weight double")
    stats = gram_statistics(rows, 3)
    assert stats.gram.tolist() == [[3, 0, 3], [0, 0, 0], [3, 0, 4]]
    assert (stats.xty.tolist(), stats.yty, stats.n) == ([3, 0, 3], 5, 6)


def test_tasks_sum_products_before_they_are_shuffled(spark):
    rows = spark.createDataFrame([(1.0, [0, 1, 2], 1.0)] * 2500, "label double, slots array<int>, weight double").coalesce(1)
    # One row for each cell of the upper half, whatever the number of rows.
    assert [r["v"] for r in slot_products(rows, 3).collect()] == [2500.0] * 15
