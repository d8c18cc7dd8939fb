"""Jobs over a features file: decode, split, train, score and report.

Input: ``feature_lines`` (line_id, value) in a folder of Parquet tables, where
each value is ``<label> TAB <bits>``. Usable lines become vectors of W - 1
slots (W is the most common line length); slot 0 is the pad after the label.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remarksift.operators.linear import HINGE, SQUARED, fit_gradient_descent, fit_gradient_descent_many
from remarksift.operators.ml_solvers import fit_and_score
from remarksift.operators.naive_bayes import NaiveBayesModel, naive_bayes_parameters
from remarksift.operators.split import train_flag
from remarksift.session import materialize, read_table, scratch_path
from remarksift.sources.feature_lines import DecodedFeatures, decode_feature_lines, read_feature_file
from remarksift.sources.sinks import write_predictions

KEY = ["line_id"]

# Decimal places of reported log-probabilities. Logarithms differ in the last
# bit between math libraries; at this precision reports agree across engines,
# and mathematically equal log-ratios compare equal when slots are ranked.
REPORT_DECIMALS = 9


def _decoded(spark: SparkSession, tables_dir: str) -> DecodedFeatures:
    return decode_feature_lines(read_table(spark, tables_dir, "feature_lines"))


def _rows(decoded: DecodedFeatures) -> DataFrame:
    return decoded.vectors.select("line_id", "label", F.col("term_ids").alias("slots"))


def _split(decoded: DecodedFeatures) -> tuple[DataFrame, DataFrame]:
    flagged = _rows(decoded).withColumn("is_train", train_flag(KEY))
    return flagged.where("is_train").drop("is_train"), flagged.where(~F.col("is_train")).drop("is_train")


def decoded_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """Training part and held-out part of the usable feature lines, and their number of slots."""
    decoded = _decoded(spark, tables_dir)
    return *_split(decoded), decoded.n_slots


def read_feature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable feature lines as ``line_id, label, term_ids, n_slots``."""
    return _decoded(spark, tables_dir).vectors


def quarantine_feature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature lines a trainer cannot use, with the reason: 'blank' or 'width'."""
    return _decoded(spark, tables_dir).quarantine


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, is_train`` for every usable line: about 60 % training, seed 11."""
    return _decoded(spark, tables_dir).vectors.select("line_id", train_flag(KEY).alias("is_train"))


def naive_bayes_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes parameters per label and slot, trained on all usable lines (9 decimals)."""
    decoded = _decoded(spark, tables_dir)
    params = naive_bayes_parameters(_rows(decoded), decoded.n_slots)
    return params.select(
        "label",
        "slot",
        F.round("log_prior", REPORT_DECIMALS).alias("log_prior"),
        F.round("log_theta", REPORT_DECIMALS).alias("log_theta"),
    )


def _weights_frame(spark: SparkSession, weights: list[float]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(weights)), "slot int, weight double")


def linear_svm_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final SVM weight per slot after 100 subgradient steps on all usable lines."""
    decoded = _decoded(spark, tables_dir)
    model = fit_gradient_descent(_rows(decoded), decoded.n_slots, HINGE)
    return _weights_frame(spark, model.weights)


def least_squares_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final least-squares weight per slot after 100 gradient steps on all usable lines."""
    decoded = _decoded(spark, tables_dir)
    model = fit_gradient_descent(_rows(decoded), decoded.n_slots, SQUARED)
    return _weights_frame(spark, model.weights)


def svm_training_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hinge loss, objective and weight norm after each SVM step."""
    decoded = _decoded(spark, tables_dir)
    model = fit_gradient_descent(_rows(decoded), decoded.n_slots, HINGE, trace=True)
    rows = [(r["step"], r["mean_loss"], r["objective"], r["weight_norm"]) for r in model.trace]
    return spark.createDataFrame(rows, "step int, hinge_loss double, objective double, weight_norm double")


def least_squares_training_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error and largest absolute weight after each least-squares step."""
    decoded = _decoded(spark, tables_dir)
    model = fit_gradient_descent(_rows(decoded), decoded.n_slots, SQUARED, trace=True)
    rows = [(r["step"], r["mean_loss"], r["max_abs_weight"]) for r in model.trace]
    return spark.createDataFrame(rows, "step int, mse double, max_abs_weight double")


def train_and_score(lines: DataFrame, model: str, output_dir: str, solver: str = "gd") -> DataFrame:
    """Decode ``line_id, value`` feature lines, split 60/40, train ``model``, score and write.

    ``solver`` is ``gd`` (100 fixed gradient steps, or counts for naive Bayes)
    or ``ml`` (Spark ML's estimators, fitted to convergence). Predictions go to
    ``<output_dir>/results_<model folder>``; quarantined lines to
    ``<output_dir>/quarantine_<model>``.
    """
    decoded = decode_feature_lines(lines)
    decoded.quarantine.write.parquet(os.path.join(output_dir, f"quarantine_{model}"))
    if solver == "ml":
        train, test = _split(decoded)
        scored = materialize(fit_and_score(train, test, decoded.n_slots, model, KEY), f"train_score_{model}")
        write_predictions(scored, output_dir, model)
        return scored
    return _score_split(decoded, model, output_dir)


def train_and_score_file(spark: SparkSession, root: str, model: str = "least_squares", solver: str = "gd") -> DataFrame:
    """The trainer on plain files: ``<root>/features`` (a file or folder) to ``<root>/results_*``.

    Line ids are the line numbers through the files. The lines are written once
    to the shared folder, so decoding, splitting and scoring read one copy.
    """
    lines = materialize(read_feature_file(spark, os.path.join(root, "features")), "feature_file_lines")
    return train_and_score(lines, model, root, solver)


def _train_score(spark: SparkSession, tables_dir: str, model: str, output_dir: str | None) -> DataFrame:
    decoded = _decoded(spark, tables_dir)
    output_dir = output_dir or scratch_path(spark, f"train_score_{model}")
    decoded.quarantine.write.parquet(os.path.join(output_dir, f"quarantine_{model}"))
    return _score_split(decoded, model, output_dir)


def _score_split(decoded: DecodedFeatures, model: str, output_dir: str) -> DataFrame:
    train, test = _split(decoded)
    width = decoded.n_slots
    if model == "naive_bayes":
        fitted = NaiveBayesModel.from_parameters(naive_bayes_parameters(train, width))
    else:
        fitted = fit_gradient_descent(train, width, HINGE if model == "linear_svm" else SQUARED)
    scored = fitted.with_prediction(test, KEY).select("line_id", "prediction", "label")
    scored = materialize(scored, f"train_score_{model}")
    write_predictions(scored, output_dir, model)
    return scored


def train_score_naive_bayes(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split 60/40, train naive Bayes, classify held-out lines; writes results_bayes."""
    return _train_score(spark, tables_dir, "naive_bayes", output_dir)


def train_score_linear_svm(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split 60/40, train the linear SVM, classify held-out lines; writes results_svm."""
    return _train_score(spark, tables_dir, "linear_svm", output_dir)


def train_score_least_squares(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split 60/40, fit least squares, output raw w.x per held-out line; writes results_logistic."""
    return _train_score(spark, tables_dir, "least_squares", output_dir)


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three models trained on one training part, scored on the same held-out lines."""
    decoded = _decoded(spark, tables_dir)
    train, test = _split(decoded)
    width = decoded.n_slots
    nb = NaiveBayesModel.from_parameters(naive_bayes_parameters(train, width))
    svm, ls = fit_gradient_descent_many(train, width, [HINGE, SQUARED])
    scored = nb.with_prediction(test, KEY, name="naive_bayes")
    scored = svm.with_prediction(scored, KEY, name="svm")
    scored = ls.with_prediction(scored, KEY, name="least_squares")
    return scored.select("line_id", "label", "naive_bayes", "svm", "least_squares")


def model_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out counts by true label and predicted class for naive Bayes and the SVM."""
    decoded = _decoded(spark, tables_dir)
    train, test = _split(decoded)
    width = decoded.n_slots
    nb = NaiveBayesModel.from_parameters(naive_bayes_parameters(train, width))
    svm = fit_gradient_descent(train, width, HINGE)
    scored = svm.with_prediction(nb.with_prediction(test, KEY, name="naive_bayes"), KEY, name="linear_svm")
    long = scored.select(
        "label",
        F.explode(
            F.array(
                F.struct(F.lit("naive_bayes").alias("model"), F.col("naive_bayes").alias("prediction")),
                F.struct(F.lit("linear_svm").alias("model"), F.col("linear_svm").alias("prediction")),
            )
        ).alias("p"),
    ).select("p.model", "label", "p.prediction")
    counts = long.groupBy("model", "label", "prediction").agg(F.count("*").alias("n"))
    cells = spark.createDataFrame(
        [(m, lab, pred) for m in ("naive_bayes", "linear_svm") for lab in (0.0, 1.0) for pred in (0.0, 1.0)],
        "model string, label double, prediction double",
    )
    return cells.join(counts, ["model", "label", "prediction"], "left").fillna(0, subset=["n"]).select(
        "model", "label", "prediction", F.col("n").cast("long")
    )


def naive_bayes_top_terms(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The slots that most favour each class: rank by log_theta(1) - log_theta(0) (9 decimals)."""
    decoded = _decoded(spark, tables_dir)
    params = naive_bayes_parameters(_rows(decoded), decoded.n_slots)
    difference = F.max(F.when(F.col("label") == 1.0, F.col("log_theta"))) - F.max(F.when(F.col("label") == 0.0, F.col("log_theta")))
    ratio = (
        params.groupBy("slot")
        .agg(F.round(difference, REPORT_DECIMALS).alias("log_ratio"))
        .where(F.col("log_ratio").isNotNull())
    )
    worth = ratio.select(F.lit("worth").alias("direction"), "slot", "log_ratio", F.row_number().over(
        Window.orderBy(F.desc("log_ratio"), "slot")).alias("rank"))
    worthless = ratio.select(F.lit("worthless").alias("direction"), "slot", "log_ratio", F.row_number().over(
        Window.orderBy("log_ratio", "slot")).alias("rank"))
    return worth.unionByName(worthless).where(F.col("rank") <= top).select(
        "direction", F.col("rank").cast("int"), "slot", "log_ratio"
    )


def feature_slot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slot, the usable lines of each label with that slot set."""
    decoded = _decoded(spark, tables_dir)
    counts = (
        decoded.vectors.select("label", F.explode("term_ids").alias("slot"))
        .groupBy("slot")
        .agg(
            F.count(F.when(F.col("label") == 0.0, 1)).alias("ones_label0"),
            F.count(F.when(F.col("label") == 1.0, 1)).alias("ones_label1"),
        )
    )
    slots = spark.range(decoded.n_slots).select(F.col("id").cast("int").alias("slot"))
    return slots.join(counts, "slot", "left").fillna(0, subset=["ones_label0", "ones_label1"]).select(
        "slot", F.col("ones_label0").cast("long"), F.col("ones_label1").cast("long")
    )


def feature_line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of valid, blank and wrong-width lines, and valid lines with odd labels or bits."""
    lines = read_table(spark, tables_dir, "feature_lines")
    decoded = decode_feature_lines(lines)
    w = decoded.width
    length = F.length("value")
    valid = (length > 0) & (length == w)
    first = F.substring("value", 1, 1)
    bits = F.substring("value", 3, F.greatest(length - 2, F.lit(0)))
    row = lines.agg(
        F.count(F.when(valid, 1)).alias("valid"),
        F.count(F.when(length == 0, 1)).alias("blank"),
        F.count(F.when((length > 0) & (length != w), 1)).alias("width"),
        F.count(F.when(valid & ~first.isin("0", "1"), 1)).alias("odd_label"),
        F.count(F.when(valid & bits.rlike("[^01]"), 1)).alias("odd_bits"),
    )
    return row.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).cast("long").alias("n")) for c in
                      ("valid", "blank", "width", "odd_label", "odd_bits")])
        ).alias("r")
    ).select("r.category", "r.n", F.lit(w).cast("int").alias("width"))




def model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy, precision, recall and F1 (class 1.0 positive) for naive Bayes and the SVM."""
    cells = model_confusion(spark, tables_dir)
    n = F.col("n")
    label, pred = F.col("label"), F.col("prediction")
    m = cells.groupBy("model").agg(
        F.sum(n).alias("n"),
        F.sum(F.when(label == pred, n).otherwise(0)).alias("correct"),
        F.sum(F.when((label == 1.0) & (pred == 1.0), n).otherwise(0)).alias("tp"),
        F.sum(F.when((label == 0.0) & (pred == 1.0), n).otherwise(0)).alias("fp"),
        F.sum(F.when((label == 1.0) & (pred == 0.0), n).otherwise(0)).alias("fn"),
    )
    precision = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    recall = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    return m.select(
        "model",
        F.col("n").cast("long").alias("n"),
        (F.col("correct") / F.col("n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    ).withColumn(
        "f1",
        F.when(F.col("precision") + F.col("recall") > 0,
               2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))),
    )
