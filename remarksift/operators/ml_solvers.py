"""The three models fitted with ``pyspark.ml`` estimators instead of fixed-step descent.

The fixed-step solvers reproduce a given number of plain gradient steps; these
fit the same objectives to convergence with Spark ML's optimizers: naive Bayes
(multinomial, smoothing 1), a linear SVM (hinge loss, L2 penalty 0.01) and
least squares, all without intercept or feature scaling. Vectors are dense with
W slots, so this path suits dictionaries of moderate size.
"""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC, NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dense_vector(slots: Column | str, width: int) -> Column:
    """A dense ML vector of ``width`` slots with 1.0 at each set slot."""
    s = F.col(slots) if isinstance(slots, str) else slots
    ones = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.when(F.array_contains(s, i), 1.0).otherwise(0.0))
    return array_to_vector(ones)


def estimator(model: str, iterations: int = 100):
    """The Spark ML estimator for ``naive_bayes``, ``linear_svm`` or ``least_squares``."""
    if model == "naive_bayes":
        return NaiveBayes(smoothing=1.0, modelType="multinomial")
    if model == "linear_svm":
        return LinearSVC(maxIter=iterations, regParam=0.01, fitIntercept=False, standardization=False)
    if model == "least_squares":
        return LinearRegression(maxIter=iterations, regParam=0.0, fitIntercept=False, standardization=False)
    raise ValueError(f"unknown model: {model}")


def fit_and_score(train: DataFrame, test: DataFrame, width: int, model: str, keys: list[str]) -> DataFrame:
    """Fit on ``label, slots`` rows and return ``keys, prediction, label`` for the test rows.

    Naive Bayes predicts the position of a class among the labels it was trained
    on, which is turned back into the label; the SVM predicts 0.0 or 1.0; least squares returns the raw w.x.
    """
    fitted = estimator(model).fit(train.select("label", dense_vector("slots", width).alias("features")))
    scored = fitted.transform(test.select(*keys, "label", dense_vector("slots", width).alias("features")))
    prediction = F.col("prediction").cast("double")
    if model == "naive_bayes":
        labels = sorted(row["label"] for row in train.select("label").distinct().collect())
        prediction = F.element_at(F.array(*[F.lit(float(label)) for label in labels]), prediction.cast("int") + 1)
    return scored.select(*keys, prediction.alias("prediction"), "label")
