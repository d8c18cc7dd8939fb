"""Text outputs: the features file and the prediction folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Prediction folders, one per model, as the trainer names them.
RESULT_FOLDERS = {
    "naive_bayes": "results_bayes",
    "linear_svm": "results_svm",
    "least_squares": "results_logistic",
}


def feature_line(label: str = "label", features: str = "features"):
    """The text line ``label TAB bits`` for one comment."""
    return F.concat_ws("\t", F.col(label).cast("string"), F.col(features))


def write_features(df: DataFrame, path: str, order_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write one UTF-8 ``label TAB features`` line per row.

    With ``order_by`` the part files hold the lines in that order (a range
    partitioned sort, so no single task sees all rows).
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out.select(feature_line().alias("value")).write.mode(mode).text(path)


def prediction_line(prediction: str = "prediction", label: str = "label"):
    """``(prediction,label)`` with both numbers printed as doubles, e.g. ``(1.0,0.0)``."""
    return F.concat(
        F.lit("("),
        F.col(prediction).cast("double").cast("string"),
        F.lit(","),
        F.col(label).cast("double").cast("string"),
        F.lit(")"),
    )


def write_predictions(df: DataFrame, root: str, model: str) -> str:
    """Write ``(prediction,label)`` lines to ``root/results_<model>``; fails if it exists."""
    path = os.path.join(root, RESULT_FOLDERS[model])
    df.select(prediction_line().alias("value")).write.mode("errorifexists").text(path)
    return path
