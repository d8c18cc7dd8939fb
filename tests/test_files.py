"""The programs on plain files give what the table jobs give."""

import os

from pyspark.sql import functions as F

from remarksift.plans import comment_files, feature_file
from remarksift.session import read_table


def test_file_programs_round_trip(spark, small_tables, scratch):
    comments_dir = os.path.join(scratch, "exports")
    os.makedirs(comments_dir)
    lines = read_table(spark, small_tables, "comment_lines").orderBy("export_file", "line_no").collect()
    files = {}
    for r in lines:
        files.setdefault(r.export_file, []).append(r.value)
    for name, values in files.items():
        with open(os.path.join(comments_dir, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(values) + "\n")
    terms = read_table(spark, small_tables, "dictionary_lines").orderBy("line_no").collect()
    dictionary = os.path.join(scratch, "terms.txt")
    with open(dictionary, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(r.value for r in terms) + "\n")

    out = os.path.join(scratch, "run")
    from_files = comment_files.extract_features_files(spark, dictionary, comments_dir, out)
    from_tables = comment_files.extract_features(spark, small_tables, os.path.join(scratch, "tables"))
    cols = ["export_file", "line_no", "label", "term_ids", "features"]
    assert sorted(map(tuple, from_files.select(*cols).collect())) == sorted(map(tuple, from_tables.select(*cols).collect()))

    scored = feature_file.train_and_score_file(spark, out, "naive_bayes")
    written = spark.read.text(os.path.join(out, "results_bayes"))
    assert written.count() == scored.count() > 0
    assert written.where(~F.col("value").rlike(r"^\((0|1)\.0,(0|1)\.0\)$")).count() == 0


def test_spark_ml_solvers_score_the_same_held_out_lines(spark, small_tables, scratch):
    from remarksift.session import read_table as read

    lines = read(spark, small_tables, "feature_lines")
    exact = feature_file.train_and_score(lines, "naive_bayes", os.path.join(scratch, "gd"))
    fitted = feature_file.train_and_score(lines, "naive_bayes", os.path.join(scratch, "ml"), solver="ml")
    assert sorted(map(tuple, exact.collect())) == sorted(map(tuple, fitted.collect()))
    for model in ("linear_svm", "least_squares"):
        out = feature_file.train_and_score(lines, model, os.path.join(scratch, model), solver="ml")
        assert {r.line_id for r in out.collect()} == {r.line_id for r in exact.collect()}
