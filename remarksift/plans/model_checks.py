"""Jobs that test models and ratings against each other by cross-validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remarksift.functions.vectors import shift
from remarksift.operators.cross_validation import fold_totals, predicted_label
from remarksift.operators.features import comment_hits
from remarksift.operators.feed import current_versions, with_latest_scores
from remarksift.operators.matching import matched_pairs
from remarksift.plans.comment_feed import comment_features
from remarksift.plans.comment_files import LINE_KEY, read_comment_lines
from remarksift.session import materialize, read_table
from remarksift.sources.dictionary import parse_dictionary

FOLDS = 5


def tune_classifier(
    spark: SparkSession, tables_dir: str, match_limits: tuple[int, ...] = (0, 1, 2), smoothings: tuple[float, ...] = (0.1, 1.0, 10.0)
) -> DataFrame:
    """How well naive Bayes classifies exported comments for every match limit and smoothing, best first.

    Lines fall into five folds by their number, and each is predicted by a model
    trained on the other folds. Settings are ranked by balanced accuracy, the mean of
    both labels' shares of right predictions. Terms are matched once, at the
    largest limit; the distance of a line's closest token decides the others.
    """
    terms = parse_dictionary(read_table(spark, tables_dir, "dictionary_lines"))
    width = terms.count() + 1
    lines = read_comment_lines(spark, tables_dir).select(*LINE_KEY, "label", F.array_distinct("tokens").alias("tokens"))
    lines = materialize(lines, "line_tokens")
    pairs = matched_pairs(lines.select(F.explode("tokens").alias("token")), terms, max(match_limits))
    closest = comment_hits(lines, pairs, LINE_KEY).groupBy(*LINE_KEY, "term_idx").agg(F.min("distance").alias("distance"))
    hits = closest.groupBy(*LINE_KEY).agg(F.collect_list(F.struct("term_idx", "distance")).alias("hits"))
    found = materialize(lines.drop("tokens").join(hits, LINE_KEY, "left"), "line_hits")

    def cell(label: int, prediction: int, name: str) -> F.Column:
        return F.count(F.when((F.col("label") == label) & (F.col("predicted") == prediction), 1)).alias(name)

    results = None
    for limit in match_limits:
        near = F.transform(F.filter("hits", lambda h: h["distance"] <= limit), lambda h: h["term_idx"] + 1)
        fold = F.pmod("line_no", F.lit(FOLDS)).cast("int").alias("fold")
        rows = found.select(fold, "label", F.coalesce(near, F.array().cast("array<int>")).alias("slots"))
        scored = fold_totals(rows, width, list(smoothings)).withColumn("predicted", predicted_label())
        counts = scored.groupBy(F.lit(limit).alias("match_limit"), "smoothing").agg(
            cell(1, 1, "worth_as_worth"), cell(1, 0, "worth_as_worthless"), cell(0, 1, "worthless_as_worth"), cell(0, 0, "worthless_as_worthless")
        )
        results = counts if results is None else results.unionByName(counts)
    right = [F.expr("try_divide(worth_as_worth, worth_as_worth + worth_as_worthless)"), F.expr("try_divide(worthless_as_worthless, worthless_as_worth + worthless_as_worthless)")]
    measured = results.withColumn("balanced_accuracy", (right[0] + right[1]) / 2)
    # One row for each setting, so a single window over all of them stays small.
    best_first = Window.orderBy(F.col("balanced_accuracy").desc_nulls_last(), "match_limit", "smoothing")
    return measured.withColumn("rank", F.row_number().over(best_first).cast("int"))


def suspect_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated comments whose words contradict their latest rating, with the strength of the evidence.

    Each comment is judged by a naive Bayes model trained on the other four of five
    folds, so its own rating has no say. Folds whose others lack a label give no rows.
    """
    terms = parse_dictionary(read_table(spark, tables_dir, "dictionary_lines"))
    width = terms.count() + 1
    current = current_versions(read_table(spark, tables_dir, "comments"))
    rated = with_latest_scores(current, read_table(spark, tables_dir, "score_updates")).where(F.col("score").isNotNull())
    features = comment_features(rated, terms, carry=["score"])
    fold = F.pmod("comment_id", F.lit(FOLDS)).cast("int").alias("fold")
    rows = materialize(features.select("comment_id", "score", fold, "label", shift("term_ids", 1).alias("slots")), "rated_features")
    scored = fold_totals(rows, width, [1.0]).where("total_0 IS NOT NULL AND total_1 IS NOT NULL")
    doubtful = scored.withColumn("predicted", predicted_label()).where("predicted != label")
    return doubtful.select("comment_id", "score", "label", F.abs(F.col("total_1") - F.col("total_0")).alias("evidence"))
