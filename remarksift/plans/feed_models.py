"""Jobs that learn from readers' ratings of the comment feed and publish or check what was learnt."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remarksift.functions.text import explode_tokens, label_from_score, tokenize
from remarksift.functions.vectors import shift, sparse_dot
from remarksift.operators.feed import current_versions, with_latest_scores
from remarksift.operators.naive_bayes import fit_naive_bayes
from remarksift.plans.comment_feed import comment_features
from remarksift.session import materialize, read_table, scratch_path
from remarksift.sources.dictionary import parse_dictionary

MICROS_PER_DAY = 86_400_000_000


def learn_term_file(
    spark: SparkSession, tables_dir: str, size: int = 1000, min_length: int = 3, output_dir: str | None = None
) -> DataFrame:
    """The ``size`` words whose presence best separates comments worth reading from worthless ones.

    Words are ranked by Pearson's chi-square of class against presence, ties to
    the first in code point order. ``<output_dir>/terms`` receives them one per
    line in that order, a term file for the feature extractor. A word found in
    every comment, or a feed with ratings of one class only, scores 0.
    """
    rated = current_versions(read_table(spark, tables_dir, "comments")).where(F.col("score").isNotNull())
    rows = rated.select(label_from_score("score").alias("label"), F.array_distinct(tokenize("text")).alias("tokens"))
    rows = materialize(rows, "rated_tokens")
    is_worth, is_worthless = F.when(F.col("label") == 1, 1), F.when(F.col("label") == 0, 1)
    n_worth, n_worthless = rows.agg(F.count(is_worth), F.count(is_worthless)).first()
    counts = (
        rows.select("label", explode_tokens("tokens").alias("term"))
        .where((F.length("term") >= min_length) & ~F.col("term").rlike(r"[\n\r]"))
        .groupBy("term")
        .agg(F.count(is_worth).alias("n_worth"), F.count(is_worthless).alias("n_worthless"))
    )
    ranked = counts.withColumn("chi_square", F.round(_chi_square(float(n_worth), float(n_worthless)), 6))
    order = [F.desc("chi_square"), F.col("term")]
    best = ranked.orderBy(*order).limit(size)
    best = best.withColumn("line_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    best = materialize(best.select("line_no", "term", "n_worth", "n_worthless", "chi_square"), "learn_term_file")
    folder = output_dir or scratch_path(spark, "learn_term_file")
    # At most ``size`` short lines, in one file so that their order is the order of the features.
    best.coalesce(1).sortWithinPartitions("line_no").select("term").write.text(os.path.join(folder, "terms"))
    return best


def _chi_square(all_worth: float, all_worthless: float) -> Column:
    """Pearson's statistic of the 2 x 2 table of class against presence; 0 when a margin is empty."""
    total = all_worth + all_worthless
    present = F.col("n_worth") + F.col("n_worthless")
    difference = F.col("n_worth") * F.lit(all_worthless) - F.col("n_worthless") * F.lit(all_worth)
    margins = F.lit(all_worth * all_worthless) * present * (F.lit(total) - present)
    return F.when(margins > 0, F.lit(total) * difference * difference / margins).otherwise(0.0)


def weekly_retraining_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and misses per week of a naive Bayes model retrained each Monday on all earlier ratings.

    Naive Bayes needs only counts, so no model is fitted week by week: the
    weekly counts per class and slot are summed up over the weeks before, which
    gives every week's parameters at once, and each comment is scored with
    those of its own week.
    """
    terms = parse_dictionary(read_table(spark, tables_dir, "dictionary_lines"))
    width = terms.count() + 1
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(MICROS_PER_DAY)).cast("int"))
    rated = current_versions(read_table(spark, tables_dir, "comments")).where(F.col("score").isNotNull())
    feats = comment_features(rated.withColumn("week_start", F.trunc(day, "week")), terms, carry=["week_start"])
    rows = materialize(feats.select("week_start", "label", shift("term_ids", 1).alias("slots")), "weekly_backtest")

    models = _weekly_parameters(rows, width)
    score = {c: F.col(f"prior{c}") + sparse_dot("slots", F.col(f"theta{c}")) for c in (0, 1)}
    # A class without training comments is never predicted; ties go to class 0.
    predicted = F.when(F.col("n1") == 0, 0).when(F.col("n0") == 0, 1).when(score[1] > score[0], 1).otherwise(0)
    scored = rows.join(models, "week_start").select(
        "week_start", (F.col("n0") + F.col("n1")).alias("n_train"), "label", predicted.alias("predicted")
    )

    def cell(label: int, prediction: int, name: str) -> Column:
        return F.count(F.when((F.col("label") == label) & (F.col("predicted") == prediction), 1)).alias(name)

    return scored.groupBy("week_start", "n_train").agg(
        cell(1, 1, "worth_as_worth"),
        cell(1, 0, "worth_as_worthless"),
        cell(0, 1, "worthless_as_worth"),
        cell(0, 0, "worthless_as_worthless"),
    )


def _weekly_parameters(rows: DataFrame, width: int) -> DataFrame:
    """Per week but the first: class counts ``n0, n1``, log priors and log thetas learnt from earlier weeks.

    Smoothing is 1. One row per week, each with two arrays of ``width`` numbers.
    """
    per_class = [F.count(F.when(F.col("label") == c, 1)).alias(f"n{c}") for c in (0, 1)]
    weeks = rows.groupBy("week_start").agg(*per_class)
    set_slots = rows.select("week_start", "label", F.explode("slots").alias("slot")).groupBy("week_start", "slot")
    grid = weeks.select("week_start", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("slot"))
    counts = grid.join(set_slots.agg(*per_class), ["week_start", "slot"], "left").fillna(0)

    def earlier(window) -> list[Column]:
        before = window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(f"n{c}").over(before), F.lit(0)).alias(f"n{c}") for c in (0, 1)]

    slots = counts.select("week_start", "slot", *earlier(Window.partitionBy("slot")))
    thetas = slots.groupBy("week_start").agg(
        F.array_sort(F.collect_list(F.struct("slot", "n0", "n1"))).alias("slots"),
        F.sum("n0").alias("all0"),
        F.sum("n1").alias("all1"),
    )

    def theta(c: int) -> Column:
        return F.transform("slots", lambda s: F.log(s[f"n{c}"] + 1.0) - F.log(F.col(f"all{c}") + F.lit(float(width))))

    # One row per week, so a window over all of them stays small.
    classes = weeks.select("week_start", *earlier(Window.partitionBy())).where("n0 + n1 > 0")
    n_classes = F.when((F.col("n0") > 0) & (F.col("n1") > 0), 2.0).otherwise(1.0)
    priors = [
        (F.log(F.col(f"n{c}") + 1.0) - F.log(F.col("n0") + F.col("n1") + n_classes)).alias(f"prior{c}") for c in (0, 1)
    ]
    return classes.select("week_start", "n0", "n1", *priors).join(
        thetas.select("week_start", theta(0).alias("theta0"), theta(1).alias("theta1")), "week_start"
    )


def publish_reading_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every known article, its comments worth reading.

    The latest rating decides; comments that readers have not rated are judged
    by naive Bayes trained on all rated ones. Comments without a word or
    without a known article are not listed, but their ratings train the model.
    """
    terms = parse_dictionary(read_table(spark, tables_dir, "dictionary_lines"))
    width = terms.count() + 1
    current = current_versions(read_table(spark, tables_dir, "comments"))
    comments = materialize(with_latest_scores(current, read_table(spark, tables_dir, "score_updates")), "scored_comments")
    feats = comment_features(comments, terms).select("comment_id", "label", shift("term_ids", 1).alias("slots"))
    feats = materialize(feats, "scored_features")
    rated = feats.where(F.col("label").isNotNull())
    model = fit_naive_bayes(rated.select(F.col("label").cast("double").alias("label"), "slots"), width)
    unrated = model.with_prediction(feats.where(F.col("label").isNull()), ["comment_id"])
    chosen = rated.where("label = 1").select("comment_id", F.lit(False).alias("is_predicted")).unionByName(
        unrated.where("prediction = 1").select("comment_id", F.lit(True).alias("is_predicted"))
    )
    worded = comments.where(F.exists(tokenize("text"), lambda t: t != ""))
    articles = read_table(spark, tables_dir, "articles").select("article_id", "url")
    return worded.join(chosen, "comment_id").join(articles, "article_id").select(
        "article_id", "url", "comment_id", "text", "score", "is_predicted"
    )
