"""Jobs over exported comment lines and the term file.

Inputs: ``comment_lines`` (export_file, line_no, value) and ``dictionary_lines``
(line_no, value) in a folder of Parquet tables. The core job,
``extract_features``, labels and tokenizes every line, matches the distinct
tokens to the dictionary within two edits, and sets one bit per matched term.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarksift.functions.text import explode_tokens
from remarksift.functions.vectors import bits_string, shift
from remarksift.operators.features import comment_hits, presence_features
from remarksift.operators.linear import HINGE, SQUARED, fit_gradient_descent
from remarksift.operators.matching import match_fuzzy, matched_pairs
from remarksift.operators.naive_bayes import fit_naive_bayes
from remarksift.operators.split import train_flag
from remarksift.session import materialize, read_table, scratch_path, spread_narrow_scan
from remarksift.sources.comment_lines import (
    LINE_KEY,
    parse_comment_lines,
    quarantined_comment_lines,
    read_comment_files,
)
from remarksift.sources.dictionary import parse_dictionary, read_dictionary_file
from remarksift.sources.sinks import write_features, write_predictions

MATCH_LIMIT = 2
# Lines whose terms one task tells apart when it counts them for several limits.
LINES_PER_SHARE = 10_000


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_comment_lines(spread_narrow_scan(read_table(spark, tables_dir, "comment_lines")))


def _terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_dictionary(read_table(spark, tables_dir, "dictionary_lines"))


def _token_rows(lines: DataFrame) -> DataFrame:
    return lines.select(explode_tokens("tokens").alias("token")).where(F.col("token").isNotNull())


def read_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored, labelled, tokenized comment lines; bad-score lines are left out."""
    return _lines(spark, tables_dir)


def quarantine_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-field lines whose score is not an integer, with the score field as written."""
    return quarantined_comment_lines(read_table(spark, tables_dir, "comment_lines"))


def read_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered feature dictionary: ``term_idx, term``."""
    return _terms(spark, tables_dir)


def fuzzy_term_matches(spark: SparkSession, tables_dir: str, limit: int = MATCH_LIMIT) -> DataFrame:
    """Every distinct corpus token paired with each term within ``limit`` edits."""
    lines = _lines(spark, tables_dir)
    return match_fuzzy(_token_rows(lines), _terms(spark, tables_dir), limit)


def approx_fuzzy_term_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-term pairs for callers that could do without a few of them.

    The exact matcher scales to large dictionaries by itself, so all pairs are found.
    """
    return fuzzy_term_matches(spark, tables_dir)


def comment_term_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per comment line, each distinct token that matches a term, with the distance."""
    lines = _lines(spark, tables_dir).where(~F.col("malformed"))
    rows = materialize(lines.select(*LINE_KEY, F.array_distinct("tokens").alias("tokens")), "line_tokens")
    pairs = matched_pairs(_token_rows(rows), _terms(spark, tables_dir), MATCH_LIMIT)
    return comment_hits(rows, pairs, LINE_KEY)


def line_features(lines: DataFrame, terms: DataFrame, limit: int = MATCH_LIMIT) -> DataFrame:
    """``export_file, line_no, label, term_ids`` for parsed comment lines.

    Each line's distinct tokens are written once to the shared folder, so the
    matcher's vocabulary and the feature pass read them instead of parsing and
    tokenizing the raw lines twice.
    """
    rows = materialize(lines.select(*LINE_KEY, "label", F.array_distinct("tokens").alias("tokens")), "line_tokens")
    pairs = matched_pairs(_token_rows(rows), terms, limit)
    return presence_features(rows, pairs, LINE_KEY, ["label"])


def extract_features_from(raw_lines: DataFrame, dictionary_lines: DataFrame, output_dir: str) -> DataFrame:
    """Features of raw ``export_file, line_no, value`` lines against ``line_no, value`` terms.

    The features are computed once into a table; the file ``<output_dir>/features``
    holds one ``label TAB bits`` line per row, ordered by file and line.
    Quarantined lines are written to ``<output_dir>/quarantine``.
    """
    terms = parse_dictionary(dictionary_lines)
    width = terms.count()
    lines = parse_comment_lines(spread_narrow_scan(raw_lines))
    feats = line_features(lines, terms).select(
        *LINE_KEY, "label", "term_ids", bits_string("term_ids", width).alias("features")
    )
    table = materialize(feats, "extract_features")
    write_features(table, os.path.join(output_dir, "features"), order_by=LINE_KEY)
    quarantined_comment_lines(raw_lines).write.parquet(os.path.join(output_dir, "quarantine"))
    return table


def extract_features(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Labelled term-presence features for every non-quarantined line, and the features file."""
    return extract_features_from(
        read_table(spark, tables_dir, "comment_lines"),
        read_table(spark, tables_dir, "dictionary_lines"),
        output_dir or scratch_path(spark, "extract_features"),
    )


def extract_features_files(spark: SparkSession, dictionary_path: str, comments_path: str, output_dir: str) -> DataFrame:
    """The feature extractor on plain files: a term file and a file or folder of comment exports."""
    return extract_features_from(
        read_comment_files(spark, comments_path), read_dictionary_file(spark, dictionary_path), output_dir
    )


def match_distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many token-term pairs and line hits lie at distance 0, 1 and 2."""
    lines = _lines(spark, tables_dir).where(~F.col("malformed"))
    pairs = matched_pairs(_token_rows(lines), _terms(spark, tables_dir), MATCH_LIMIT)
    by_pairs = pairs.pairs.groupBy("distance").agg(F.count("*").alias("n_pairs"))
    by_hits = comment_hits(lines, pairs, LINE_KEY).groupBy("distance").agg(F.count("*").alias("n_hits"))
    distances = spark.range(MATCH_LIMIT + 1).select(F.col("id").cast("int").alias("distance"))
    return (
        distances.join(by_pairs, "distance", "left")
        .join(by_hits, "distance", "left")
        .fillna(0, subset=["n_pairs", "n_hits"])
        .select("distance", F.col("n_pairs").cast("long"), F.col("n_hits").cast("long"))
    )


def match_limit_sweep(spark: SparkSession, tables_dir: str, max_limit: int = 3) -> DataFrame:
    """Token-term pairs and line-term hits for every limit from 0 to ``max_limit``.

    One match at the largest limit serves all smaller ones: a pair within
    limit k is a pair of the largest limit with distance <= k. A wide limit gives
    a line hundreds of terms, so lines are dealt out in shares of bounded size.
    """
    lines = materialize(_lines(spark, tables_dir).select(*LINE_KEY, F.array_distinct("tokens").alias("tokens")), "line_tokens")
    pairs = matched_pairs(_token_rows(lines), _terms(spark, tables_dir), max_limit)
    shares = max(spark.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_SHARE))
    limits = F.sequence(F.col("distance"), F.lit(max_limit))
    n_pairs = pairs.pairs.select(F.explode(limits).alias("limit")).groupBy("limit").agg(F.count("*").alias("n_pairs"))
    # Per line and term, the smallest distance of any of its tokens decides the limits it counts for.
    best = (
        comment_hits(lines.repartition(shares, *LINE_KEY), pairs, LINE_KEY)
        .groupBy(*LINE_KEY, "term_idx")
        .agg(F.min("distance").alias("distance"))
    )
    n_terms = best.select(F.explode(limits).alias("limit")).groupBy("limit").agg(F.count("*").alias("n_line_terms"))
    all_limits = spark.range(max_limit + 1).select(F.col("id").cast("int").alias("limit"))
    return (
        all_limits.join(n_pairs, "limit", "left")
        .join(n_terms, "limit", "left")
        .fillna(0, subset=["n_pairs", "n_line_terms"])
        .select("limit", F.col("n_pairs").cast("long"), F.col("n_line_terms").cast("long"))
    )


def term_typo_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each term, the misspelt tokens within 1-2 edits and how many lines use them."""
    rows = materialize(
        _lines(spark, tables_dir).select(*LINE_KEY, F.array_distinct("tokens").alias("tokens")), "line_tokens"
    )
    pairs = matched_pairs(_token_rows(rows), _terms(spark, tables_dir), MATCH_LIMIT).pairs
    usage = _token_rows(rows).groupBy("token").agg(F.count("*").alias("n_lines"))
    return pairs.where(F.col("distance") > 0).join(usage, "token").select(
        "term_idx", "term", "token", "distance", "n_lines"
    )


def unmatched_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary terms no corpus token matches: features that stay zero everywhere."""
    terms = _terms(spark, tables_dir)
    pairs = fuzzy_term_matches(spark, tables_dir)
    return terms.join(pairs.select("term_idx"), "term_idx", "left_anti").select("term_idx", "term")


def lowercase_fuzzy_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased tokens against lower-cased terms, where i/j and u/w swap for free."""
    lines = _lines(spark, tables_dir)
    tokens = _token_rows(lines).select(F.lower("token").alias("token"))
    terms = read_table(spark, tables_dir, "dictionary_lines").select(
        (F.col("line_no") - 1).cast("int").alias("term_idx"), F.lower("value").alias("term")
    )
    return match_fuzzy(tokens, terms, MATCH_LIMIT, fold_free_pairs=True)


def comments_without_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines with at least one word but no dictionary match."""
    lines = _lines(spark, tables_dir).where(~F.col("malformed"))
    worded = lines.where(F.exists("tokens", lambda t: t != ""))
    feats = line_features(worded, _terms(spark, tables_dir))
    empty = feats.where(F.size("term_ids") == 0).select(*LINE_KEY)
    # Counted before the join, so that the tokens themselves are neither shuffled nor sorted for it.
    counted = worded.select(*LINE_KEY, "label", F.size("tokens").cast("int").alias("n_tokens"))
    return counted.join(empty, LINE_KEY, "left_semi")


def term_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term, the comment lines of each label in which it is present."""
    terms = _terms(spark, tables_dir)
    feats = line_features(_lines(spark, tables_dir), terms)
    counts = (
        feats.select("label", F.explode("term_ids").alias("term_idx"))
        .groupBy("term_idx")
        .agg(
            F.count(F.when(F.col("label") == 0, 1)).alias("n_label0"),
            F.count(F.when(F.col("label") == 1, 1)).alias("n_label1"),
        )
    )
    return terms.join(counts, "term_idx", "left").fillna(0, subset=["n_label0", "n_label1"]).select(
        "term_idx", "term", F.col("n_label0").cast("long"), F.col("n_label1").cast("long")
    )


def dictionary_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms that occupy more than one feature index after upper-casing."""
    return (
        _terms(spark, tables_dir)
        .groupBy("term")
        .agg(F.count("*").cast("int").alias("n"), F.array_sort(F.collect_list("term_idx")).alias("term_idxs"))
        .where(F.col("n") > 1)
    )


def classify_comment_lines(
    spark: SparkSession, tables_dir: str, model: str = "least_squares", output_dir: str | None = None
) -> DataFrame:
    """Both programs end to end: features, 60/40 split, train ``model``, score held-out lines.

    Vectors have D + 1 slots (slot 0 is the pad after the label, term j is slot
    j + 1), exactly as after writing and re-reading the features file. The
    features file and the prediction folder are written under ``output_dir``.
    """
    out = output_dir or scratch_path(spark, "classify_comment_lines")
    feats = extract_features(spark, tables_dir, out)
    width = read_table(spark, tables_dir, "dictionary_lines").count() + 1
    rows = feats.select(*LINE_KEY, F.col("label").cast("double").alias("label"), shift("term_ids", 1).alias("slots"))
    flagged = rows.withColumn("is_train", train_flag(LINE_KEY))
    train = flagged.where("is_train")
    test = flagged.where(~F.col("is_train"))
    fitted = fit_line_model(train, width, model)
    scored = fitted.with_prediction(test, LINE_KEY).select(*LINE_KEY, "prediction", "label")
    scored = materialize(scored, "classify_comment_lines")
    write_predictions(scored, out, model)
    return scored


def fit_line_model(train: DataFrame, width: int, model: str):
    """Fit one of the three models on ``label, slots`` rows."""
    if model == "naive_bayes":
        return fit_naive_bayes(train, width)
    if model == "linear_svm":
        return fit_gradient_descent(train, width, HINGE)
    if model == "least_squares":
        return fit_gradient_descent(train, width, SQUARED)
    raise ValueError(f"unknown model: {model}")
