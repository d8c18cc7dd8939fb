"""Jobs over the live comment feed: ``comments``, ``articles`` and ``score_updates``.

A comment is worth reading when its score is zero or more, worthless when it
is negative and unrated when it has no score. Most jobs start from the current
comments: one row per comment_id, its highest version.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remarksift.functions.text import clean_tokens, empty_string_array, explode_tokens, label_from_score, tokenize
from remarksift.functions.vectors import shift
from remarksift.operators.features import presence_features
from remarksift.operators.feed import COMMENT_COLUMNS, apply_snapshots, current_versions, latest_ratings, merge_comments, merge_snapshots
from remarksift.operators.matching import match_exact, matched_pairs
from remarksift.operators.naive_bayes import fit_naive_bayes
from remarksift.operators.split import train_flag
from remarksift.session import materialize, read_table, scratch_path
from remarksift.sources.dictionary import parse_dictionary
from remarksift.sources.merged_table import MergedTable
from remarksift.sources.sinks import write_predictions

VERSION_KEY = ["comment_id", "version"]
MATCH_LIMIT = 2
COMMENTS_TABLE = (
    "comment_id long, article_id long, author string, posted_at timestamp, version int, score int, text string, ingested_at timestamp, "
    "scored_at timestamp, latest_score int"
)
# Accuracy of the quantile sketch: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
# A distinct-count sketch has 2^14 registers: a standard error of about 0.8 %.
SKETCH_BITS = 14


def _comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comments")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_versions(_comments(spark, tables_dir))


def _terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_dictionary(read_table(spark, tables_dir, "dictionary_lines"))


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (comment_id, version); re-deliveries are identical copies."""
    return _comments(spark, tables_dir).dropDuplicates(VERSION_KEY)


def _worth_counts() -> list:
    score = F.col("score")
    return [
        F.count(F.when(score >= 0, 1)).alias("n_worth"),
        F.count(F.when(score < 0, 1)).alias("n_worthless"),
        F.count(F.when(score.isNull(), 1)).alias("n_unrated"),
    ]


def comment_features(
    comments: DataFrame, terms: DataFrame, limit: int = MATCH_LIMIT, carry: list[str] | None = None
) -> DataFrame:
    """``comment_id, version, label, term_ids`` (plus ``carry`` columns) for feed rows.

    label is null for an unrated comment; null or empty text gives ``[]``.
    The tokenized rows are written once to the shared folder, so the matcher's
    vocabulary and the feature assembly read them instead of re-running the
    plan that produced ``comments`` (for current comments, a shuffle of all
    the text) and the tokenizer.
    """
    carry = carry or []
    rows = comments.select(
        *VERSION_KEY,
        *carry,
        label_from_score("score").alias("label"),
        F.array_distinct(F.coalesce(tokenize("text"), empty_string_array())).alias("tokens"),
    )
    # Only which tokens occur matters for presence, so each comment keeps its distinct tokens.
    rows = materialize(rows, "comment_tokens")
    tokens = rows.select(explode_tokens("tokens").alias("token")).where(F.col("token").isNotNull())
    pairs = matched_pairs(tokens, terms, limit)
    return presence_features(rows, pairs, VERSION_KEY, ["label", *carry])


# ---------------------------------------------------------------- merging the feed


def comments_table(spark: SparkSession, table_dir: str) -> MergedTable:
    """The stored table of current comments with their latest ratings, one row per comment_id."""
    return MergedTable(spark, table_dir, COMMENTS_TABLE)


def current_comments(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """One current row per comment: its highest version, all columns unchanged.

    The feed is merged into the table stored in ``table_dir``, a fresh one by
    default. Merging the same rows again, or in other batches, gives the same table.
    """
    table = comments_table(spark, table_dir or scratch_path(spark, "current_comments"))
    table.merge(lambda stored: merge_comments(stored, _comments(spark, tables_dir)))
    return table.read().select(*COMMENT_COLUMNS)


def upsert_comment_scores(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Each current comment with its latest known score, when that was read, and its label.

    Comments and rating snapshots are merged into the same stored table as in
    :func:`current_comments`.
    """
    table = comments_table(spark, table_dir or scratch_path(spark, "upsert_comment_scores"))
    updates = read_table(spark, tables_dir, "score_updates")
    table.merge(lambda stored: merge_snapshots(merge_comments(stored, _comments(spark, tables_dir)), updates))
    return latest_ratings(table.read())


def late_comment_rows(spark: SparkSession, tables_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Original comment rows that reached the feed more than ``lateness_seconds`` after posting."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("posted_at")
    late = _comments(spark, tables_dir).where((F.col("version") == 1) & (delay_us > F.lit(lateness_seconds * 1_000_000)))
    return late.dropDuplicates(["comment_id"]).select(
        "comment_id",
        "article_id",
        "posted_at",
        "ingested_at",
        F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


def label_flips_from_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current comments whose label changes once their latest rating snapshot is applied."""
    merged = apply_snapshots(_current(spark, tables_dir), read_table(spark, tables_dir, "score_updates"))
    flips = merged.where(
        F.col("old_score").isNotNull()
        & F.col("scored_at").isNotNull()
        & (label_from_score("old_score") != F.col("label"))
    )
    return flips.select("comment_id", "old_score", F.col("score").alias("new_score"), F.col("label").alias("new_label"))


def unmatched_score_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating snapshots whose comment has not reached the feed yet.

    Both sides collapse their copies (map-side) before the anti-join, so a
    comment delivered or rated many times is one row on each side.
    """
    updates = read_table(spark, tables_dir, "score_updates").dropDuplicates(["comment_id", "observed_at"])
    known = _comments(spark, tables_dir).select("comment_id").distinct()
    return updates.join(known, "comment_id", "left_anti").select("comment_id", "observed_at", "score")


def comment_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per comment: number of rated snapshots, first and last score, lowest and highest."""
    rated = read_table(spark, tables_dir, "score_updates").where(F.col("score").isNotNull())
    return rated.groupBy("comment_id").agg(
        F.count_distinct("observed_at").alias("n_snapshots"),
        F.min(F.struct("observed_at", "score"))["score"].alias("first_score"),
        F.max(F.struct("observed_at", "score"))["score"].alias("last_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


# ---------------------------------------------------------------- counts over current comments


def article_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article: current comments worth reading, worthless and unrated."""
    counts = (
        _current(spark, tables_dir)
        .where(F.col("article_id").isNotNull())
        .groupBy("article_id")
        .agg(F.count("*").alias("n_comments"), *_worth_counts())
    )
    articles = read_table(spark, tables_dir, "articles").select("article_id", "section", "title")
    return counts.join(articles, "article_id", "left").select(
        "article_id", "section", "title", "n_comments", "n_worth", "n_worthless", "n_unrated"
    )


def author_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nickname (compared exactly): current comments, rated ones, worthless ones and their share."""
    counts = (
        _current(spark, tables_dir)
        .where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.count("*").alias("n_comments"),
            F.count("score").alias("n_rated"),
            F.count(F.when(F.col("score") < 0, 1)).alias("n_worthless"),
        )
    )
    share = F.when(F.col("n_rated") > 0, F.col("n_worthless") / F.col("n_rated"))
    return counts.select("author", "n_comments", "n_rated", "n_worthless", share.cast("double").alias("worthless_share"))


def orphan_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current comments that refer to an article missing from the articles table."""
    articles = read_table(spark, tables_dir, "articles").select("article_id")
    return (
        _current(spark, tables_dir)
        .where(F.col("article_id").isNotNull())
        .join(articles, "article_id", "left_anti")
        .select("comment_id", "article_id")
    )


def daily_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current comments per UTC posting day, split into worth reading, worthless and unrated."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("posted_at") / F.lit(86_400_000_000)).cast("int"))
    return (
        _current(spark, tables_dir)
        .groupBy(day.alias("day"))
        .agg(F.count("*").alias("n_comments"), *_worth_counts())
    )


def comment_length_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of rated current comments by label: how many, mean and longest."""
    rated = _current(spark, tables_dir).where(F.col("score").isNotNull())
    n_tokens = F.coalesce(F.size(tokenize("text")), F.lit(0))
    n_tokens = F.when(F.col("text").isNull(), F.lit(0)).otherwise(n_tokens)
    return (
        rated.select(label_from_score("score").alias("label"), n_tokens.alias("n_tokens"))
        .groupBy("label")
        .agg(
            F.count("*").alias("n"),
            F.avg("n_tokens").alias("mean_tokens"),
            F.max("n_tokens").cast("int").alias("max_tokens"),
        )
    )


# ---------------------------------------------------------------- tokens


def tokenize_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upper-case word tokens of every distinct comment version."""
    return _versions(spark, tables_dir).select(*VERSION_KEY, tokenize("text").alias("tokens"))


def clean_comment_text(spark: SparkSession, tables_dir: str, min_length: int = 3) -> DataFrame:
    """Each comment version as its tokens of at least ``min_length`` characters joined by spaces."""
    t = tokenize_comments(spark, tables_dir)
    kept = F.filter("tokens", lambda x: F.length(x) >= min_length)
    return t.select(
        *VERSION_KEY,
        clean_tokens("tokens", min_length).alias("cleaned"),
        F.size(kept).cast("int").alias("n_kept"),
    ).withColumn("n_kept", F.when(F.col("cleaned").isNull(), None).otherwise(F.col("n_kept")))


def token_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct token of current comments: comments using it and total occurrences.

    Each comment's tokens are sorted, so that the first of equal ones stands for the
    comment. One aggregate by token then counts both, and a task holds its
    vocabulary, not the words of all its comments.
    """
    tokens = _current(spark, tables_dir).select(F.sort_array(tokenize("text")).alias("tokens"))
    marked = F.transform("tokens", lambda token, at: F.struct(token.alias("token"), (at == F.lit(0)) | (F.get("tokens", at - 1) != token)))
    uses = tokens.select(explode_tokens(marked).alias("use")).where(F.col("use").isNotNull()).select("use.*").toDF("token", "is_first")
    return uses.groupBy("token").agg(F.count_if("is_first").alias("n_comments"), F.count("*").alias("n_occurrences"))


def approx_top_tokens(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` most frequent tokens of current comments with their counts.

    One pass: occurrences are combined map-side before the shuffle by token,
    and the top rows are taken per partition before the final merge, so no task
    sees more than its share of the vocabulary. The counts it returns are exact.
    """
    counts = (
        _current(spark, tables_dir)
        .select(explode_tokens(tokenize("text")).alias("token"))
        .where(F.col("token").isNotNull())
        .groupBy("token")
        .agg(F.count("*").alias("n_estimate"))
    )
    best = counts.orderBy(F.desc("n_estimate"), "token").limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(F.desc("n_estimate"), "token")).cast("int").alias("rank"),
        "token",
        "n_estimate",
    )


def _distinct_estimate(values: str) -> Column:
    """About how many distinct non-null values a group has: a HyperLogLog sketch with a standard error below 1 %.

    Sketches are filled where the rows are and merged afterwards, so only one of at
    most 16 kB for each group and task is shuffled, however many values there are.
    Small groups are counted practically exactly.
    """
    # Sketches pass over empty strings, which count here, so every value gets a first character.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), values), F.lit(SKETCH_BITS)))


def approx_distinct_tokens_per_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article: current comments and about how many distinct tokens they use."""
    current = _current(spark, tables_dir).where(F.col("article_id").isNotNull())
    # A comment without tokens keeps one row, whose position is null.
    tokens = current.select("article_id", F.posexplode_outer(tokenize("text")).alias("place", "token"))
    comments = F.count_if(F.coalesce("place", F.lit(0)) == 0)
    return tokens.groupBy("article_id").agg(comments.alias("n_comments"), _distinct_estimate("token").alias("n_distinct_tokens"))


def approx_distinct_authors_per_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article: current comments and about how many distinct nicknames (compared exactly) wrote them."""
    current = _current(spark, tables_dir).where(F.col("article_id").isNotNull())
    return current.groupBy("article_id").agg(F.count("*").alias("n_comments"), _distinct_estimate("author").alias("n_authors"))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article: median and 90th percentile of rated current comment scores, from a sketch."""
    rated = _current(spark, tables_dir).where(F.col("article_id").isNotNull() & F.col("score").isNotNull())
    q = rated.groupBy("article_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("score", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select("article_id", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


# ---------------------------------------------------------------- dictionary terms in the feed


def exact_term_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment versions whose tokens equal a dictionary term exactly."""
    versions = _versions(spark, tables_dir).select(*VERSION_KEY, tokenize("text").alias("tokens"))
    return match_exact(versions.where(F.col("tokens").isNotNull()), _terms(spark, tables_dir), VERSION_KEY)


def _current_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comment_features(_current(spark, tables_dir), _terms(spark, tables_dir))


def dictionary_coverage_by_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portal section: share of current comments with at least one dictionary term."""
    feats = comment_features(_current(spark, tables_dir), _terms(spark, tables_dir), carry=["article_id"])
    articles = read_table(spark, tables_dir, "articles").where(F.col("section").isNotNull()).select("article_id", "section")
    placed = feats.join(articles, "article_id")
    counts = placed.groupBy("section").agg(
        F.count("*").alias("n_comments"), F.count(F.when(F.size("term_ids") > 0, 1)).alias("n_matched")
    )
    return counts.withColumn("coverage", F.col("n_matched") / F.col("n_comments"))


def article_top_terms(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """Per article, the ``top`` dictionary terms present in the most of its current comments."""
    current = _current(spark, tables_dir).where(F.col("article_id").isNotNull())
    terms = _terms(spark, tables_dir)
    feats = comment_features(current, terms, carry=["article_id"])
    counts = (
        feats.select("article_id", F.explode("term_ids").alias("term_idx"))
        .groupBy("article_id", "term_idx")
        .agg(F.count("*").alias("n_comments"))
    )
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("article_id").orderBy(F.desc("n_comments"), "term_idx"))
    ).where(F.col("rank") <= top)
    return ranked.join(terms, "term_idx").select("article_id", F.col("rank").cast("int"), "term_idx", "term", "n_comments")


def comment_language_mix(spark: SparkSession, tables_dir: str, limit: int = 1) -> DataFrame:
    """Per article, the share of comments most of whose words match the dictionary.

    A low share flags a thread written in another language. Words are the
    non-empty tokens, repeats counted; one matches when some term lies within
    ``limit`` edits. A comment counts as matching when more than half of its
    words do, and comments without words are left out.
    """
    rows = _current(spark, tables_dir).where(F.col("article_id").isNotNull())
    rows = materialize(rows.select("comment_id", "article_id", tokenize("text").alias("tokens")), "comment_tokens")
    words = rows.select("comment_id", "article_id", explode_tokens("tokens").alias("token")).where(F.col("token") != "")
    pairs = matched_pairs(words.select("token"), _terms(spark, tables_dir), limit)
    known = pairs.pairs.select("token").distinct().withColumn("known", F.lit(1))
    comments = (
        words.join(known, "token", "left")
        .groupBy("comment_id", "article_id")
        .agg((2 * F.count("known") > F.count("*")).alias("matching"))
    )
    counts = comments.groupBy("article_id").agg(
        F.count("*").alias("n_comments"), F.count(F.when(F.col("matching"), 1)).alias("n_matching")
    )
    return counts.withColumn("matching_share", F.col("n_matching") / F.col("n_comments"))


def author_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``author, term, n_comments``: in how many current comments a nickname uses a dictionary term exactly."""
    current = _current(spark, tables_dir).where(F.col("author").isNotNull())
    terms = _terms(spark, tables_dir).groupBy("term").agg(F.min("term_idx").alias("term_idx"))
    tokens = current.select("comment_id", "author", tokenize("text").alias("tokens"))
    uses = match_exact(tokens, terms, ["comment_id", "author"])
    return uses.groupBy("author", F.col("token").alias("term")).agg(F.count("*").alias("n_comments"))


def author_term_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nickname, the dictionary terms it uses, ranked by the comments that use them.

    Only exact matches count, each once per comment. The author's share of
    worthless comments stands on every row, to compare the vocabulary of
    commenters whom readers rate down with that of the others.
    """
    counts = author_term_counts(spark, tables_dir)
    order = Window.partitionBy("author").orderBy(F.desc("n_comments"), "term")
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    shares = author_label_counts(spark, tables_dir).select("author", "worthless_share")
    return ranked.join(shares, "author").select("author", "rank", "term", "n_comments", "worthless_share")


def edit_feature_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For edited comments, the terms the edit added and removed.

    Few comments are ever edited, so the ones with both versions are found
    first, without their text, and only those are tokenized and matched.
    """
    versions = _versions(spark, tables_dir).where(F.col("version").isin(1, 2))
    edited = (
        _comments(spark, tables_dir)
        .where(F.col("version").isin(1, 2))
        .groupBy("comment_id")
        .agg(F.min("version").alias("first"), F.max("version").alias("last"))
        .where("first < last")
    )
    feats = comment_features(versions.join(edited, "comment_id", "left_semi"), _terms(spark, tables_dir))
    both = feats.groupBy("comment_id").agg(
        F.max(F.when(F.col("version") == 1, F.col("term_ids"))).alias("v1"),
        F.max(F.when(F.col("version") == 2, F.col("term_ids"))).alias("v2"),
    )
    return both.select(
        "comment_id",
        F.array_sort(F.array_except("v2", "v1")).alias("added"),
        F.array_sort(F.array_except("v1", "v2")).alias("removed"),
    )


# ---------------------------------------------------------------- classifying the feed


def _rated_vectors(feats: DataFrame) -> DataFrame:
    return feats.select(
        "comment_id", F.col("label").cast("double").alias("label"), shift("term_ids", 1).alias("slots")
    )


def classify_unscored_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes trained on rated current comments, applied to the unrated ones."""
    terms = _terms(spark, tables_dir)
    width = terms.count() + 1
    feats = materialize(comment_features(_current(spark, tables_dir), terms), "classify_unscored_comments")
    model = fit_naive_bayes(_rated_vectors(feats.where(F.col("label").isNotNull())), width)
    unrated = feats.where(F.col("label").isNull()).select("comment_id", shift("term_ids", 1).alias("slots"))
    return model.with_prediction(unrated, ["comment_id"]).select("comment_id", "prediction")


def train_score_comments(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train-and-score on rated current comments: 60/40 split, naive Bayes, held-out predictions."""
    terms = _terms(spark, tables_dir)
    width = terms.count() + 1
    feats = comment_features(_current(spark, tables_dir), terms).where(F.col("label").isNotNull())
    rows = materialize(_rated_vectors(feats).withColumn("is_train", train_flag(["comment_id"])), "train_score_comments")
    model = fit_naive_bayes(rows.where("is_train"), width)
    held_out = rows.where(~F.col("is_train"))
    scored = model.with_prediction(held_out, ["comment_id"]).select("comment_id", "prediction", "label")
    scored = materialize(scored, "train_score_comments")
    write_predictions(scored, output_dir or scratch_path(spark, "train_score_comments"), "naive_bayes")
    return scored


def author_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nicknames of current comments that differ only in case or surrounding spaces.

    One row per normalized nickname (trimmed, lower-cased) written in two or
    more ways: the variants as typed, ascending, and the comments under them.
    Exact per-nickname counts come first (map-side combined), so a nickname
    with millions of comments reaches the second step as one row.
    """
    per_author = (
        _current(spark, tables_dir)
        .where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(F.count("*").alias("n"))
    )
    grouped = per_author.groupBy(F.lower(F.trim("author")).alias("normalized")).agg(
        F.count("*").cast("int").alias("n_variants"),
        F.array_sort(F.collect_list("author")).alias("variants"),
        F.sum("n").cast("long").alias("n_comments"),
    )
    return grouped.where(F.col("n_variants") >= 2)
