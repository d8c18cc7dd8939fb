"""Jobs that learn from the rated feed, on a few made-up comments and against plain Python."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest

from remarksift.plans import comment_feed, feed_models
from remarksift.sources.dictionary import read_dictionary_file
from remarksift.streaming import feed as streams

COMMENTS = "comment_id long, article_id long, author string, posted_at timestamp, version int, score int, text string, ingested_at timestamp"


def day(n):
    return dt.datetime(2026, 3, 2, 12) + dt.timedelta(days=n)  # day 0 is a Monday


@pytest.fixture(scope="module")
def made_up_tables(spark, tmp_path_factory):
    """Made-up comments: an edit, a re-delivery, null and empty texts, an unknown article, unrated comments."""
    root = str(tmp_path_factory.mktemp("feed"))
    rows = [
        (1, 10, "ann", 1, 5, "kettle kettle works"),
        (1, 10, "ann", 2, 5, "kettle works"),
        (1, 10, "ann", 2, 5, "kettle works"),
        (2, 10, "ann", 1, -3, "rubbish kettle"),
        (3, 10, "Ann", 1, None, "kettle works"),
        (4, 11, None, 1, -1, "rubbish"),
        (5, 99, "bob", 1, 2, "works"),
        (6, 11, "bob", 1, 7, None),
        (7, 11, "bob", 1, None, "rubbish rubbish"),
        (8, None, "bob", 1, 4, ""),
        (9, 10, "bob", 1, -2, "works"),
    ]
    feed = [(i, a, who, day(i), v, s, text, day(i)) for i, a, who, v, s, text in rows]
    spark.createDataFrame(feed, COMMENTS).write.parquet(f"{root}/comments.parquet")
    spark.createDataFrame([(1, "kettle"), (2, "rubbish"), (3, "works"), (4, "KETTLE")], "line_no int, value string").write.parquet(
        f"{root}/dictionary_lines.parquet"
    )
    spark.createDataFrame([(10, "u10"), (11, "u11")], "article_id long, url string").write.parquet(f"{root}/articles.parquet")
    # The latest snapshot turns comment 9 into one worth reading; a null rating changes nothing.
    updates = [(9, day(20), 1), (9, day(19), -9), (2, day(20), None)]
    spark.createDataFrame(updates, "comment_id long, observed_at timestamp, score int").write.parquet(
        f"{root}/score_updates.parquet"
    )
    return root


def naive_bayes(train, width):
    """A predictor of 0 or 1 from ``(label, slots)`` rows; smoothing 1, ties to 0."""
    n = Counter(label for label, _ in train)
    k = defaultdict(Counter)
    for label, slots in train:
        k[label].update(slots)

    def score(label, slots):
        total = sum(k[label].values())
        prior = math.log(n[label] + 1) - math.log(len(train) + len(n))
        return prior + sum(math.log(k[label][j] + 1) - math.log(total + width) for j in slots)

    return lambda slots: max(sorted(n), key=lambda label: score(label, slots))


def test_reading_list_takes_latest_ratings_then_the_model(spark, made_up_tables):
    rows = {r.comment_id: r for r in feed_models.publish_reading_list(spark, made_up_tables).collect()}
    # 5 has no known article, 6 and 8 have no words, 2 and 4 are worthless, 7 is predicted worthless.
    assert set(rows) == {1, 3, 9}
    assert (rows[3].is_predicted, rows[3].score) == (True, None)
    assert (rows[9].is_predicted, rows[9].score, rows[9].url) == (False, 1, "u10")
    assert rows[1].text == "kettle works"


def test_author_terms_count_each_comment_once_and_keep_case_of_nicknames(spark, made_up_tables):
    got = {(r.author, r["rank"], r.term, r.n_comments, r.worthless_share) for r in comment_feed.author_term_profile(spark, made_up_tables).collect()}
    assert got == {
        ("ann", 1, "KETTLE", 2, 0.5),
        ("ann", 2, "RUBBISH", 1, 0.5),
        ("ann", 3, "WORKS", 1, 0.5),
        ("Ann", 1, "KETTLE", 1, None),
        ("Ann", 2, "WORKS", 1, None),
        ("bob", 1, "WORKS", 2, 0.25),
        ("bob", 2, "RUBBISH", 1, 0.25),
    }


def test_learned_terms_are_a_term_file(spark, made_up_tables, scratch):
    rows = sorted(feed_models.learn_term_file(spark, made_up_tables, size=2, output_dir=scratch).collect())
    # Rated: 1, 5, 6, 8 worth reading; 2, 4, 9 worthless. RUBBISH stands in two of three worthless ones.
    assert [(r.line_no, r.term, r.n_worth, r.n_worthless) for r in rows] == [(1, "RUBBISH", 0, 2), (2, "WORKS", 2, 1)]
    assert rows[0].chi_square == pytest.approx(7 * 8**2 / (4 * 3 * 2 * 5), abs=1e-6)
    terms = read_dictionary_file(spark, os.path.join(scratch, "terms")).orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in terms] == [(1, "RUBBISH"), (2, "WORKS")]


@pytest.mark.parametrize("source", ["made_up_tables", "small_tables"])
def test_weekly_models_know_only_earlier_weeks(spark, request, source):
    tables = request.getfixturevalue(source)
    width = spark.read.parquet(f"{tables}/dictionary_lines.parquet").count() + 1
    arrived = {r.comment_id: r.ingested_at.date() for r in comment_feed.current_comments(spark, tables).collect()}
    weeks = defaultdict(list)
    for r in streams.merge_comment_features(spark, tables).collect():
        if r.label is not None:
            date = arrived[r.comment_id]
            weeks[date - dt.timedelta(days=date.weekday())].append((r.label, [j + 1 for j in r.term_ids]))
    expected, train = set(), []
    for week in sorted(weeks):
        if train:
            predict = naive_bayes(train, width)
            hits = Counter((label, predict(slots)) for label, slots in weeks[week])
            expected.add((week, len(train), hits[1, 1], hits[1, 0], hits[0, 1], hits[0, 0]))
        train += weeks[week]
    assert {tuple(r) for r in feed_models.weekly_retraining_backtest(spark, tables).collect()} == expected
    assert expected


def test_language_mix_needs_more_than_half_of_the_words(spark, scratch):
    """Made-up comments: one word of two known is not enough, a word one typo away is known."""
    texts = ["kettle blorgh", "ketle works blorgh", "xxxxxx", "", None, "works"]
    rows = [(i, 7 if i < 5 else None, "a", day(0), 1, 0, t, day(0)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COMMENTS).write.parquet(f"{scratch}/comments.parquet")
    spark.createDataFrame([(1, "kettle"), (2, "works")], "line_no int, value string").write.parquet(f"{scratch}/dictionary_lines.parquet")
    assert [tuple(r) for r in comment_feed.comment_language_mix(spark, scratch).collect()] == [(7, 3, 1, pytest.approx(1 / 3))]
