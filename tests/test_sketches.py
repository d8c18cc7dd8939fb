"""Sketches stay within their error bounds for every article."""

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from remarksift.operators.feed import current_versions
from remarksift.plans import comment_feed, comment_feed_sql
from remarksift.session import read_table


def test_score_quantiles_within_one_percent_of_rank(spark, medium_tables):
    current = current_versions(read_table(spark, medium_tables, "comments"))
    rated = current.where(F.col("article_id").isNotNull() & F.col("score").isNotNull())
    scores = {r.article_id: sorted(r.s) for r in rated.groupBy("article_id").agg(F.collect_list("score").alias("s")).collect()}
    rows = comment_feed.approx_score_quantiles(spark, medium_tables).collect()
    assert {r.article_id for r in rows} == set(scores)
    for r in rows:
        s = scores[r.article_id]
        n = len(s)
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target, tolerance = math.ceil(q * n), max(1.0, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(s) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= tolerance


@pytest.mark.parametrize(
    "job, sql",
    [
        (comment_feed.approx_distinct_tokens_per_article, comment_feed_sql.APPROX_DISTINCT_TOKENS_PER_ARTICLE_SQL),
        (comment_feed.approx_distinct_authors_per_article, comment_feed_sql.APPROX_DISTINCT_AUTHORS_PER_ARTICLE_SQL),
    ],
)
def test_distinct_counts_within_five_percent(spark, medium_tables, job, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW comments AS SELECT * FROM read_parquet('{medium_tables}/comments.parquet')")
    exact = {article: (comments, distinct) for article, comments, distinct in con.sql(sql).fetchall()}
    found = {article: (comments, distinct) for article, comments, distinct in job(spark, medium_tables).collect()}
    assert set(found) == set(exact)
    for article, (comments, distinct) in exact.items():
        assert found[article][0] == comments and abs(found[article][1] - distinct) <= 0.05 * distinct


def test_distinct_counts_of_odd_comments(spark, scratch):
    # Made-up comments: empty, missing and repeated nicknames and texts, and one without an article.
    posted = dt.datetime(2026, 3, 2)
    odd = [(1, "", "vienas du du"), (1, None, None), (1, "A", ""), (1, "a", "du"), (1, "a", "trys"), (2, None, None), (None, "b", "du")]
    rows = [(i, article, author, posted, 1, 0, text, posted) for i, (article, author, text) in enumerate(odd)]
    schema = "comment_id long, article_id long, author string, posted_at timestamp, version int, score int, text string, ingested_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/comments.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW comments AS SELECT * FROM read_parquet('{scratch}/comments.parquet/*.parquet')")
    authors = {tuple(r) for r in comment_feed.approx_distinct_authors_per_article(spark, scratch).collect()}
    assert authors == {(1, 5, 3), (2, 1, 0)}
    tokens = {tuple(r) for r in comment_feed.approx_distinct_tokens_per_article(spark, scratch).collect()}
    assert tokens == set(con.sql(comment_feed_sql.APPROX_DISTINCT_TOKENS_PER_ARTICLE_SQL).fetchall())
