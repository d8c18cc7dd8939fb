"""DuckDB reference SQL of the jobs that look for patterns across comments."""

from __future__ import annotations

from remarksift.plans.sql_parts import CURRENT_CTE, TERMS_CTE, tokens_sql

PHRASE_TERM_MATCHES_SQL = f"""WITH {CURRENT_CTE}, texts AS (
  SELECT comment_id, [x FOR x IN {tokens_sql('text')} IF x <> ''] AS words FROM current WHERE text IS NOT NULL
), phrases AS (
  SELECT CAST(line_no - 1 AS INTEGER) AS term_idx, [x FOR x IN {tokens_sql('value')} IF x <> ''] AS phrase FROM dictionary_lines
), starts AS (
  SELECT comment_id, words, unnest(range(1, len(words) + 1)) AS pos FROM texts
)
SELECT comment_id, term_idx, CAST(len(phrase) AS INTEGER) AS n_words, CAST(count(*) AS INTEGER) AS n_occurrences
FROM starts JOIN phrases ON phrase[1] = words[pos] AND words[pos:pos + len(phrase) - 1] = phrase
WHERE len(phrase) > 0 GROUP BY ALL"""

SCORES_AT_AGE_SQL = f"""WITH {CURRENT_CTE}, readings AS (
  SELECT comment_id, observed_at AS read_at, 1 AS is_snapshot, 0 AS version, score FROM score_updates
  UNION ALL SELECT comment_id, ingested_at, 0, version, score FROM comments
), ages AS (SELECT unnest([1, 24]) AS age_hours)
SELECT c.comment_id, a.age_hours, r.score, r.read_at
FROM current c CROSS JOIN ages a LEFT JOIN readings r
  ON r.comment_id = c.comment_id AND r.score IS NOT NULL AND r.read_at <= c.posted_at + to_hours(a.age_hours)
QUALIFY row_number() OVER (
  PARTITION BY c.comment_id, a.age_hours ORDER BY r.read_at DESC NULLS LAST, r.is_snapshot DESC, r.version DESC) = 1"""

COPIED_COMMENT_BURSTS_SQL = f"""WITH {CURRENT_CTE}, posts AS (
  SELECT comment_id, article_id, author, posted_at, [x FOR x IN {tokens_sql('text')} IF x <> ''] AS words
  FROM current WHERE author IS NOT NULL AND text IS NOT NULL
)
SELECT p.comment_id, p.article_id, p.author, p.posted_at, count(*) AS n_copies, count(DISTINCT q.author) AS n_authors
FROM posts p JOIN posts q ON p.words = q.words AND p.author <> q.author
  AND abs(epoch_us(p.posted_at) - epoch_us(q.posted_at)) <= 600000000
WHERE len(p.words) > 0 GROUP BY ALL"""

SIMILAR_AUTHOR_VOCABULARIES_SQL = f"""WITH {CURRENT_CTE}, {TERMS_CTE}, uses AS (
  SELECT DISTINCT author, comment_id, unnest({tokens_sql('text')}) AS term FROM current WHERE author IS NOT NULL
), counts AS (
  SELECT author, term, count(*) AS n FROM uses WHERE term IN (SELECT term FROM terms) GROUP BY ALL
), weights AS (
  SELECT author, term, n * ln((SELECT count(DISTINCT author) FROM counts) / count(*) OVER (PARTITION BY term)) AS w,
         count(*) OVER (PARTITION BY author) AS n_terms
  FROM counts
), lengths AS (SELECT author, sqrt(sum(w * w)) AS l FROM weights GROUP BY author), pairs AS (
  SELECT a.author AS author_a, b.author AS author_b, CAST(count(*) AS INTEGER) AS n_shared, sum(a.w * b.w) AS dot
  FROM weights a JOIN weights b ON a.term = b.term AND a.author < b.author
  WHERE a.n_terms >= 10 AND b.n_terms >= 10 GROUP BY ALL)
SELECT author_a, author_b, n_shared, dot / (x.l * y.l) AS similarity
FROM pairs JOIN lengths x ON x.author = author_a JOIN lengths y ON y.author = author_b
WHERE x.l > 0 AND y.l > 0 AND dot / (x.l * y.l) >= 0.8"""

DISCUSSION_SESSIONS_SQL = """WITH on_time AS (
  SELECT DISTINCT comment_id, article_id, posted_at, score FROM comments
  WHERE version = 1 AND article_id IS NOT NULL AND epoch_us(ingested_at) - epoch_us(posted_at) <= 86400000000
), begun AS (
  SELECT *, coalesce(epoch_us(posted_at) - epoch_us(lag(posted_at) OVER w) > 1800000000, true) AS begins
  FROM on_time WINDOW w AS (PARTITION BY article_id ORDER BY posted_at)
), numbered AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY article_id ORDER BY posted_at, comment_id ROWS UNBOUNDED PRECEDING) AS session
  FROM begun)
SELECT article_id, min(posted_at) AS session_start, max(posted_at) AS session_end, count(*) FILTER (WHERE score >= 0) AS n_worth,
       count(*) FILTER (WHERE score < 0) AS n_worthless, count(*) FILTER (WHERE score IS NULL) AS n_unrated
FROM numbered GROUP BY article_id, session"""
