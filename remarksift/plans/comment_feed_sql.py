"""DuckDB reference SQL for the comment-feed jobs, one constant per job it states."""

from __future__ import annotations

from remarksift.plans.sql_parts import CURRENT_CTE, TERMS_CTE, feed_features_ctes, label_sql, pairs_cte, tokens_sql

_LATEST_SNAPSHOT_CTE = """latest AS (
  SELECT comment_id, max(observed_at) AS scored_at, arg_max(score, observed_at) AS new_score
  FROM score_updates WHERE score IS NOT NULL GROUP BY comment_id
), merged AS (
  SELECT c.comment_id, c.score AS old_score, l.scored_at,
         CASE WHEN l.scored_at IS NOT NULL THEN l.new_score ELSE c.score END AS score
  FROM current c LEFT JOIN latest l USING (comment_id)
)"""

_WORTH = """count(*) FILTER (WHERE score >= 0) AS n_worth,
       count(*) FILTER (WHERE score < 0) AS n_worthless,
       count(*) FILTER (WHERE score IS NULL) AS n_unrated"""

def _utc(column: str) -> str:
    """A stored instant as a plain UTC timestamp, the way Spark hands timestamps back."""
    return f"({column} AT TIME ZONE 'UTC')"


_COMMENT_ROW = f"""comment_id, article_id, author, {_utc('posted_at')} AS posted_at, version, score, text,
       {_utc('ingested_at')} AS ingested_at"""

CURRENT_COMMENTS_SQL = f"WITH {CURRENT_CTE} SELECT {_COMMENT_ROW} FROM current"

UPSERT_COMMENT_SCORES_SQL = f"""WITH {CURRENT_CTE}, {_LATEST_SNAPSHOT_CTE}
SELECT comment_id, score, {_utc('scored_at')} AS scored_at, {label_sql('score')} AS label FROM merged"""

LABEL_FLIPS_FROM_UPDATES_SQL = f"""WITH {CURRENT_CTE}, {_LATEST_SNAPSHOT_CTE}
SELECT comment_id, old_score, score AS new_score, {label_sql('score')} AS new_label FROM merged
WHERE old_score IS NOT NULL AND scored_at IS NOT NULL AND {label_sql('old_score')} <> {label_sql('score')}"""

LATE_COMMENT_ROWS_SQL = f"""SELECT DISTINCT comment_id, article_id, {_utc('posted_at')} AS posted_at, {_utc('ingested_at')} AS ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(posted_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM comments WHERE version = 1 AND epoch_us(ingested_at) - epoch_us(posted_at) > 3600000000"""

ARTICLE_LABEL_COUNTS_SQL = f"""WITH {CURRENT_CTE}
SELECT c.article_id, a.section, a.title, count(*) AS n_comments, {_WORTH}
FROM current c LEFT JOIN articles a USING (article_id)
WHERE c.article_id IS NOT NULL GROUP BY c.article_id, a.section, a.title"""

AUTHOR_LABEL_COUNTS_SQL = f"""WITH {CURRENT_CTE}, counts AS (
  SELECT author, count(*) AS n_comments, count(score) AS n_rated, count(*) FILTER (WHERE score < 0) AS n_worthless
  FROM current WHERE author IS NOT NULL GROUP BY author)
SELECT author, n_comments, n_rated, n_worthless,
       CASE WHEN n_rated > 0 THEN n_worthless / n_rated END AS worthless_share FROM counts"""

ORPHAN_COMMENTS_SQL = f"""WITH {CURRENT_CTE}
SELECT comment_id, article_id FROM current
WHERE article_id IS NOT NULL AND article_id NOT IN (SELECT article_id FROM articles)"""

UNMATCHED_SCORE_UPDATES_SQL = f"""SELECT DISTINCT comment_id, {_utc('observed_at')} AS observed_at, score FROM score_updates
WHERE comment_id NOT IN (SELECT comment_id FROM comments)"""

DAILY_LABEL_COUNTS_SQL = f"""WITH {CURRENT_CTE}
SELECT CAST(make_timestamp(epoch_us(posted_at)) AS DATE) AS day, count(*) AS n_comments, {_WORTH}
FROM current GROUP BY ALL"""

COMMENT_SCORE_HISTORY_SQL = """SELECT comment_id, count(DISTINCT observed_at) AS n_snapshots,
       arg_min(score, observed_at) AS first_score, arg_max(score, observed_at) AS last_score,
       min(score) AS min_score, max(score) AS max_score
FROM score_updates WHERE score IS NOT NULL GROUP BY comment_id"""

COMMENT_LENGTH_BY_LABEL_SQL = f"""WITH {CURRENT_CTE}, sized AS (
  SELECT {label_sql('score')} AS label, coalesce(len({tokens_sql('text')}), 0) AS n_tokens
  FROM current WHERE score IS NOT NULL)
SELECT label, count(*) AS n, avg(n_tokens) AS mean_tokens, CAST(max(n_tokens) AS INTEGER) AS max_tokens
FROM sized GROUP BY label"""

_VERSIONS_CTE = """versions AS (SELECT DISTINCT ON (comment_id, version) * FROM comments)"""

TOKENIZE_COMMENTS_SQL = f"""WITH {_VERSIONS_CTE}
SELECT comment_id, version, {tokens_sql('text')} AS tokens FROM versions"""

CLEAN_COMMENT_TEXT_SQL = f"""WITH {_VERSIONS_CTE}, t AS (
  SELECT comment_id, version, [x for x in {tokens_sql('text')} if length(x) >= 3] AS kept FROM versions)
SELECT comment_id, version, array_to_string(kept, ' ') AS cleaned, CAST(len(kept) AS INTEGER) AS n_kept FROM t"""

TOKEN_FREQUENCIES_SQL = f"""WITH {CURRENT_CTE}, occ AS (
  SELECT comment_id, unnest({tokens_sql('text')}) AS token FROM current)
SELECT token, count(DISTINCT comment_id) AS n_comments, count(*) AS n_occurrences FROM occ GROUP BY token"""

EXACT_TERM_MATCHES_SQL = f"""WITH {_VERSIONS_CTE}, {TERMS_CTE}, occ AS (
  SELECT DISTINCT comment_id, version, unnest({tokens_sql('text')}) AS token FROM versions)
SELECT o.comment_id, o.version, t.term_idx, o.token FROM occ o JOIN terms t ON o.token = t.term"""

EDIT_FEATURE_CHANGES_SQL = f"""WITH {_VERSIONS_CTE}, v12 AS (SELECT * FROM versions WHERE version IN (1, 2)),
{TERMS_CTE}, {feed_features_ctes('v12')}, both_versions AS (
  SELECT comment_id, max(term_ids) FILTER (WHERE version = 1) AS v1, max(term_ids) FILTER (WHERE version = 2) AS v2
  FROM feats GROUP BY comment_id HAVING count(DISTINCT version) = 2)
SELECT comment_id, list_sort([x for x in v2 if NOT list_contains(v1, x)]) AS added,
       list_sort([x for x in v1 if NOT list_contains(v2, x)]) AS removed
FROM both_versions"""

DICTIONARY_COVERAGE_BY_SECTION_SQL = f"""WITH {CURRENT_CTE}, {TERMS_CTE}, {feed_features_ctes('current')}
SELECT a.section, count(*) AS n_comments, count(*) FILTER (WHERE len(f.term_ids) > 0) AS n_matched,
       count(*) FILTER (WHERE len(f.term_ids) > 0) / count(*) AS coverage
FROM current c JOIN articles a USING (article_id) JOIN feats f USING (comment_id)
WHERE a.section IS NOT NULL GROUP BY a.section"""

ARTICLE_TOP_TERMS_SQL = f"""WITH {CURRENT_CTE}, cur AS (SELECT * FROM current WHERE article_id IS NOT NULL),
{TERMS_CTE}, {feed_features_ctes('cur')}, counts AS (
  SELECT article_id, term_idx, count(*) AS n_comments FROM (
    SELECT c.article_id, unnest(f.term_ids) AS term_idx FROM cur c JOIN feats f USING (comment_id))
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY n_comments DESC, term_idx) AS rank FROM counts)
SELECT r.article_id, CAST(r.rank AS INTEGER) AS rank, r.term_idx, t.term, r.n_comments
FROM ranked r JOIN terms t USING (term_idx) WHERE r.rank <= 5"""

EXTRACT_FEATURES_STREAM_SQL = f"""WITH {_VERSIONS_CTE}, {TERMS_CTE}, {feed_features_ctes('versions')}
SELECT comment_id, version, label, term_ids FROM feats"""

MERGE_COMMENT_FEATURES_SQL = f"""WITH {CURRENT_CTE}, {TERMS_CTE}, {feed_features_ctes('current')}
SELECT comment_id, version, label, term_ids FROM feats"""

COMMENT_FEED_DEDUP_STREAM_SQL = f"WITH {_VERSIONS_CTE} SELECT {_COMMENT_ROW} FROM versions"

HOURLY_LABEL_COUNTS_STREAM_SQL = f"""WITH on_time AS (
  SELECT DISTINCT comment_id, article_id, posted_at, score FROM comments
  WHERE version = 1 AND article_id IS NOT NULL AND epoch_us(ingested_at) - epoch_us(posted_at) <= 86400000000)
SELECT make_timestamp(epoch_us(posted_at) // 3600000000 * 3600000000) AS window_start, article_id, {_WORTH}
FROM on_time GROUP BY ALL"""

STREAM_UPSERT_COMMENT_SCORES_SQL = UPSERT_COMMENT_SCORES_SQL

APPROX_DISTINCT_TOKENS_PER_ARTICLE_SQL = f"""WITH {CURRENT_CTE}, cur AS (SELECT * FROM current WHERE article_id IS NOT NULL),
toks AS (SELECT article_id, unnest({tokens_sql('text')}) AS token FROM cur)
SELECT c.article_id, c.n_comments, coalesce(t.n, 0) AS n_distinct_tokens
FROM (SELECT article_id, count(*) AS n_comments FROM cur GROUP BY 1) c
LEFT JOIN (SELECT article_id, count(DISTINCT token) AS n FROM toks GROUP BY 1) t USING (article_id)"""

APPROX_DISTINCT_AUTHORS_PER_ARTICLE_SQL = f"""WITH {CURRENT_CTE}
SELECT article_id, count(*) AS n_comments, count(DISTINCT author) AS n_authors
FROM current WHERE article_id IS NOT NULL GROUP BY article_id"""

APPROX_TOP_TOKENS_SQL = f"""WITH {CURRENT_CTE}, counts AS (
  SELECT token, count(*) AS n_estimate FROM (SELECT unnest({tokens_sql('text')}) AS token FROM current) GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n_estimate DESC, token) AS INTEGER) AS rank, token, n_estimate
FROM counts ORDER BY n_estimate DESC, token LIMIT 100"""

AUTHOR_ALIASES_SQL = f"""WITH {CURRENT_CTE}, per_author AS (
  SELECT author, count(*) AS n FROM current WHERE author IS NOT NULL GROUP BY author)
SELECT lower(trim(author)) AS normalized, CAST(count(*) AS INTEGER) AS n_variants,
       list_sort(list(author)) AS variants, sum(n) AS n_comments
FROM per_author GROUP BY lower(trim(author)) HAVING count(*) >= 2"""

COMMENT_LANGUAGE_MIX_SQL = f"""WITH {CURRENT_CTE}, {TERMS_CTE}, words AS (
  SELECT * FROM (SELECT comment_id, article_id, unnest({tokens_sql('text')}) AS token FROM current)
  WHERE article_id IS NOT NULL AND token <> ''
), {pairs_cte('words', 1)}, per_comment AS (
  SELECT article_id, comment_id, 2 * count(*) FILTER (WHERE token IN (SELECT token FROM pairs)) > count(*) AS matching
  FROM words GROUP BY ALL)
SELECT article_id, count(*) AS n_comments, count(*) FILTER (WHERE matching) AS n_matching,
       count(*) FILTER (WHERE matching) / count(*) AS matching_share
FROM per_comment GROUP BY article_id"""

AUTHOR_TERM_PROFILE_SQL = f"""WITH {CURRENT_CTE}, {TERMS_CTE}, uses AS (
  SELECT DISTINCT author, comment_id, unnest({tokens_sql('text')}) AS term FROM current WHERE author IS NOT NULL
), counts AS (
  SELECT author, term, count(*) AS n_comments FROM uses WHERE term IN (SELECT term FROM terms) GROUP BY ALL
), shares AS (
  SELECT author, CASE WHEN count(score) > 0 THEN count(*) FILTER (WHERE score < 0) / count(score) END AS worthless_share
  FROM current GROUP BY author)
SELECT author, CAST(row_number() OVER (PARTITION BY author ORDER BY n_comments DESC, term) AS INTEGER) AS rank,
       term, n_comments, worthless_share
FROM counts JOIN shares USING (author)"""

LEARN_TERM_FILE_SQL = f"""WITH {CURRENT_CTE}, rated AS (SELECT * FROM current WHERE score IS NOT NULL), totals AS (
  SELECT CAST(count(*) FILTER (WHERE score >= 0) AS DOUBLE) AS w, CAST(count(*) FILTER (WHERE score < 0) AS DOUBLE) AS l
  FROM rated
), uses AS (
  SELECT DISTINCT comment_id, score, unnest({tokens_sql('text')}) AS term FROM rated
), counts AS (
  SELECT term, count(*) FILTER (WHERE score >= 0) AS n_worth, count(*) FILTER (WHERE score < 0) AS n_worthless
  FROM uses WHERE length(term) >= 3 AND NOT contains(term, chr(10)) AND NOT contains(term, chr(13)) GROUP BY term
), tested AS (
  SELECT term, n_worth, n_worthless,
         CASE WHEN w = 0 OR l = 0 OR n_worth + n_worthless = w + l THEN 0
              ELSE round((w + l) * pow(n_worth * l - n_worthless * w, 2)
                         / (w * l * (n_worth + n_worthless) * (w + l - n_worth - n_worthless)), 6) END AS chi_square
  FROM counts, totals)
SELECT CAST(row_number() OVER (ORDER BY chi_square DESC, term) AS INTEGER) AS line_no, term, n_worth, n_worthless, chi_square
FROM tested ORDER BY chi_square DESC, term LIMIT 1000"""
