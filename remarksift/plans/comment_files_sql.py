"""DuckDB reference SQL for the jobs over comment lines and the term file."""

from __future__ import annotations

from remarksift.plans.sql_parts import LINE_TOKENS_CTE, LINES_CTE, PARSED_LINES_CTE, TERMS_CTE, pairs_cte

_PAIRS = f"WITH {LINES_CTE}, {TERMS_CTE}, {LINE_TOKENS_CTE}, {pairs_cte('line_tokens')}"

READ_COMMENT_LINES_SQL = f"WITH {LINES_CTE} SELECT * FROM lines"

QUARANTINE_COMMENT_LINES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT export_file, line_no, value, score_field FROM parsed WHERE two AND parsed_score IS NULL"""

READ_DICTIONARY_SQL = f"WITH {TERMS_CTE} SELECT * FROM terms"

FUZZY_TERM_MATCHES_SQL = f"{_PAIRS} SELECT token, term_idx, term, distance FROM pairs"

APPROX_FUZZY_TERM_MATCHES_SQL = FUZZY_TERM_MATCHES_SQL

COMMENT_TERM_HITS_SQL = f"""{_PAIRS}
SELECT export_file, line_no, token, term_idx, term, distance FROM line_tokens JOIN pairs USING (token)"""

_FEATURES = f"""{_PAIRS}, hits AS (
  SELECT DISTINCT export_file, line_no, term_idx FROM line_tokens JOIN pairs USING (token)
), feats AS (
  SELECT l.export_file, l.line_no, l.label,
         coalesce(list_sort(list(h.term_idx) FILTER (WHERE h.term_idx IS NOT NULL)), []::INTEGER[]) AS term_ids
  FROM lines l LEFT JOIN hits h USING (export_file, line_no)
  GROUP BY l.export_file, l.line_no, l.label
)"""

EXTRACT_FEATURES_SQL = f"""{_FEATURES}
SELECT export_file, line_no, label, term_ids,
       array_to_string([CASE WHEN list_contains(term_ids, i) THEN '1' ELSE '0' END
                        for i in range(0, (SELECT count(*) FROM terms))], '') AS features
FROM feats"""

INCREMENTAL_EXTRACT_FEATURES_SQL = EXTRACT_FEATURES_SQL

MATCH_DISTANCE_HISTOGRAM_SQL = f"""{_PAIRS}, d AS (SELECT unnest([0, 1, 2]) AS distance)
SELECT d.distance,
       (SELECT count(*) FROM pairs p WHERE p.distance = d.distance) AS n_pairs,
       (SELECT count(*) FROM line_tokens JOIN pairs p USING (token) WHERE p.distance = d.distance) AS n_hits
FROM d"""

MATCH_LIMIT_SWEEP_SQL = f"""WITH {LINES_CTE}, {TERMS_CTE}, {LINE_TOKENS_CTE}, {pairs_cte('line_tokens', limit=3)},
lims AS (SELECT unnest([0, 1, 2, 3]) AS "limit"),
best AS (SELECT export_file, line_no, term_idx, min(distance) AS distance FROM line_tokens JOIN pairs USING (token) GROUP BY ALL)
SELECT l."limit",
       (SELECT count(*) FROM pairs p WHERE p.distance <= l."limit") AS n_pairs,
       (SELECT count(*) FROM best b WHERE b.distance <= l."limit") AS n_line_terms
FROM lims l"""

TERM_TYPO_VARIANTS_SQL = f"""{_PAIRS}, usage AS (SELECT token, count(*) AS n_lines FROM line_tokens GROUP BY token)
SELECT p.term_idx, p.term, p.token, p.distance, u.n_lines
FROM pairs p JOIN usage u USING (token) WHERE p.distance > 0"""

UNMATCHED_TERMS_SQL = f"""{_PAIRS}
SELECT term_idx, term FROM terms WHERE term_idx NOT IN (SELECT term_idx FROM pairs)"""

LOWERCASE_FUZZY_MATCHES_SQL = f"""WITH {LINES_CTE}, lower_tokens AS (
  SELECT DISTINCT lower(unnest(tokens)) AS token FROM lines
), lower_terms AS (
  SELECT CAST(line_no - 1 AS INTEGER) AS term_idx, lower(value) AS term FROM dictionary_lines
), chars AS (
  SELECT DISTINCT c FROM (
    SELECT unnest(string_split(token, '')) AS c FROM lower_tokens
    UNION ALL SELECT unnest(string_split(term, '')) FROM lower_terms) WHERE ord(c) > 127
), cmap AS (
  SELECT coalesce(string_agg(c, '' ORDER BY c), '') || 'jw' AS f,
         coalesce(string_agg(chr(CAST(64 + rn AS INTEGER)), '' ORDER BY c), '') || 'iu' AS t
  FROM (SELECT c, row_number() OVER (ORDER BY c) AS rn FROM chars)
)
SELECT v.token, t.term_idx, t.term,
       CAST(levenshtein(translate(v.token, m.f, m.t), translate(t.term, m.f, m.t)) AS INTEGER) AS distance
FROM lower_tokens v, lower_terms t, cmap m
WHERE abs(length(v.token) - length(t.term)) <= 2
  AND levenshtein(translate(v.token, m.f, m.t), translate(t.term, m.f, m.t)) <= 2"""

COMMENTS_WITHOUT_MATCHES_SQL = f"""{_FEATURES}
SELECT l.export_file, l.line_no, l.label, CAST(len(l.tokens) AS INTEGER) AS n_tokens
FROM lines l JOIN feats f USING (export_file, line_no)
WHERE NOT l.malformed AND len([x for x in l.tokens if x <> '']) > 0 AND len(f.term_ids) = 0"""

TERM_LABEL_COUNTS_SQL = f"""{_FEATURES}, per_term AS (
  SELECT unnest(term_ids) AS term_idx, label FROM feats)
SELECT t.term_idx, t.term,
       count(p.label) FILTER (WHERE p.label = 0) AS n_label0,
       count(p.label) FILTER (WHERE p.label = 1) AS n_label1
FROM terms t LEFT JOIN per_term p USING (term_idx) GROUP BY t.term_idx, t.term"""

DICTIONARY_DUPLICATES_SQL = f"""WITH {TERMS_CTE}
SELECT term, CAST(count(*) AS INTEGER) AS n, list_sort(list(term_idx)) AS term_idxs
FROM terms GROUP BY term HAVING count(*) > 1"""
