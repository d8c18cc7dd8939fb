"""DuckDB reference SQL for the quality and balance reports."""

from __future__ import annotations

from remarksift.plans.sql_parts import CURRENT_CTE, LINES_CTE, PARSED_LINES_CTE

REPEATED_COMMENT_LINES_SQL = """WITH ranked AS (
  SELECT value, export_file, line_no, count(*) OVER (PARTITION BY value) AS n,
         row_number() OVER (PARTITION BY value ORDER BY export_file, line_no) AS rn
  FROM comment_lines)
SELECT value, n, export_file AS first_file, line_no AS first_line FROM ranked WHERE rn = 1 AND n >= 2"""

COMMENT_LINE_QUALITY_REPORT_SQL = f"""WITH {PARSED_LINES_CTE}, rep AS (
  SELECT value FROM comment_lines GROUP BY value HAVING count(*) >= 2)
SELECT export_file, count(*) AS n_lines,
       count(*) FILTER (WHERE two AND parsed_score IS NOT NULL) AS n_valid,
       count(*) FILTER (WHERE NOT two) AS n_malformed,
       count(*) FILTER (WHERE two AND parsed_score IS NULL) AS n_bad_score,
       count(*) FILTER (WHERE value = '') AS n_blank,
       count(*) FILTER (WHERE value IN (SELECT value FROM rep)) AS n_repeated
FROM parsed GROUP BY export_file"""

LABEL_BALANCE_SQL = f"""WITH {LINES_CTE}, {CURRENT_CTE}, width AS (
  SELECT length(value) AS w FROM feature_lines WHERE length(value) > 0
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), labelled AS (
  SELECT 'comment_lines' AS source, label FROM lines
  UNION ALL SELECT 'feature_lines', CASE WHEN value[1] = '1' THEN 1 ELSE 0 END FROM feature_lines, width WHERE length(value) = w
  UNION ALL SELECT 'comments', CASE WHEN score < 0 THEN 0 ELSE 1 END FROM current WHERE score IS NOT NULL
), cells AS (
  SELECT s.source, l.label FROM (VALUES ('comment_lines'), ('feature_lines'), ('comments')) s(source),
                               (VALUES (0), (1)) l(label))
SELECT c.source, CAST(c.label AS INTEGER) AS label, count(x.label) AS n
FROM cells c LEFT JOIN labelled x ON x.source = c.source AND x.label = c.label GROUP BY c.source, c.label"""
