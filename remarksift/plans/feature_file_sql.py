"""DuckDB reference SQL for the jobs over a features file."""

from __future__ import annotations

_WIDTH_CTE = """width AS (
  SELECT length(value) AS w FROM feature_lines WHERE length(value) > 0
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), valid AS (
  SELECT line_id, value, CASE WHEN value[1] = '1' THEN 1.0 ELSE 0.0 END AS label
  FROM feature_lines, width WHERE length(value) = w
), vectors AS (
  SELECT v.line_id, v.label,
         [i for i in range(0, w.w - 1) if substring(v.value, i + 2, 1) = '1'] AS term_ids,
         CAST(w.w - 1 AS INTEGER) AS n_slots
  FROM valid v, width w
)"""

READ_FEATURE_LINES_SQL = f"WITH {_WIDTH_CTE} SELECT line_id, label, term_ids, n_slots FROM vectors"

_NB_CTE = f"""{_WIDTH_CTE}, classes AS (
  SELECT label, count(*) AS n_c FROM vectors GROUP BY label
), totals AS (
  SELECT sum(n_c) AS n_all, count(*) AS k FROM classes
), ones AS (
  SELECT label, slot, count(*) AS n FROM (SELECT label, unnest(term_ids) AS slot FROM vectors) GROUP BY ALL
), grid AS (
  SELECT c.label, c.n_c, CAST(s.slot AS INTEGER) AS slot
  FROM classes c, (SELECT unnest(range(0, (SELECT w - 1 FROM width))) AS slot) s
), params AS (
  SELECT g.label, g.slot,
         ln(g.n_c + 1) - ln(t.n_all + t.k) AS log_prior,
         ln(coalesce(o.n, 0) + 1) - ln(sum(coalesce(o.n, 0)) OVER (PARTITION BY g.label) + (SELECT w - 1 FROM width)) AS log_theta
  FROM grid g CROSS JOIN totals t LEFT JOIN ones o USING (label, slot)
)"""

NAIVE_BAYES_MODEL_SQL = f"WITH {_NB_CTE} SELECT label, slot, round(log_prior, 9) AS log_prior, round(log_theta, 9) AS log_theta FROM params"

FEATURE_SLOT_COUNTS_SQL = f"""WITH {_WIDTH_CTE}, ones AS (
  SELECT unnest(term_ids) AS slot, label FROM vectors)
SELECT CAST(s.slot AS INTEGER) AS slot,
       count(o.label) FILTER (WHERE o.label = 0.0) AS ones_label0,
       count(o.label) FILTER (WHERE o.label = 1.0) AS ones_label1
FROM (SELECT unnest(range(0, (SELECT w - 1 FROM width))) AS slot) s LEFT JOIN ones o USING (slot)
GROUP BY s.slot"""

NAIVE_BAYES_TOP_TERMS_SQL = f"""WITH {_NB_CTE}, ratio AS (
  SELECT slot, round(max(log_theta) FILTER (WHERE label = 1.0) - max(log_theta) FILTER (WHERE label = 0.0), 9) AS log_ratio
  FROM params GROUP BY slot
), ranked AS (
  SELECT 'worth' AS direction, CAST(row_number() OVER (ORDER BY log_ratio DESC, slot) AS INTEGER) AS rank, slot, log_ratio FROM ratio
  UNION ALL
  SELECT 'worthless', CAST(row_number() OVER (ORDER BY log_ratio, slot) AS INTEGER), slot, log_ratio FROM ratio)
SELECT direction, rank, slot, log_ratio FROM ranked WHERE rank <= 20"""

FEATURE_LINE_QUALITY_REPORT_SQL = """WITH width AS (
  SELECT length(value) AS w FROM feature_lines WHERE length(value) > 0
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), c AS (
  SELECT
    count(*) FILTER (WHERE length(value) = w AND w > 0) AS valid,
    count(*) FILTER (WHERE length(value) = 0) AS blank,
    count(*) FILTER (WHERE length(value) > 0 AND length(value) <> w) AS width,
    count(*) FILTER (WHERE length(value) = w AND value[1] NOT IN ('0', '1')) AS odd_label,
    count(*) FILTER (WHERE length(value) = w AND regexp_matches(substring(value, 3), '[^01]')) AS odd_bits,
    any_value(w) AS w
  FROM feature_lines, width)
SELECT category, n, CAST(w AS INTEGER) AS width FROM c
UNPIVOT (n FOR category IN (valid, blank, width, odd_label, odd_bits))"""

NAIVE_BAYES_COUNTS_STREAM_SQL = """WITH counted AS (
  SELECT CASE WHEN value[1] = '1' THEN 1.0 ELSE 0.0 END AS label, value FROM feature_lines WHERE length(value) = 302
), lines AS (SELECT label, count(*) AS n_lines FROM counted GROUP BY label),
slots AS (SELECT unnest(range(0, 301)) AS slot)
SELECT l.label, CAST(s.slot AS INTEGER) AS slot,
       (SELECT count(*) FROM counted c WHERE c.label = l.label AND substring(c.value, s.slot + 2, 1) = '1') AS n_ones,
       l.n_lines
FROM lines l, slots s"""

QUARANTINE_FEATURE_LINES_SQL = """WITH width AS (
  SELECT length(value) AS w FROM feature_lines WHERE length(value) > 0
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT line_id, value, CASE WHEN length(value) = 0 THEN 'blank' ELSE 'width' END AS reason
FROM feature_lines, width WHERE length(value) = 0 OR length(value) <> w"""
