"""Shared pieces of the DuckDB reference SQL that the tests compare the jobs with.

The SQL states what each job returns over tables registered as views under
their names. It runs on DuckDB, whose functions differ from Spark's in three
ways handled here: ``upper('ß')`` is not ``'SS'``, ``levenshtein`` counts bytes
rather than characters, and strings cannot hold U+0000.
"""

from __future__ import annotations

# Characters U+0001..U+0020 that a token loses at both ends.
TRIM_SET = "(" + "||".join(f"chr({i})" for i in range(1, 33)) + ")"


def upper_sql(expr: str) -> str:
    """Full upper-casing for this corpus: ß becomes SS."""
    return f"upper(replace({expr}, 'ß', 'ss'))"


def tokens_sql(expr: str) -> str:
    """The tokenizer: cut at the five separators, trim pieces, keep a non-empty last piece."""
    p = f"string_split_regex({upper_sql(expr)}, '[ .,!?]')"
    return (
        f"CASE WHEN ({expr}) IS NULL THEN NULL ELSE list_concat("
        f"[trim(x, {TRIM_SET}) for x in ({p})[1:len({p}) - 1] if trim(x, {TRIM_SET}) <> ''], "
        f"CASE WHEN length(({p})[-1]) > 0 THEN [trim(({p})[-1], {TRIM_SET})] ELSE []::VARCHAR[] END) END"
    )


def label_sql(score: str) -> str:
    return f"CASE WHEN {score} < 0 THEN 0 WHEN {score} IS NOT NULL THEN 1 END"


CURRENT_CTE = """current AS (
  SELECT comment_id, article_id, author, posted_at, version, score, text, ingested_at
  FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY version DESC) = 1
)"""

# comment_lines with the field split, the validity class and the parsed score.
PARSED_LINES_CTE = """split_lines AS (
  SELECT export_file, line_no, value, string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f
  FROM comment_lines
), parsed AS (
  SELECT export_file, line_no, value, f, len(f) = 2 AS two, f[1] AS score_field,
         CASE WHEN len(f) = 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS parsed_score
  FROM split_lines
)"""

LINES_CTE = f"""{PARSED_LINES_CTE}, lines AS (
  SELECT export_file, line_no,
         CASE WHEN two THEN parsed_score ELSE 0 END AS score,
         CASE WHEN two AND parsed_score < 0 THEN 0 ELSE 1 END AS label,
         CASE WHEN two THEN f[2] END AS text,
         NOT two AS malformed,
         CASE WHEN two THEN {tokens_sql('f[2]')} ELSE []::VARCHAR[] END AS tokens
  FROM parsed
  WHERE NOT (two AND parsed_score IS NULL)
)"""

TERMS_CTE = f"""terms AS (
  SELECT CAST(line_no - 1 AS INTEGER) AS term_idx, {upper_sql('value')} AS term FROM dictionary_lines
)"""


def pairs_cte(tokens_source: str, limit: int = 2, name: str = "pairs") -> str:
    """Distinct tokens of ``tokens_source`` (a relation with a token column) paired with terms.

    Every non-ASCII character is mapped to its own ASCII letter that
    upper-cased text never holds, so DuckDB's byte distance equals the
    distance in characters.
    """
    return f"""vocab AS (
  SELECT DISTINCT token FROM {tokens_source}
), chars AS (
  SELECT DISTINCT c FROM (
    SELECT unnest(string_split(token, '')) AS c FROM vocab
    UNION ALL SELECT unnest(string_split(term, '')) FROM terms) WHERE ord(c) > 127
), cmap AS (
  SELECT coalesce(string_agg(c, '' ORDER BY c), '') AS f,
         coalesce(string_agg(chr(CAST(96 + rn AS INTEGER)), '' ORDER BY c), '') AS t
  FROM (SELECT c, row_number() OVER (ORDER BY c) AS rn FROM chars)
), {name} AS (
  SELECT v.token, t.term_idx, t.term,
         CAST(levenshtein(translate(v.token, m.f, m.t), translate(t.term, m.f, m.t)) AS INTEGER) AS distance
  FROM vocab v, terms t, cmap m
  WHERE abs(length(v.token) - length(t.term)) <= {limit}
    AND levenshtein(translate(v.token, m.f, m.t), translate(t.term, m.f, m.t)) <= {limit}
)"""


# Distinct (line, token) of non-malformed lines.
LINE_TOKENS_CTE = """line_tokens AS (
  SELECT DISTINCT export_file, line_no, label, unnest(tokens) AS token FROM lines
)"""


def feed_features_ctes(source: str) -> str:
    """``feats(comment_id, version, label, term_ids)`` for the rows of ``source`` (with score and text)."""
    return f"""src AS (
  SELECT comment_id, version, {label_sql('score')} AS label, coalesce({tokens_sql('text')}, []::VARCHAR[]) AS tokens
  FROM {source}
), src_tokens AS (
  SELECT DISTINCT comment_id, version, unnest(tokens) AS token FROM src
), {pairs_cte('src_tokens')}, hits AS (
  SELECT DISTINCT comment_id, version, term_idx FROM src_tokens JOIN pairs USING (token)
), feats AS (
  SELECT s.comment_id, s.version, s.label,
         coalesce(list_sort(list(h.term_idx) FILTER (WHERE h.term_idx IS NOT NULL)), []::INTEGER[]) AS term_ids
  FROM src s LEFT JOIN hits h USING (comment_id, version)
  GROUP BY s.comment_id, s.version, s.label
)"""
