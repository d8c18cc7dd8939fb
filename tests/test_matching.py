"""The typo-tolerant similarity join, checked against a brute-force matcher."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from remarksift.plans import comment_files
from remarksift.operators.matching import match_exact, match_fuzzy


def levenshtein(a: str, b: str, free_pairs: bool = False) -> int:
    """Textbook dynamic programme; lower-case i/j and u/w may substitute for free."""
    free = {("i", "j"), ("j", "i"), ("u", "w"), ("w", "u")}
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            sub = 0 if ca == cb or (free_pairs and (ca, cb) in free) else 1
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + sub))
        prev = cur
    return prev[-1]


def brute_force(tokens, terms, limit, free_pairs=False):
    out = set()
    for tok in set(tokens):
        for idx, term in terms:
            if abs(len(tok) - len(term)) <= limit:
                d = levenshtein(tok, term, free_pairs)
                if d <= limit:
                    out.add((tok, idx, term, d))
    return out


def run(spark, tokens, terms, limit=2, free_pairs=False):
    tdf = spark.createDataFrame([(t,) for t in tokens], "token string")
    ddf = spark.createDataFrame(terms, "term_idx int, term string")
    rows = match_fuzzy(tdf, ddf, limit, fold_free_pairs=free_pairs).collect()
    assert len(rows) == len({(r.token, r.term_idx) for r in rows}), "a pair appears twice"
    return {(r.token, r.term_idx, r.term, r.distance) for r in rows}


def test_one_typo_still_matches(spark):
    assert run(spark, ["GRAMMATICAL"], [(0, "GRAMATICAL")]) == {("GRAMMATICAL", 0, "GRAMATICAL", 1)}


def test_distances_count_characters(spark):
    cases = [("AČIŪ", "ACIU", 2), ("KITTEN", "SITTING", None), ("AB", "BA", 2), ("IR", "NE", 2), ("", "NE", 2), ("A", "ABCD", None), ("JWJ", "IUI", None)]
    tokens = [t for t, _, _ in cases]
    terms = [(i, term) for i, (_, term, _) in enumerate(cases)]
    got = run(spark, tokens, terms)
    for i, (tok, term, d) in enumerate(cases):
        hit = [g for g in got if g[0] == tok and g[1] == i]
        assert (hit[0][3] if hit else None) == d, (tok, term)


def test_lower_case_free_substitutions(spark):
    got = run(spark, ["jwj", "JWJ"], [(0, "iui"), (1, "IUI")], free_pairs=True)
    assert ("jwj", 0, "iui", 0) in got
    assert not any(g[0] == "JWJ" and g[1] == 1 for g in got)


def test_blank_term_matches_every_short_token(spark):
    got = run(spark, ["", "A", "AB", "ABC"], [(0, "")])
    assert {g[0] for g in got} == {"", "A", "AB"}


words = st.text(alphabet="ABČĖ Ū\t", min_size=0, max_size=6)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(tokens=st.lists(words, min_size=1, max_size=12), terms=st.lists(words, min_size=1, max_size=6), limit=st.integers(0, 3))
def test_matches_equal_brute_force(spark, tokens, terms, limit):
    indexed = list(enumerate(terms))
    expected = brute_force(tokens, indexed, limit)
    assert run(spark, tokens, indexed, limit) == expected


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(tokens=st.lists(st.text(alphabet="ijuwa", max_size=5), min_size=1, max_size=10), terms=st.lists(st.text(alphabet="ijuwa", max_size=5), min_size=1, max_size=5))
def test_free_pairs_equal_brute_force(spark, tokens, terms):
    indexed = list(enumerate(terms))
    assert run(spark, tokens, indexed, 2, True) == brute_force(tokens, indexed, 2, True)


def test_raising_the_limit_only_adds_pairs(spark):
    tokens = ["STRAIPSNIS", "STRAIPSNS", "STRIPSNIS", "PUIKUS", "PUIKU", "AČIU", "X"]
    terms = [(0, "STRAIPSNIS"), (1, "PUIKUS"), (2, "AČIŪ"), (3, "")]
    previous = set()
    for limit in range(4):
        pairs = {(t, i) for t, i, _, _ in run(spark, tokens, terms, limit)}
        assert previous <= pairs
        previous = pairs


def test_exact_match_is_case_sensitive_equality(spark):
    comments = spark.createDataFrame([(1, ["AČIŪ", "AČIŪ", "ACIU", "PUIKUS "])], "comment_id long, tokens array<string>")
    terms = spark.createDataFrame([(0, "AČIŪ"), (1, "PUIKUS"), (2, "PUIKUS ")], "term_idx int, term string")
    rows = {(r.comment_id, r.term_idx, r.token) for r in match_exact(comments, terms, ["comment_id"]).collect()}
    assert rows == {(1, 0, "AČIŪ"), (1, 2, "PUIKUS ")}


def test_real_vocabulary_agrees_with_brute_force(spark, small_tables):
    """Every token of the smallest comment export against a slice of the real dictionary."""
    from remarksift.plans.comment_files import _lines, _terms

    lines = _lines(spark, small_tables)
    tokens = sorted({t for r in lines.select("tokens").collect() for t in r.tokens})
    terms = [(r.term_idx, r.term) for r in _terms(spark, small_tables).where("term_idx < 120").collect()]
    expected = brute_force(tokens, terms, 2)
    assert run(spark, tokens, terms, 2) == expected


def test_an_empty_dictionary_matches_nothing(spark):
    assert run(spark, ["AB", ""], []) == set()


def test_lines_are_dealt_out_in_bounded_shares(spark, small_tables, monkeypatch):
    whole = sorted(map(tuple, comment_files.match_limit_sweep(spark, small_tables).collect()))
    monkeypatch.setattr(comment_files, "LINES_PER_SHARE", 7)
    shared = comment_files.match_limit_sweep(spark, small_tables)
    n_lines = comment_files.read_comment_lines(spark, small_tables).count()
    assert "RepartitionByExpression [export_file#" in shared._jdf.queryExecution().optimizedPlan().toString()
    assert f", {-(-n_lines // 7)}" in shared._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, shared.collect())) == whole
