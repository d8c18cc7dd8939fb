"""Presence features: the broadcast plan and the shuffled plan give the same vectors."""

from remarksift.operators import features, matching
from remarksift.plans import comment_files


def _vectors(spark, tables):
    lines = comment_files._lines(spark, tables)
    terms = comment_files._terms(spark, tables)
    df = comment_files.line_features(lines, terms)
    return sorted((r.export_file, r.line_no, r.label, tuple(r.term_ids)) for r in df.collect())


def test_broadcast_and_shuffled_plans_agree(spark, small_tables, monkeypatch):
    broadcast = _vectors(spark, small_tables)
    monkeypatch.setattr(features, "MAX_BROADCAST_PAIRS", -1)
    monkeypatch.setattr(matching, "MAX_BROADCAST_PAIRS", -1)
    shuffled = _vectors(spark, small_tables)
    assert broadcast == shuffled
    assert any(v[3] for v in broadcast) and any(not v[3] for v in broadcast)


def test_malformed_and_wordless_lines_keep_empty_vectors(spark):
    lines = spark.createDataFrame(
        [("f", 1, 1, ["PUIKUS"]), ("f", 2, 1, []), ("f", 3, 0, ["", "ZZZZZZZZ"])],
        "export_file string, line_no long, label int, tokens array<string>",
    )
    terms = spark.createDataFrame([(0, "PUIKUS"), (1, "PUIKU")], "term_idx int, term string")
    pairs = matching.matched_pairs(lines.selectExpr("explode(tokens) AS token"), terms)
    got = {r.line_no: r.term_ids for r in features.presence_features(lines, pairs, ["export_file", "line_no"], ["label"]).collect()}
    assert got == {1: [0, 1], 2: [], 3: []}


def test_every_line_stays_and_repeated_keys_share_their_terms(spark):
    """Lines whose first or only words match nothing, null keys, missing words and keys that come twice."""
    rows = [
        ("f", 1, 1, ["ZZZZZZZZ", "PUIKUS", "YYYYYYYY"]),
        ("f", 2, 1, ["ZZZZZZZZ", "YYYYYYYY"]),
        ("f", 3, 0, None),
        ("f", 4, None, ["LABAS", "ZZZZZZZZ", "PUIKUS"]),
        (None, 5, 1, ["ZZZZZZZZ", "LABAS"]),
        (None, None, None, ["YYYYYYYY"]),
        ("f", 6, 1, ["YYYYYYYY", "LABAS"]),
        ("f", 6, 1, ["YYYYYYYY", "PUIKUS"]),
        ("f", 6, 0, ["YYYYYYYY"]),
    ]
    lines = spark.createDataFrame(rows, "export_file string, line_no long, label int, tokens array<string>")
    terms = spark.createDataFrame([(0, "PUIKUS"), (1, "PUIKU"), (2, "LABAS")], "term_idx int, term string")
    pairs = matching.matched_pairs(lines.selectExpr("explode(tokens) AS token"), terms)
    found = features.presence_features(lines, pairs, ["export_file", "line_no"], ["label"]).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [
            ("f", 1, 1, [0, 1]),
            ("f", 2, 1, []),
            ("f", 3, 0, []),
            ("f", 4, None, [0, 1, 2]),
            (None, 5, 1, [2]),
            (None, None, None, []),
            ("f", 6, 1, [0, 1, 2]),
            ("f", 6, 0, []),
        ],
        key=repr,
    )
