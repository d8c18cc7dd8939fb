"""Comment lines, the dictionary, feature lines and the text sinks."""

import os

import pytest


from remarksift.sources.comment_lines import parse_comment_lines, quarantined_comment_lines, read_comment_files
from remarksift.sources.dictionary import parse_dictionary, read_dictionary_file
from remarksift.sources.feature_lines import decode_feature_lines, read_feature_file
from remarksift.sources.sinks import write_features, write_predictions

# Made-up comment lines covering valid, malformed and bad-score cases.
LINES = [
    "12\tAčiū, puikus straipsnis!",
    "-7\tKvaila nesamone.",
    "0\taciu",
    "-1\tkvailas straipsnis",
    "-5\t",
    "-5\tkvailas\t",
    "-5\tkvailas\tx",
    "",
    "be balo",
    "+5\tok",
    "-0\tok",
    "abc\tx",
    " 5\tx",
    "1.5\tx",
    "2147483648\tx",
    "﻿5\tx",
    "5\t\r",
]


def _lines(spark, values):
    return spark.createDataFrame([("f.tsv", i + 1, v) for i, v in enumerate(values)], "export_file string, line_no long, value string")


def test_comment_lines_are_labelled_and_malformed_lines_kept(spark):
    rows = {r.line_no: r for r in parse_comment_lines(_lines(spark, LINES)).collect()}
    assert (rows[1].label, rows[1].malformed, rows[1].tokens) == (1, False, ["AČIŪ", "PUIKUS", "STRAIPSNIS"])
    assert (rows[2].label, rows[2].score) == (0, -7)
    assert (rows[3].label, rows[3].score) == (1, 0)
    assert rows[5].malformed and rows[5].label == 1 and rows[5].tokens == [] and rows[5].text is None
    assert not rows[6].malformed and rows[6].label == 0 and rows[6].tokens == ["KVAILAS"]
    assert rows[7].malformed and rows[8].malformed and rows[9].malformed
    assert rows[7].score == 0 and rows[8].label == 1
    assert rows[10].score == 5 and rows[11].score == 0 and rows[11].label == 1
    assert rows[17].tokens == [""]
    assert set(rows) == set(range(1, 18)) - {12, 13, 14, 15, 16}


def test_bad_scores_are_quarantined_with_their_field(spark):
    q = {r.line_no: r.score_field for r in quarantined_comment_lines(_lines(spark, LINES)).collect()}
    assert q == {12: "abc", 13: " 5", 14: "1.5", 15: "2147483648", 16: "﻿5"}


def test_comment_files_are_read_with_line_numbers(spark, scratch):
    path = os.path.join(scratch, "export-1.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("1\ta\n\n-2\tb\r\n")
    rows = read_comment_files(spark, scratch).orderBy("line_no").collect()
    assert [(r.export_file, r.line_no, r.value) for r in rows] == [
        ("export-1.tsv", 1, "1\ta"),
        ("export-1.tsv", 2, ""),
        ("export-1.tsv", 3, "-2\tb\r"),
    ]


def test_dictionary_is_upper_cased_only(spark, scratch):
    values = ["ačiū", " Puikus\t", "", "ačiū", "straße"]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no int, value string")
    terms = [(r.term_idx, r.term) for r in parse_dictionary(df).orderBy("term_idx").collect()]
    assert terms == [(0, "AČIŪ"), (1, " PUIKUS\t"), (2, ""), (3, "AČIŪ"), (4, "STRASSE")]
    path = os.path.join(scratch, "dict.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(values) + "\n")
    read = [(r.line_no, r.value) for r in read_dictionary_file(spark, path).orderBy("line_no").collect()]
    assert read == [(i + 1, v) for i, v in enumerate(values)]


def test_feature_lines_decode_with_pad_slot(spark):
    values = ["1\t11100", "x\t1a1aa", "1\t00000", "", "0\t0001", "1\t00001", "0\t10000"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")
    decoded = decode_feature_lines(df)
    assert decoded.width == 7 and decoded.n_slots == 6
    rows = {r.line_id: (r.label, r.term_ids, r.n_slots) for r in decoded.vectors.collect()}
    assert rows == {
        0: (1.0, [1, 2, 3], 6),
        1: (0.0, [1, 3], 6),
        2: (1.0, [], 6),
        5: (1.0, [5], 6),
        6: (0.0, [1], 6),
    }
    q = {r.line_id: r.reason for r in decoded.quarantine.collect()}
    assert q == {3: "blank", 4: "width"}


def test_features_file_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [("b", 2, 0, "00101"), ("a", 1, 1, "11100"), ("a", 2, 1, "00000")],
        "export_file string, line_no long, label int, features string",
    )
    out = os.path.join(scratch, "features")
    write_features(df, out, order_by=["export_file", "line_no"])
    lines = [r.value for r in spark.read.text(out).collect()]
    assert sorted(lines) == sorted(["1\t11100", "1\t00000", "0\t00101"])
    back = decode_feature_lines(read_feature_file(spark, out))
    assert back.width == 7
    assert sorted((r.label, tuple(r.term_ids)) for r in back.vectors.collect()) == sorted(
        [(1.0, (1, 2, 3)), (1.0, ()), (0.0, (3, 5))]
    )


def test_predictions_are_written_once(spark, scratch):
    df = spark.createDataFrame([(1.0, 0.0), (0.25, 1.0)], "prediction double, label double")
    path = write_predictions(df, scratch, "naive_bayes")
    assert path.endswith("results_bayes")
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["(0.25,1.0)", "(1.0,0.0)"]
    with pytest.raises(Exception):
        write_predictions(df, scratch, "naive_bayes")


def test_lines_are_numbered_across_many_splits(spark, scratch):
    from remarksift.sources.lines import numbered_lines

    folder = os.path.join(scratch, "many")
    os.makedirs(folder)
    expected = {}
    for k in range(3):
        values = [f"{k}\tline {i} " + "x" * (i % 50) + ("\r" if i % 7 == 0 else "") for i in range(4000)]
        values[5] = ""
        with open(os.path.join(folder, f"part-{k}.tsv"), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(values) + "\n")
        expected.update({(f"part-{k}.tsv", i + 1): v for i, v in enumerate(values)})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = numbered_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 3
        got = {(r.file_name, r.line_no): r.value for r in df.collect()}
        running = numbered_lines(spark, folder, across_files=True)
        ids = sorted(r.line_no for r in running.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == expected
    assert ids == list(range(1, 12001))
