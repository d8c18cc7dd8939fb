"""Tokenizer, score parser and labeller."""

import pytest
from pyspark.sql import functions as F

from remarksift.functions.text import clean_tokens, label_from_score, parse_integer_field, tokenize


def _tokens(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r[0] for r in df.select(tokenize("text")).collect()]


def test_sentence_splits_into_upper_case_words(spark):
    text = "A brown fox jumps over the grey pigeon, and then stray dog attacks them"
    expected = ["A", "BROWN", "FOX", "JUMPS", "OVER", "THE", "GREY", "PIGEON", "AND", "THEN", "STRAY", "DOG", "ATTACKS", "THEM"]
    assert _tokens(spark, [text]) == [expected]


@pytest.mark.parametrize(
    "text, tokens",
    [
        ("", []),
        ("?! ..", []),
        ("a,,b.", ["A", "B"]),
        ("a;b c-d (e):", ["A;B", "C-D", "(E):"]),
        ("3.14", ["3", "14"]),
        ("a\nb", ["A\nB"]),
        ("a \n b", ["A", "B"]),
        ("a \n", ["A", ""]),
        ("straße ačiū", ["STRASSE", "AČIŪ"]),
        ("\t\n", [""]),
        ("x.\t", ["X", ""]),
        ("a\u0000 b", ["A", "B"]),
        ("  a  ", ["A"]),
        ("a!?b", ["A", "B"]),
    ],
)
def test_tokenizer_edge_cases(spark, text, tokens):
    assert _tokens(spark, [text]) == [tokens]


def test_null_text_gives_null_tokens(spark):
    assert _tokens(spark, [None]) == [None]


def test_score_field_parsing(spark):
    fields = ["+5", "-0", "007", "-12", "2147483647", "-2147483648", "abc", "", " 5", "5 ", "1.5", "2147483648", "﻿5", "٣", "5\r"]
    df = spark.createDataFrame([(f,) for f in fields], "f string")
    got = [r[0] for r in df.select(parse_integer_field("f")).collect()]
    assert got == [5, 0, 7, -12, 2147483647, -2147483648, None, None, None, None, None, None, None, None, None]


def test_label_from_score(spark):
    df = spark.createDataFrame([(-1,), (0,), (5,), (None,)], "s int")
    assert [r[0] for r in df.select(label_from_score("s")).collect()] == [0, 1, 1, None]


def test_clean_tokens_keeps_words_of_three_or_more(spark):
    df = spark.createDataFrame([(["A", "", "IR", "FOX", "JUMPS"],)], "t array<string>")
    assert df.select(clean_tokens("t")).first()[0] == "FOX JUMPS"
    assert df.select(clean_tokens("t", 5)).first()[0] == "JUMPS"
    assert df.select(clean_tokens(F.lit(None).cast("array<string>"))).first()[0] is None


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


def test_tokens_of_hand_made_texts(spark):
    texts = ["one two", "a,b..c", "  x  ", "\tq\t w", "end.", "a \t", "", "tab\tinside"]
    expected = [["ONE", "TWO"], ["A", "B", "C"], ["X"], ["Q", "W"], ["END"], ["A", ""], [], ["TAB\tINSIDE"]]
    assert _tokens(spark, texts) == expected


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet="ab ač.,!?\t\n\r\x00\x1f;-", max_size=12), min_size=1, max_size=20))
def test_tokens_hold_no_separator_and_no_outer_control_character(spark, texts):
    controls = "".join(map(chr, range(0x21)))
    for text, tokens in zip(texts, _tokens(spark, texts)):
        assert all(token == token.strip(controls) == token.upper() for token in tokens)
        assert not any(separator in token for token in tokens for separator in " .,!?")
        assert "" not in tokens[:-1]
        letters = [c for c in text.upper() if c not in controls + ".,!?"]
        assert letters == [c for token in tokens for c in token if c not in controls]


def test_texts_without_control_characters_are_only_split(spark):
    rows = spark.createDataFrame([("a b",)], "text string").select(tokenize("text").alias("tokens"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("CASE WHEN RLIKE(text") < plan.index("regexp_replace")
