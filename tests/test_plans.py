"""Physical plans keep the properties that matter at scale."""

import re

from remarksift.operators.feed import current_versions
from remarksift.operators.matching import match_fuzzy
from remarksift.plans import comment_feed, comment_files
from remarksift.session import read_table


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_matcher_uses_hash_joins_only(spark, small_tables, capsys):
    lines = comment_files._lines(spark, small_tables)
    terms = comment_files._terms(spark, small_tables)
    plan = plan_of(match_fuzzy(comment_files._token_rows(lines), terms), capsys)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_latest_version_is_limited_before_the_shuffle(spark, small_tables, capsys):
    plan = plan_of(current_versions(read_table(spark, small_tables, "comments")), capsys)
    assert "WindowGroupLimit" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


def test_token_counts_shuffle_once_and_read_three_columns(spark, small_tables, capsys):
    plan = plan_of(comment_feed.token_frequencies(spark, small_tables), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas == ["struct<comment_id:bigint,version:int,text:string>"]
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput [^\n]*\nArguments: hashpartitioning\((\w+)#", plan, re.M)
    assert exchanges == ["comment_id", "token"]


def test_words_without_a_term_are_dropped_before_features_are_grouped(spark, small_tables, capsys):
    lines = comment_files._lines(spark, small_tables)
    plan = plan_of(comment_files.line_features(lines, comment_files._terms(spark, small_tables)), capsys)
    join, rest = plan.index(") BroadcastHashJoin\n"), plan.index(") ObjectHashAggregate\n")
    assert re.search(r"\) Filter\n[^\n]*\nCondition : [^\n]*isnotnull\(term_idx#", plan[join:rest])


def test_words_are_not_shuffled_to_find_lines_without_matches(spark, small_tables, capsys):
    plan = plan_of(comment_files.comments_without_matches(spark, small_tables), capsys)
    shuffled = re.findall(r"^\(\d+\) Exchange\nInput [^\n]*: \[([^\n]*)\]", plan, re.M)
    assert any("n_tokens#" in columns for columns in shuffled)
    assert not any("tokens#" in columns.replace("n_tokens#", "") for columns in shuffled)
