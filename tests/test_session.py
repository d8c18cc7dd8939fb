"""Session helpers: shared scratch folders and spreading of narrow scans."""

import os

from remarksift import cli
from remarksift.session import checkpoint_root, scratch_path, spread_narrow_scan


def test_scratch_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b
    assert a.startswith(os.path.join(root, "remarksift", "job"))


def test_narrow_scans_are_spread_and_wide_ones_left_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread_narrow_scan(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(0, 100, 1, cores * 2)
    assert spread_narrow_scan(wide) is wide


def test_command_line_prints_usage_for_unknown_commands(capsys):
    assert cli.main([]) == 2
    assert cli.main(["bogus", "x"]) == 2
    assert "extract" in capsys.readouterr().err
