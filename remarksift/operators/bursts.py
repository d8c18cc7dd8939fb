"""Rows that lie close together in time: copies posted in a burst, and runs without a long pause."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def partners_in_window(at: np.ndarray, authors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the rows by other authors within ``width`` of its time, and how many authors they have.

    ``at`` is ascending. Both ends of the window only move forward, so the work
    grows with the number of rows, however many of them are copies.
    """
    first = np.searchsorted(at, at - width, side="left").tolist()
    stop = np.searchsorted(at, at + width, side="right").tolist()
    inside: Counter = Counter()
    n_rows, n_authors = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    left = right = 0
    for row, author in enumerate(authors.tolist()):
        for entering in authors[right : stop[row]].tolist():
            inside[entering] += 1
        right = stop[row]
        for leaving in authors[left : first[row]].tolist():
            inside[leaving] -= 1
            if not inside[leaving]:
                del inside[leaving]
        left = first[row]
        n_rows[row], n_authors[row] = right - left - inside[author], len(inside) - 1
    return n_rows, n_authors


def copies_in_bursts(posts: DataFrame, window_seconds: int) -> DataFrame:
    """``post_id``, ``n_copies`` and ``n_authors`` of all posts that other authors copied within the window.

    ``posts`` has ``post_id``, ``content`` (equal for copies), ``author`` and
    ``posted_at``, none null. Time is cut into stretches as long as the window, and a
    post visits its own stretch and both neighbours, so a text that everybody posts is
    spread over many tasks. Only stretches in which a text has two authors are
    compared; in them the comparison takes linear time.
    """
    width = window_seconds * MICROS
    timed = posts.select("post_id", F.xxhash64("author").alias("author"), "content", F.unix_micros("posted_at").alias("at"))
    own = F.floor(F.col("at") / F.lit(width)).cast("long")
    visits = timed.withColumn("own", own).withColumn("stretch", F.explode(F.sequence(F.col("own") - 1, F.col("own") + 1)))
    several = visits.groupBy("content", "stretch").agg(F.min("author").alias("a"), F.max("author").alias("b")).where("a != b")
    compared = visits.join(several.select("content", "stretch"), ["content", "stretch"], "left_semi")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        n_copies, n_authors = partners_in_window(table["at"].to_numpy(), table["author"].to_numpy(), width)
        counted = table.select(["post_id"]).append_column("n_copies", pa.array(n_copies)).append_column("n_authors", pa.array(n_authors))
        here = table["own"].to_numpy() == table["stretch"].to_numpy()
        return counted.filter(pa.array(here & (n_copies > 0)))

    kind = posts.schema["post_id"].dataType.simpleString()
    return compared.groupBy("content", "stretch").applyInArrow(compare, f"post_id {kind}, n_copies long, n_authors long")


def count_by_stretch(events: DataFrame, key: str, at: str, gap_seconds: int, counts: list[Column]) -> DataFrame:
    """Events of a key counted in stretches shorter than the gap, each with the time of its first and last event.

    All events of a stretch belong to one run, whatever else happens, so this
    shrinks a busy key to a few rows a day before its runs are put together.
    """
    stretch = F.floor(F.unix_micros(at) / F.lit(gap_seconds * MICROS)).alias("stretch")
    return events.groupBy(key, stretch).agg(F.min(at).alias("first_at"), F.max(at).alias("last_at"), *counts).drop("stretch")


def join_runs(parts: DataFrame, key: str, gap_seconds: int, sums: list[str]) -> DataFrame:
    """Parts (``key``, ``first_at``, ``last_at``, ``sums``) joined where no pause is longer than the gap.

    A part stands for events of which neighbours are at most the gap apart. The order
    in which parts are joined makes no difference, so stored runs and new parts can
    be joined again and again.
    """
    order = Window.partitionBy(key).orderBy("first_at", "last_at")
    before = F.max("last_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("first_at") - F.unix_micros(before)
    begins = F.when(pause <= gap_seconds * MICROS, 0).otherwise(1)
    numbered = parts.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    totals = [F.sum(name).cast("long").alias(name) for name in sums]
    return numbered.groupBy(key, "run").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), *totals).drop("run")
