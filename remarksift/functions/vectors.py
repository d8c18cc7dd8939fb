"""Expressions over sparse presence vectors.

A presence vector is carried as ``term_ids``: the ascending positions of its
ones. It is expanded to a ``0``/``1`` string only at the file boundary and to a
dense ML vector only where a caller asks for one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_int_array() -> Column:
    """An empty array<int> literal."""
    return F.array().cast("array<int>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bits_string(term_ids: Column | str, width: int) -> Column:
    """A string of ``width`` characters, '1' at each position in ``term_ids``, else '0'."""
    zeros = F.lit("0" * width)
    return F.aggregate(
        F.coalesce(_col(term_ids), empty_int_array()),
        zeros,
        lambda acc, j: F.overlay(acc, F.lit("1"), j + 1, F.lit(1)),
    )


def ones_positions(bits: Column | str, start: int, n: int) -> Column:
    """Positions i in 0..n-1 where character ``start + i`` (1-based) of ``bits`` is '1'.

    The characters are split out once and tagged with their index in one pass,
    linear in the line length.
    """
    if n <= 0:
        return empty_int_array()
    chars = F.split(F.substring(_col(bits), start, n), "", -1)
    tagged = F.transform(chars, lambda c, i: F.when(c == "1", i).otherwise(F.lit(-1)))
    return F.array_remove(tagged, -1)


def shift(term_ids: Column | str, by: int) -> Column:
    """Add ``by`` to every index, e.g. to move term j to vector slot j + 1."""
    return F.transform(_col(term_ids), lambda j: j + by)


def weights_literal(weights: Sequence[float]) -> Column:
    """A model's weights as one constant array column.

    The numbers travel as one string literal in their shortest exact decimal
    form and are parsed back bit for bit; Catalyst folds the expression to a
    single array literal, so building it costs one expression, not one per slot.
    """
    text = ",".join(_decimal(w) for w in weights)
    return F.split(F.lit(text), ",").cast("array<double>") if weights else F.array().cast("array<double>")


# Widest model whose weights travel inside the plan as one literal array; wider
# models are scored by joining each row's set slots to a weights table.
MAX_LITERAL_WEIGHTS = 100_000


def _decimal(x: float) -> str:
    x = float(x)
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    return repr(x)


def sparse_dot(slots: Column | str, weights: Column) -> Column:
    """w·x for a 0/1 vector given by its set slots and a constant weight array."""
    return F.aggregate(
        _col(slots),
        F.lit(0.0).cast("double"),
        lambda acc, j: acc + F.element_at(weights, j + 1),
    )
