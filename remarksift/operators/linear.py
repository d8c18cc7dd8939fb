"""Linear models trained by full-batch gradient descent on sparse 0/1 vectors.

Both models start from zero weights, use no intercept and no feature scaling,
and take ``iterations`` steps with step size ``step / sqrt(t)``:

* linear SVM (hinge loss, L2 penalty ``reg``):
  ``w <- w (1 - eta reg) - eta mean(-y' x if y' w.x < 1 else 0)`` with
  ``y' = 2 label - 1``; it predicts 1.0 when ``w.x > 0``.
* least squares: ``w <- w - eta mean((w.x - label) x)``; its output is the raw
  number ``w.x``. A fixed step of 1 can diverge; weights are kept as computed.

For the hinge loss every step is one pass over the data: each task computes the
gradient of its rows with NumPy and sends back W + 1 numbers, which are summed
in a tree. Several models trained on the same rows share each pass. Before the
loop, identical (label, vector) rows are merged into one weighted row and the
result is checkpointed to the shared folder, so a lost executor costs a
re-read, not a re-run of the feature pipeline.

Least squares needs no pass per step: its gradient ``(G w - b) / n`` depends on
the data only through ``G = X^T X`` and ``b = X^T y``. One pass of matrix
products yields them (at most W^2 numbers, checked against
``MAX_GRAM_WIDTH``), and the steps then run on those statistics. Wider models
fall back to one pass per step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remarksift.functions.vectors import MAX_LITERAL_WEIGHTS, sparse_dot, weights_literal
from remarksift.session import reliable_checkpoint

HINGE = "hinge"
SQUARED = "squared"
DEFAULT_REG = {HINGE: 0.01, SQUARED: 0.0}

# Number of tasks up to which Spark's driver adds up the gradients of a step itself.
MAX_DIRECT_SUMS = 64

BLOCK_COLUMNS = ["labels", "weights", "slots", "sizes"]

# Widest model whose least-squares statistics (W x W numbers) are gathered in one pass.
MAX_GRAM_WIDTH = 2048

# Rows that a task multiplies at once, and cells of the product in one record batch.
GRAM_ROWS = 1000
GRAM_CELLS = 100_000


@dataclass
class LinearModel:
    """Weights of a linear model plus the loss after every step."""

    loss: str
    weights: list[float]
    trace: list[dict] = field(default_factory=list)

    def margin(self, slots: Column | str) -> Column:
        """``w.x`` for a vector given by its set slots."""
        return sparse_dot(slots, weights_literal(self.weights))

    def with_prediction(self, df: DataFrame, keys: list[str], slots: str = "slots", name: str = "prediction") -> DataFrame:
        """``df`` plus each row's prediction.

        Within ``MAX_LITERAL_WEIGHTS`` slots the weights ride in the plan as a
        literal and scoring is narrow; wider models join each row's set slots
        to a (slot, weight) table and sum per row key.
        """
        if len(self.weights) <= MAX_LITERAL_WEIGHTS:
            return df.withColumn(name, self.predict(slots))
        spark = df.sparkSession
        table = spark.createDataFrame([(j, float(w)) for j, w in enumerate(self.weights)], "_slot int, _w double")
        margins = (
            df.select(*keys, F.explode(slots).alias("_slot"))
            .join(table, "_slot")
            .groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("_slot", "_w"))).alias("_m"))
        )
        # Added up in slot order, as the literal is, so that the result never depends on the shuffle.
        m = F.coalesce(F.aggregate("_m", F.lit(0.0), lambda total, slot: total + slot["_w"]), F.lit(0.0))
        out = F.when(m > 0, 1.0).otherwise(0.0) if self.loss == HINGE else m
        return df.join(margins, keys, "left").withColumn(name, out).drop("_m")

    def predict(self, slots: Column | str) -> Column:
        """SVM: 1.0 when ``w.x > 0`` else 0.0. Least squares: the raw ``w.x``."""
        m = self.margin(slots)
        if self.loss == HINGE:
            return F.when(m > 0, 1.0).otherwise(0.0)
        return m


def compress(train: DataFrame) -> DataFrame:
    """Merge identical (label, slots) rows into one row with a ``weight`` count."""
    return train.groupBy("label", "slots").agg(F.count("*").cast("double").alias("weight"))


@dataclass(frozen=True)
class RowBlock:
    """Some training rows as arrays: label and weight per row, and each set slot with its row's position."""

    labels: np.ndarray
    weights: np.ndarray
    slots: np.ndarray
    row_of_slot: np.ndarray

    @classmethod
    def from_buffers(cls, labels: bytes, weights: bytes, slots: bytes, sizes: bytes) -> "RowBlock":
        """The rows of one ``pack_rows`` record; ``sizes`` holds the number of set slots of each row."""
        y = np.frombuffer(labels, np.float64)
        rows = np.repeat(np.arange(len(y)), np.frombuffer(sizes, np.int64))
        return cls(y, np.frombuffer(weights, np.float64), np.frombuffer(slots, np.int64), rows)

    def gradient_and_loss(self, loss: str, w: np.ndarray) -> np.ndarray:
        """Summed gradient of the unregularized loss at ``w``, followed by the summed loss."""
        margin = np.bincount(self.row_of_slot, w[self.slots], len(self.labels))
        if loss == HINGE:
            signed = 2.0 * self.labels - 1.0
            slack = 1.0 - signed * margin
            slope, row_loss = np.where(slack > 0.0, -signed, 0.0), np.maximum(slack, 0.0)
        else:
            slope = margin - self.labels
            row_loss = slope * slope
        gradient = np.bincount(self.slots, (self.weights * slope)[self.row_of_slot], len(w))
        return np.append(gradient, self.weights @ row_loss)


def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One record of raw number buffers per Arrow batch of ``label, weight, slots`` rows."""
    for batch in batches:
        label, weight, slots = (batch.column(name) for name in ("label", "weight", "slots"))
        arrays = [label, weight, slots.flatten(), slots.value_lengths()]
        types = [np.float64, np.float64, np.int64, np.int64]
        buffers = [a.to_numpy(zero_copy_only=False).astype(t).tobytes() for a, t in zip(arrays, types)]
        yield pa.RecordBatch.from_arrays([pa.array([b], pa.binary()) for b in buffers], names=BLOCK_COLUMNS)


@dataclass
class GramStatistics:
    """``G = X^T X``, ``b = X^T y``, ``y^T y`` and the row count, weighted by row multiplicity."""

    gram: np.ndarray
    xty: np.ndarray
    yty: float
    n: float


def slot_products(data: DataFrame, width: int) -> DataFrame:
    """``i, j, v``: each task's sums over its rows (0/1 vectors) of the products of two columns, ``i <= j``.

    The columns are the slots, the label (``width``) and a 1 (``width + 1``), so one matrix product holds all statistics.
    """
    side = width + 2

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((side, side))
        for batch in batches:
            for at in range(0, batch.num_rows, GRAM_ROWS):
                label, weight, slots = (batch.slice(at, GRAM_ROWS).column(name) for name in ("label", "weight", "slots"))
                rows = np.repeat(np.arange(len(label)), slots.value_lengths().to_numpy(zero_copy_only=False))
                cells = rows * side + slots.flatten().to_numpy(zero_copy_only=False)
                x = np.bincount(cells, minlength=len(label) * side).reshape(-1, side).astype(np.float64)
                x[:, width], x[:, width + 1] = label.to_numpy(zero_copy_only=False), 1.0
                product += x.T @ (x * weight.to_numpy(zero_copy_only=False)[:, None])
        # The product is symmetric, so one half of it is enough.
        i, j = np.nonzero(np.triu(product))
        for at in range(0, len(i), GRAM_CELLS):
            a, b = i[at : at + GRAM_CELLS], j[at : at + GRAM_CELLS]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(product[a, b])], names=["i", "j", "v"])

    return data.select("label", "weight", "slots").mapInArrow(multiply, "i int, j int, v double")


def gram_statistics(data: DataFrame, width: int) -> GramStatistics:
    """The statistics of all rows, from one pass over them."""
    side = width + 2
    sums = slot_products(data, width).groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    i, j, v = (sums[name].to_numpy() for name in ("i", "j", "v"))
    whole = np.zeros((side, side))
    whole[i, j] = whole[j, i] = v
    return GramStatistics(whole[:width, :width], whole[:width, width], float(whole[width, width]), float(whole[-1, -1]))


def _least_squares_from_statistics(stats: GramStatistics, width: int, iterations: int, step: float, trace: bool) -> LinearModel:
    w = np.zeros(width)
    history = []
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(1, iterations + 1):
            eta = step / math.sqrt(t)
            if stats.n > 0:
                w = w - eta * (stats.gram @ w - stats.xty) / stats.n
            if trace:
                total = float(w @ (stats.gram @ w) - 2.0 * (w @ stats.xty) + stats.yty)
                history.append(_trace_row(t, w.tolist(), total, stats.n, 0.0))
    return LinearModel(SQUARED, [float(x) for x in w], history)


def fit_gradient_descent_many(
    train: DataFrame,
    width: int,
    losses: list[str],
    iterations: int = 100,
    step: float = 1.0,
    trace: bool = False,
) -> list[LinearModel]:
    """Train one model per entry of ``losses`` on the same ``label, slots`` rows.

    Least squares within ``MAX_GRAM_WIDTH`` runs on its sufficient statistics;
    the other models step in lockstep, one shared pass per step. With ``trace``
    the mean loss after every step is recorded: each pass also yields the loss
    of the weights it starts from, so the trace costs one extra pass in total.
    """
    data = reliable_checkpoint(compress(train))
    by_statistics = {k for k, loss in enumerate(losses) if loss == SQUARED and width <= MAX_GRAM_WIDTH}
    solved: dict[int, LinearModel] = {}
    if by_statistics:
        stats = gram_statistics(data, width)
        for k in by_statistics:
            solved[k] = _least_squares_from_statistics(stats, width, iterations, step, trace)
    stepped = [k for k in range(len(losses)) if k not in by_statistics]
    if stepped:
        for k, model in zip(stepped, _descend(data, width, [losses[k] for k in stepped], iterations, step, trace)):
            solved[k] = model
    return [solved[k] for k in range(len(losses))]


def _descend(data: DataFrame, width: int, losses: list[str], iterations: int, step: float, trace: bool) -> list[LinearModel]:
    """One pass over the packed rows per step for every model in ``losses``."""
    n = data.agg(F.sum("weight")).first()[0] or 0.0
    packed = data.select("label", "weight", "slots").mapInArrow(pack_rows, ", ".join(f"{c} binary" for c in BLOCK_COLUMNS))
    blocks = packed.rdd.map(lambda r: RowBlock.from_buffers(*map(bytes, r))).persist(StorageLevel.MEMORY_AND_DISK)

    # With few tasks a second level of summing would only add a shuffle to every step.
    depth = 2 if blocks.getNumPartitions() > MAX_DIRECT_SUMS else 1

    def evaluate(ws: list[np.ndarray]) -> np.ndarray:
        zero = np.zeros((len(losses), width + 1))
        parts = blocks.map(lambda block: np.stack([block.gradient_and_loss(loss, w) for loss, w in zip(losses, ws)]))
        return parts.treeAggregate(zero, np.add, np.add, depth)

    ws = [np.zeros(width) for _ in losses]
    history: list[list[dict]] = [[] for _ in losses]
    # The pass after the last step is only needed for that step's loss.
    for t in range(1, iterations + (2 if trace else 1)):
        sums = evaluate(ws)
        if trace and t > 1:
            for rows, w, loss, s in zip(history, ws, losses, sums):
                rows.append(_trace_row(t - 1, w.tolist(), float(s[-1]), n, DEFAULT_REG[loss]))
        if t <= iterations:
            eta = step / math.sqrt(t)
            ws = [w * (1.0 - eta * DEFAULT_REG[loss]) - eta * s[:-1] / max(n, 1.0) for w, loss, s in zip(ws, losses, sums)]
    blocks.unpersist()
    return [LinearModel(loss, w.tolist(), h) for loss, w, h in zip(losses, ws, history)]


def fit_gradient_descent(
    train: DataFrame, width: int, loss: str, iterations: int = 100, step: float = 1.0, trace: bool = False
) -> LinearModel:
    """Train one model (``HINGE`` or ``SQUARED``) on ``label double, slots array<int>`` rows."""
    return fit_gradient_descent_many(train, width, [loss], iterations, step, trace)[0]


def _trace_row(step: int, w: list[float], total_loss: float, n: float, reg: float) -> dict:
    mean_loss = total_loss / n if n else float("nan")
    sq = sum(x * x for x in w)
    return {
        "step": step,
        "mean_loss": mean_loss,
        "objective": mean_loss + 0.5 * reg * sq,
        "weight_norm": math.sqrt(sq),
        "max_abs_weight": max((abs(x) for x in w), default=0.0),
    }
