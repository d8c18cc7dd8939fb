"""Cluster vectors around centroids, looking at most of them only through small approximations.

Every vector is kept beside an approximation: one cell of a few bits for each
dimension. A table for each round tells how near and how far a centroid can be from
any cell, so sums over an approximation give an interval for the vector's distance
to every centroid. Where one centroid is surely the nearest, the vector itself is not read;
it is fetched only where the intervals overlap or where it changes its cluster.

A round is one pass without a shuffle of vectors. It works out each vector's old
and new cluster from the old and new centroids, so there is no state to lose, and
returns how the clusters' sums change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarksift.session import materialize, read_table

CLUSTERS, ROUNDS, WIDTH = 8, 10, 64
#: Components are multiplied by this and rounded down, so that all sums are exact.
SCALE = 1024
#: Larger components count as this, so that squared distances fit in 64 bits.
LARGEST = 2**26 - 1
CELL_BITS = 7
#: Vectors handled at once inside a task.
BLOCK = 4096


def whole_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """``vec_id`` and ``values``, the components as whole numbers, of all usable vectors."""
    usable = (F.size("embedding") == width) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return vectors.where(usable).select("vec_id", whole.alias("values"))


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cell_bounds(vectors: DataFrame, width: int, bits: int) -> np.ndarray:
    """Per dimension the least value of every cell, and one more than the largest value of all.

    Inner bounds are evenly spaced within 2.5 standard deviations of the mean, so a
    few extreme values don't widen all cells.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, squares = 0, np.zeros(width), np.zeros(width)
        low, high = np.full(width, LARGEST), np.full(width, -LARGEST)
        for batch in batches:
            values = _matrix(batch["values"], width)
            n, total, squares = n + len(values), total + values.sum(axis=0), squares + (values.astype(float) ** 2).sum(axis=0)
            low, high = np.minimum(low, values.min(axis=0, initial=LARGEST)), np.maximum(high, values.max(axis=0, initial=-LARGEST))
        if n:
            counts = np.full(width, float(n))
            columns = [np.arange(width), counts, total, squares, low.astype(np.int64), high.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["at", "n", "total", "squares", "low", "high"])

    parts = vectors.select("values").mapInArrow(measure, "at long, n double, total double, squares double, low long, high long")
    sums = [F.sum(name).alias(name) for name in ("n", "total", "squares")]
    rows = parts.groupBy("at").agg(*sums, F.min("low").alias("low"), F.max("high").alias("high")).orderBy("at").collect()
    if not rows:
        return np.zeros((width, 2**bits + 1), np.int64)
    n, total, squares, low, high = (np.array([r[name] for r in rows]) for name in ("n", "total", "squares", "low", "high"))
    mean = total / n
    spread = 2.5 * np.sqrt(np.maximum(squares / n - mean**2, 0))
    inner = np.floor(np.linspace(mean - spread, mean + spread, 2**bits + 1, axis=1)[:, 1:-1]).astype(np.int64)
    return np.column_stack([low, np.clip(inner, low[:, None], high[:, None] + 1), high + 1])


def to_cells(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of the cell that each component lies in."""
    cells = [np.searchsorted(bounds[at, 1:-1], values[:, at], side="right") for at in range(values.shape[1])]
    return np.column_stack(cells).astype(np.uint8)


def pack(cells: np.ndarray, bits: int) -> np.ndarray:
    """Cells as a row of bytes for each vector, ``bits`` bits a cell."""
    return np.packbits(np.unpackbits(cells[:, :, None], axis=2)[:, :, 8 - bits :].reshape(len(cells), cells.shape[1] * bits), axis=1)


def unpack(packed: np.ndarray, width: int, bits: int) -> np.ndarray:
    """The cells that :func:`pack` was given."""
    planes = np.unpackbits(packed, axis=1, count=width * bits).reshape(len(packed), width, bits)
    return np.packbits(np.pad(planes, ((0, 0), (0, 0), (8 - bits, 0))), axis=2)[:, :, 0]


class DistanceTables:
    """For some centroids, the least and greatest squared distance to every cell of every dimension.

    All distances are less the vector's squared distance to the middle of the
    centroids. That part is the same for all of them, so it decides nothing, and
    leaving it out keeps the intervals narrow where centroids lie close together.
    """

    def __init__(self, centroids: np.ndarray, bounds: np.ndarray) -> None:
        self.centroids = centroids
        middle = centroids.sum(axis=0) // max(1, len(centroids))
        off = (centroids - middle).T[:, None, :]
        first, last = (x - middle[:, None] for x in (bounds[:, :-1], bounds[:, 1:] - 1))
        ends = [off**2 - 2 * x[:, :, None] * off for x in (first, last)]
        self.cells = bounds.shape[1] - 1
        self.least, self.greatest = (choose(*ends).reshape(len(bounds) * self.cells, len(centroids)) for choose in (np.minimum, np.maximum))

    def nearest(self, cells: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, int]:
        """Each vector's nearest centroid, ties to the first, and how many vectors had to be fetched for it."""
        at = cells + np.arange(cells.shape[1]) * self.cells
        least, greatest = self.least[at].sum(axis=1), self.greatest[at].sum(axis=1)
        possible = least <= greatest.min(axis=1)[:, None]
        cluster = possible.argmax(axis=1)
        unsure = np.flatnonzero(possible.sum(axis=1) > 1)
        if len(unsure):
            fetched = values[unsure].astype(np.int64)
            distances = np.stack([((fetched - centroid) ** 2).sum(axis=1) for centroid in self.centroids], axis=1)
            cluster[unsure] = distances.argmin(axis=1)
        return cluster, len(unsure)


def _blocks(batches: Iterator[pa.RecordBatch], width: int, bits: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            block = batch.slice(at, BLOCK)
            packed = np.frombuffer(b"".join(block["cells"].to_pylist()), np.uint8).reshape(block.num_rows, -1)
            yield block, unpack(packed, width, bits), _matrix(block["values"], width)


def _changes(vectors: DataFrame, bounds: np.ndarray, old: np.ndarray | None, new: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """How every cluster's count and sums change when ``new`` centroids follow ``old`` ones."""
    width, clusters = len(bounds), len(new)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after, before = DistanceTables(new, bounds), None if old is None else DistanceTables(old, bounds)
        change = np.zeros((clusters, width + 1), np.int64)
        for _, cells, values in _blocks(batches, width, bits):
            joins, _ = after.nearest(cells, values)
            leaves = before.nearest(cells, values)[0] if before else np.full(len(joins), -1)
            moved = np.flatnonzero(joins != leaves)
            fetched = np.column_stack([np.ones(len(moved), np.int64), values[moved]])
            for cluster in range(clusters):
                change[cluster] += fetched[joins[moved] == cluster].sum(axis=0) - fetched[leaves[moved] == cluster].sum(axis=0)
        at = np.flatnonzero(change)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(change.ravel()[at])], ["at", "change"])

    parts = vectors.select("cells", "values").mapInArrow(count, "at long, change long")
    total = np.zeros(clusters * (width + 1), dtype=object)
    for row in parts.groupBy("at").agg(F.sum(F.col("change").cast("decimal(38,0)")).alias("change")).collect():
        total[row["at"]] = int(row["change"])
    total = total.reshape(clusters, width + 1)
    return total[:, 0], total[:, 1:]


def first_centroids(vectors: DataFrame, clusters: int, width: int) -> np.ndarray:
    """The vectors whose ids have the smallest digests, in that order; ids that repeat go by their values."""
    digest = F.sha2(F.concat(F.lit("3:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    rows = vectors.select(digest.alias("digest"), "values").orderBy("digest", "values").limit(clusters).collect()
    return np.array([r["values"] for r in rows], np.int64).reshape(len(rows), width)


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, bits: int = CELL_BITS
) -> tuple[DataFrame, np.ndarray]:
    """Every usable vector's ``cluster`` and squared ``distance`` to its centroid, and all centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read. Vectors
    of another length than ``width`` and those with a null or non-finite component
    are left out; repeated rows count each time. Components are multiplied by 1024
    and rounded down, and beyond 2**26 they count as that. ``clusters`` vectors, or
    all if there are fewer, are the first centroids. Each round gives all vectors to
    the nearest one (ties to the first) and moves it to their mean, rounded down; a
    centroid without vectors stays.
    """
    whole = whole_vectors(vectors, width)
    bounds = cell_bounds(whole, width, bits)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pack(to_cells(_matrix(batch["values"], width), bounds), bits)
            yield batch.append_column("cells", pa.array([row.tobytes() for row in packed], pa.binary()))

    kind = vectors.schema["vec_id"].dataType.simpleString()
    stored = materialize(whole.mapInArrow(approximate, f"vec_id {kind}, values array<int>, cells binary"), "vector_cells")
    old, new = None, first_centroids(stored, clusters, width)
    counts, sums = np.zeros(len(new), object), np.zeros((len(new), width), object)
    for _ in range(rounds if len(new) else 0):
        if old is not None and np.array_equal(old, new):
            break
        changes = _changes(stored, bounds, old, new, bits)
        counts, sums, old, new = counts + changes[0], sums + changes[1], new, new.copy()
        for at in np.flatnonzero(counts > 0):
            new[at] = [total // counts[at] for total in sums[at]]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = DistanceTables(new, bounds)
        for block, cells, values in _blocks(batches, width, bits):
            cluster, _ = tables.nearest(cells, values)
            distance = ((values - new[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [block["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    return stored.mapInArrow(place, f"vec_id {kind}, cluster int, distance long"), new


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster with the squared distances summed over the cluster and over all."""
    placed, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    placed = materialize(placed, "vector_clusters")
    inertia = {r["cluster"]: r["sum"] for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    rows = [(k, min(int(v), 2**63 - 1), min(int(sum(inertia.values())), 2**63 - 1), ",".join(map(str, centroids[k]))) for k, v in inertia.items()]
    summary = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    summary = summary.withColumn("centroid_sha256", F.sha2(F.col("centroid").cast("binary"), 256)).drop("centroid")
    return placed.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
