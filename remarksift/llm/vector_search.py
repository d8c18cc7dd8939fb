"""Nearest neighbours of many query vectors, with early abandoning of far candidates.

Vectors are dealt into lists around centroids, and a query scans its nearest
lists. All vectors are rotated at random, so the distance over the first few
columns already estimates the whole one. A list is scanned in blocks of columns,
and after each block a hypothesis test drops the candidates whose partial distance
is too large for them to be among the nearest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remarksift.session import materialize, read_table

NEAREST = 10
#: Share of the sample's true neighbours that the probed lists must hold.
RECALL = 0.97
#: Distinct vectors that the centroids are fitted on; every vector is indexed.
MAX_FITTED = 20_000
MAX_LISTS = 1024
#: Vectors and queries that meet in one task; longer lists are split.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024
COLUMNS = 16
#: Candidates are dropped when a true neighbour would look that far only with a chance of about exp(-SURE ** 2 / 2).
SURE = 3.0


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same in every run."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((width, width)))[0]


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centroids of the sample by Lloyd's rounds; an empty list keeps its centroid."""
    centroids = sample[np.random.default_rng(5).permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        own = nearest_lists(sample, centroids, 1)[:, 0]
        sums, counts = np.zeros_like(centroids), np.bincount(own, minlength=len(centroids))
        np.add.at(sums, own, sample)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def probes_needed(sample: np.ndarray, centroids: np.ndarray, count: int, recall: float) -> int:
    """Lists that a query must probe so that they hold ``recall`` of its ``count`` nearest vectors.

    Measured with up to 256 of the sample's vectors as queries against the whole
    sample. Clustered vectors need a few lists, vectors without structure most.
    """
    own, lengths, ranks = nearest_lists(sample, centroids, 1)[:, 0], (sample**2).sum(axis=1), []
    for at in range(0, len(sample), -(-len(sample) // 256)):
        far = lengths - 2 * sample @ sample[at]
        far[at] = np.inf
        near = np.argpartition(far, min(count, len(sample)) - 1)[:count]
        order = np.argsort((centroids**2).sum(axis=1) - 2 * centroids @ sample[at])
        ranks.append(np.argsort(order)[own[near]] + 1)
    return int(math.ceil(np.quantile(np.concatenate(ranks), recall)))


def nearest_lists(vectors: np.ndarray, centroids: np.ndarray, probes: int) -> np.ndarray:
    """The numbers of each vector's nearest centroids, in no order."""
    far = (centroids**2).sum(axis=1)[None, :] - 2 * vectors @ centroids.T
    return np.argpartition(far, min(probes, len(centroids)) - 1, axis=1)[:, :probes]


def scan(query: np.ndarray, columns: list[np.ndarray], count: int) -> np.ndarray:
    """Positions of all candidates that may be among the ``count`` nearest.

    ``columns`` holds the rotated candidates as blocks of columns (column, candidate).
    The first candidates are measured in full and set the distance to beat.
    """
    width, size = len(query), columns[0].shape[1]
    first = min(size, max(4 * count, 64))
    kept, distances, at = np.zeros(0, int), np.zeros(0), 0
    while at < size:
        stop = first if at == 0 else min(size, at + 1024)
        beat = np.partition(distances, count - 1)[count - 1] if len(distances) >= count else math.inf
        alive, partial, seen = np.arange(at, stop), np.zeros(stop - at), 0
        for block in columns:
            part = query[seen : seen + len(block)]
            partial = partial + ((block[:, alive] - part[:, None]) ** 2).sum(axis=0)
            seen += len(block)
            slack = (1 + SURE / math.sqrt(seen)) ** 2 * seen / width if seen < width else 1 + 1e-9
            near = partial <= beat * slack + 1e-12
            alive, partial = alive[near], partial[near]
        kept, distances, at = np.concatenate([kept, alive]), np.concatenate([distances, partial]), stop
    if len(distances) > count:
        kept = kept[distances <= np.partition(distances, count - 1)[count - 1] * (1 + 1e-9) + 1e-12]
    return kept


def _matrix(vectors: pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared.

    Left out are rows without id, vectors that are null, empty or zero or hold a
    null or non-finite component, and those whose length is not the most common one.
    """
    found = vectors.select("vec_id", "embedding").where("vec_id IS NOT NULL AND size(embedding) > 0")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = found.where(~bad & F.exists("embedding", lambda x: x != 0))
    width = found.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return found.where(F.size("embedding") == (width["width"] if width else 0))


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, count: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """Each query's nearest other vectors: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Queries are the usable rows of ``vectors`` (``vec_id``, ``embedding``) for which
    ``is_query`` holds. The score is the Euclidean distance of the original vectors
    in double precision; ties go to the smaller id. Rows that repeat id and vector
    count once. The lists probed hold about ``recall`` of all true neighbours, as
    measured on a sample. Equal vectors are searched and indexed once: of their ids only the
    ``count`` + 1 smallest can ever be an answer.
    """
    spark = vectors.sparkSession
    usable = materialize(usable_vectors(vectors).distinct(), "vectors")
    order = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first = usable.withColumn("n", order).where(F.col("n") <= count + 1)
    base = materialize(first.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "distinct_vectors")
    queries = usable.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
    asked = materialize(queries.join(base, "embedding").select("query_id", F.col("ids")[0].alias("code"), "embedding"), "query_vectors")

    sample = base.select("embedding").orderBy(F.xxhash64("embedding")).limit(MAX_FITTED).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = _matrix(sample["embedding"])
    turn = rotation(sample.shape[1])
    lists = min(MAX_LISTS, math.ceil(math.sqrt(base.count()) / 4), len(sample))
    centroids = fit_centroids(sample @ turn, lists)
    probes = probes_needed(sample @ turn, centroids, count, recall)
    shared = spark.sparkContext.broadcast((turn, centroids))

    def place(probes: int):
        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            turn, centroids = shared.value
            for batch in batches:
                if batch.num_rows:
                    near = nearest_lists(_matrix(batch["embedding"]) @ turn, centroids, probes)
                    yield batch.append_column("lists", pa.array(near.tolist(), pa.list_(pa.int32())))

        return placed

    kind = usable.schema["embedding"].dataType.simpleString()
    indexed = base.mapInArrow(place(1), f"embedding {kind}, ids array<long>, lists array<int>")
    indexed = materialize(indexed.select(F.col("lists")[0].alias("list"), "ids", "embedding"), "vector_lists")
    probing = asked.select("code", "embedding").dropDuplicates(["code"])
    probing = probing.mapInArrow(place(probes), f"code long, embedding {kind}, lists array<int>")
    probing = materialize(probing.select(F.explode("lists").alias("list"), "code", "embedding"), "vector_probes")

    blocks = indexed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    parts = probing.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("parts"))
    sizes = F.broadcast(blocks.join(parts, "list"))  # one row for each of at most MAX_LISTS lists
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = indexed.join(sizes, "list").withColumn("block", F.pmod(F.xxhash64("embedding"), "blocks").cast("int")).withColumn("part", every("parts"))
    right = probing.join(sizes, "list").withColumn("part", F.pmod(F.xxhash64("code"), "parts").cast("int")).withColumn("block", every("blocks"))
    found_schema = pa.schema([("code", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        if not candidates.num_rows or not queries.num_rows:
            return found_schema.empty_table()
        turn, _ = shared.value
        plain, asked = _matrix(candidates["embedding"]), _matrix(queries["embedding"])
        turned = np.ascontiguousarray((plain @ turn).T)
        columns = [turned[at : at + COLUMNS] for at in range(0, len(turned), COLUMNS)]
        ids, codes, vec_ids, scored = candidates["ids"].to_pylist(), [], [], []
        for code, query, turned_query in zip(queries["code"].to_pylist(), asked, asked @ turn):
            near = scan(turned_query, columns, count + 1)
            scores = np.sqrt(((plain[near] - query) ** 2).sum(axis=1)).tolist()
            best = sorted((score, vec_id) for score, at in zip(scores, near.tolist()) for vec_id in ids[at])[: count + 1]
            codes += [code] * len(best)
            vec_ids += [vec_id for _, vec_id in best]
            scored += [score for score, _ in best]
        return pa.Table.from_pydict({"code": codes, "vec_id": vec_ids, "score": scored}, found_schema)

    keys = ["list", "block", "part"]
    found = (
        left.select(*keys, "ids", "embedding").groupBy(keys)
        .cogroup(right.select(*keys, "code", "embedding").groupBy(keys))
        .applyInArrow(search, "code long, vec_id long, score double")
    )
    nearest_first = F.row_number().over(Window.partitionBy("code").orderBy("score", "vec_id"))
    found = found.withColumn("n", nearest_first).where(F.col("n") <= count + 1).drop("n")
    answers = asked.select("query_id", "code").join(found, "code").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
