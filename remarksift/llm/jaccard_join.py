"""Group documents whose sets of word shingles are similar, exactly.

Jaccard distance is a metric, but texts that share nothing are all at distance 1
from any pivot, so pivots alone cannot divide a corpus. The join therefore works
from the outside in:

1. Documents with equal sets become one node.
2. Nodes that agree in a band of min-hashes share a pivot. Nodes that pivots
   connect form a region; the bands are chosen so that a similar pair lies in one
   region with a chance of at least 1 - MISSED.
3. A region is compared set by set in blocks of bounded size, and every block
   also meets the region's own pivots.
4. In a region of several blocks, what is not connected yet meets the rest of
   the region, limited by the triangle inequality: only nodes whose distance to
   the region's pivot differs by no more than the join's radius can be similar.

A dense group of near copies is thus connected through its pivots without ever
comparing all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remarksift.llm import text_batches as tb
from remarksift.llm.components import connected_components
from remarksift.session import materialize, read_table

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
#: The chance that a pair at the very threshold shares no band.
MISSED = 1e-7
BAND_ROWS = 8
#: Nodes compared with each other in one block.
BLOCK_NODES = 512
PIVOTS = 16


def band_count(least_percent: int) -> int:
    """Bands of BAND_ROWS min-hashes that find a pair at the threshold but for a chance of MISSED."""
    return max(1, math.ceil(math.log(MISSED) / math.log(1 - min((least_percent / 100) ** BAND_ROWS, 1 - 1e-9))))


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit name of a set."""
    total = tb.mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(tb.mix(np.array([total]))[0].astype(np.int64))


def band_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One key for each band: a hash of BAND_ROWS minima of permuted shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(factors), 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(lowest, (factors[:, None] * short[None, at : at + 512]).min(axis=1), out=lowest)
    bands = lowest.reshape(-1, BAND_ROWS).astype(np.uint64)
    keys = np.arange(len(bands), dtype=np.uint64)
    for row in range(BAND_ROWS):
        keys = tb.mix(keys * np.uint64(31) + bands[:, row])
    return keys.astype(np.int64)


def _profiles(docs: DataFrame, size: int, least_percent: int) -> DataFrame:
    """Per document: its set's size, node and band keys (null node for an empty set)."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2**31, band_count(least_percent) * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in tb.groups(batch):
                sizes, nodes, keys = [], [], []
                for shingles in tb.shingle_sets(group["text"], size):
                    sizes.append(len(shingles))
                    nodes.append(node_of(shingles) if len(shingles) else None)
                    keys.append(band_keys(shingles, factors) if len(shingles) else None)
                group = group.drop_columns(["text"]).append_column("n_shingles", pa.array(sizes, pa.int64()))
                group = group.append_column("node", pa.array(nodes, pa.int64()))
                yield group.append_column("bands", pa.array(keys, pa.list_(pa.int64())))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(profile, f"doc_id {kind}, _row long, n_shingles long, node long, bands array<long>")


def _regions(profiles: DataFrame) -> DataFrame:
    """``node`` and ``component`` for all nodes that pivots connect with others."""
    banded = profiles.where("node IS NOT NULL").select("node", F.explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last")
    near = banded.join(pivots.select("band", "pivot"), "band").where("node != pivot")
    return connected_components(near.select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct())


def _region_sets(docs: DataFrame, profiles: DataFrame, regions: DataFrame, size: int) -> DataFrame:
    """The shingle set of every node in a region, computed again from one document of each."""
    rows = profiles.where("node IS NOT NULL").groupBy("node").agg(F.min("_row").alias("_row"))
    chosen = rows.join(regions, "node").select("_row", F.col("component").alias("region"), "node")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in tb.groups(batch):
                found = list(tb.shingle_sets(group["text"], size))
                right = pa.array([len(x) > 0 and node_of(x) == node for x, node in zip(found, group["node"].to_pylist())], pa.bool_())
                group = group.select(["region", "node"]).append_column("shingles", pa.array([x.tobytes() for x in found], pa.binary()))
                yield group.filter(right)

    texts = docs.select("_row", "text").join(chosen, "_row").select("region", "node", "text")
    return texts.mapInArrow(sets, "region long, node long, shingles binary")


def similar(left: list[np.ndarray], right: list[np.ndarray], least_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which left and right sets are similar, and all their Jaccard similarities."""
    values = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    distinct, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    column, owner = number[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(left), len(right)), dtype=np.float64)
    width = 4096
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        held = np.zeros((len(left) + len(right), width), dtype=np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        common += held[: len(left)] @ held[len(left) :].T
    sizes = np.array([len(x) for x in left], float)[:, None] + np.array([len(x) for x in right], float)[None, :]
    return 100 * common >= least_percent * (sizes - common), common / (sizes - common)


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _unique(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    nodes, at = np.unique(table["node"].to_numpy(), return_index=True)
    packed = table["shingles"].combine_chunks()
    return nodes, [np.frombuffer(packed[i].as_buffer(), np.uint64) for i in at.tolist()]


def _forest(alike: np.ndarray, nodes: np.ndarray) -> pa.Table:
    """Links that connect the same nodes as the symmetric matrix ``alike``, one fewer than each group has members."""
    open_, a, b = np.ones(len(nodes), dtype=bool), [], []
    for root in range(len(nodes)):
        if not open_[root]:
            continue
        open_[root], reached = False, np.array([root])
        while len(reached):
            reached = np.flatnonzero(alike[reached].any(axis=0) & open_)
            open_[reached] = False
            a.append(np.full(len(reached), nodes[root]))
            b.append(nodes[reached])
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
    return pa.Table.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], schema=_LINKS)


def _links_in_regions(sets: DataFrame, least_percent: int) -> DataFrame:
    """Links that connect all similar nodes, directly or through others; each block gives a forest, not all its pairs."""

    def in_block(table: pa.Table) -> pa.Table:
        nodes, found = _unique(table)
        return _forest(similar(found, found, least_percent)[0], nodes)

    sizes = sets.groupBy("region").agg(F.countDistinct("node").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK_NODES).cast("int")
    sized = sets.join(sizes.select("region", blocks.alias("blocks")), "region")
    sized = materialize(sized.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")), "region_sets")
    several = sized.where("blocks > 1")
    first = F.row_number().over(Window.partitionBy("region").orderBy(F.xxhash64("node", F.lit(1)), "node"))
    pivots = materialize(several.withColumn("rank", first).where(F.col("rank") <= PIVOTS), "region_pivots")
    visiting = pivots.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["region", "block", "node", "shingles"]
    links = sized.select(columns).unionByName(visiting.select(columns)).groupBy("region", "block").applyInArrow(in_block, "a long, b long")
    links = materialize(links, "links")
    if pivots.isEmpty():
        return links
    return links.unionByName(_links_of_rest(several, pivots.where("rank = 1"), links, least_percent))


def _links_of_rest(several: DataFrame, pivots: DataFrame, links: DataFrame, least_percent: int) -> DataFrame:
    """Links of the nodes outside their region's largest component, within rings around its pivot."""
    radius = 1 - least_percent / 100

    def ring(table: pa.Table, pivot: pa.Table) -> pa.Table:
        _, centre = _unique(pivot)
        packed = table["shingles"].combine_chunks()
        own = [np.frombuffer(x.as_buffer(), np.uint64) for x in packed]
        _, near = similar(own, centre, least_percent)
        rings = np.floor((1 - near[:, 0]) / radius).astype(np.int32) if radius else np.zeros(len(own), np.int32)
        return table.append_column("ring", pa.array(rings))

    columns = "region long, block int, node long, shingles binary"
    centres = pivots.select("region", "blocks", "node", "shingles").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = (
        several.select("region", "block", "node", "shingles")
        .groupBy("region", "block")
        .cogroup(centres.select("region", "block", "node", "shingles").groupBy("region", "block"))
        .applyInArrow(ring, columns + ", ring int")
    )
    found = connected_components(links)
    placed = placed.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = materialize(placed, "region_rings")
    counts = placed.groupBy("region", "component").agg(F.countDistinct("node").alias("n"))
    main = counts.groupBy("region").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    rest = placed.join(main, "region").where("component != main").drop("main")
    rest = rest.withColumn("part", F.pmod(F.xxhash64("node", F.lit(2)), F.lit(1 << 20)))
    parts = rest.groupBy("region").agg(F.ceil(F.countDistinct("node") / BLOCK_NODES).cast("int").alias("parts"))
    rest = rest.join(parts, "region").withColumn("part", F.pmod("part", "parts").cast("int"))
    rest = rest.withColumn("ring", F.explode(F.array(*[F.col("ring") + d for d in (-1, 0, 1)])))
    blocks = placed.select("region", "ring", "block").distinct()
    asking = materialize(rest.drop("block").join(blocks, ["region", "ring"]), "region_rest")
    asked = placed.join(parts, "region").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def across(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _LINKS.empty_table()
        (a_nodes, a_sets), (b_nodes, b_sets) = _unique(left), _unique(right)
        both = np.zeros((len(a_nodes) + len(b_nodes),) * 2, dtype=bool)
        both[: len(a_nodes), len(a_nodes) :] = similar(a_sets, b_sets, least_percent)[0]
        return _forest(both | both.T, np.concatenate([a_nodes, b_nodes]))

    keys = ["region", "ring", "block", "part"]
    left, right = (x.select(*keys, "node", "shingles").groupBy(keys) for x in (asking, asked))
    return left.cogroup(right).applyInArrow(across, "a long, b long")


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest doc_id that links reach from it.

    Two documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``least_percent`` in a hundred. Words are runs without
    ASCII white space, A-Z lower-cased; a text with fewer words is one shingle, one
    without words links with nothing. Only ``doc_id`` and ``text`` are read. A null
    doc_id never names a group unless the group has no other.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row"))
    profiles = materialize(_profiles(docs.select("doc_id", "_row", "text"), size, least_percent), "shingle_profiles")
    sets = _region_sets(docs, profiles, _regions(profiles), size)
    components = connected_components(_links_in_regions(sets, least_percent))
    nodes = profiles.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    nodes = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(nodes.join(names, "component").select("node", "component", "component_id"), "node_components")
    rows = profiles.select("doc_id", "_row", "n_shingles", "node").join(named, "node", "left")
    component_id = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "_row", "n_shingles", "component", component_id.alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, size: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``docs``, all columns kept, with only the smallest doc_id of every group of similar texts.

    Rows that repeat each other completely count as one. Texts without words all stay.
    """
    groups = similar_groups(docs, size, least_percent)
    first = groups.where("component IS NOT NULL").groupBy("component").agg(F.min(F.struct("doc_id", "_row")).alias("first"))
    kept = first.select(F.col("first._row").alias("_row")).unionByName(groups.where("component IS NULL").select("_row")).distinct()
    marked = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    return marked.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their group of texts that share 85 % of their four-word shingles."""
    groups = similar_groups(read_table(spark, tables_dir, "documents"), size=4, least_percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")
