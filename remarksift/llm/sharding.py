"""Split documents into shards of near-equal size that keep equal texts together.

Texts are hashed into a fixed number of ordered cells, so the cells' total sizes
are a bounded summary of any corpus. The smallest shard capacity for which a
greedy fill of the ordered cells needs no more than the wanted shards is found by
binary search, and the shards are cut there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarksift.llm.running_totals import with_running_total
from remarksift.session import materialize, read_table

CELLS = 1 << 14
SHARDS = 40
#: Bytes that a document takes in a shard besides its text.
ROW_OVERHEAD = 16

#: One row: sizes (array of each cell's bytes, in cell order), total. Cells larger than an even
#: share of what is left take a shard for themselves; the others are cut at the smallest capacity.
#: Each LATERAL VIEW computes its value once for the steps that follow.
SHARD_CUTS_SQL = """
WITH cut AS (
  SELECT large, begins
  FROM {cells}
  LATERAL VIEW explode(array(aggregate(
      slice(array_sort(transform(sizes, (s, i) -> struct(-s AS less, i AS cell))), 1, {shards} - 1),
      struct(total AS rest, {shards} AS free, CAST(array() AS array<int>) AS alone),
      (a, x) -> if(-x.less * a.free > a.rest AND a.free > 1,
                   struct(a.rest + x.less AS rest, a.free - 1 AS free, concat(a.alone, array(x.cell)) AS alone),
                   struct(a.rest AS rest, a.free AS free, a.alone AS alone))))) AS large
  LATERAL VIEW explode(array(transform(sizes, (s, i) -> if(array_contains(large.alone, i), 0L, s)))) AS others
  LATERAL VIEW explode(array(aggregate(
      sequence(1, 64),
      struct(greatest(array_max(others), (large.rest + large.free - 1) div large.free) AS low,
             greatest(large.rest, 1L) AS high),
      (b, step) -> if(b.low >= b.high, b,
        if(aggregate(others, struct(1 AS used, 0L AS filled),
             (f, s) -> if(f.filled + s > (b.low + b.high) div 2,
                          struct(f.used + 1 AS used, s AS filled),
                          struct(f.used AS used, f.filled + s AS filled)),
             f -> f.used) <= large.free,
           struct(b.low AS low, (b.low + b.high) div 2 AS high),
           struct((b.low + b.high) div 2 + 1 AS low, b.high AS high))),
      b -> b.high))) AS capacity
  -- Filling from the end gives, for each shard, the first cell at which it may begin.
  LATERAL VIEW explode(array(aggregate(
      reverse(transform(others, (s, i) -> struct(s AS size, i AS cell))),
      struct(0L AS filled, CAST(array() AS array<int>) AS begins),
      (f, x) -> if(f.filled + x.size > capacity,
                   struct(x.size AS filled, concat(f.begins, array(x.cell + 1)) AS begins),
                   struct(f.filled + x.size AS filled, f.begins AS begins)),
      f -> reverse(concat(f.begins, array_repeat(0, large.free - 1 - size(f.begins))))))) AS may_begin
  LATERAL VIEW explode(array(aggregate(
      transform(others, (s, i) -> struct(s AS size, i AS cell)),
      struct(0L AS filled, 0L AS before, CAST(array() AS array<int>) AS begins),
      (f, x) -> if(size(f.begins) < large.free - 1 AND x.size > 0 AND (f.filled + x.size > capacity
                   OR (x.cell >= may_begin[size(f.begins)] AND f.filled > 0
                       AND (2 * f.before + x.size) * large.free > 2 * large.rest * (size(f.begins) + 1))),
                   struct(x.size AS filled, f.before + x.size AS before, concat(f.begins, array(x.cell)) AS begins),
                   struct(f.filled + x.size AS filled, f.before + x.size AS before, f.begins AS begins)),
      f -> f.begins))) AS begins
)
SELECT cell, CAST(if(array_contains(large.alone, cell), large.free + array_position(large.alone, cell) - 1,
                     size(filter(begins, b -> b <= cell))) AS INT) AS shard
FROM cut LATERAL VIEW explode(sequence(0, {last_cell})) AS cell
"""


def shard_of_cells(cells: DataFrame, shards: int) -> DataFrame:
    """Assign every cell to a shard so that the fullest shard is as small as can be.

    ``cells`` has the columns cell (0 to CELLS - 1) and size; missing cells are
    empty. Neighbouring cells share a shard, except that a cell larger than an
    even share gets one of its own. Returns cell and shard, CELLS rows.
    """
    every = cells.sparkSession.range(0, CELLS, 1, 1).select(F.col("id").cast("int").alias("cell"))
    sized = every.join(cells, "cell", "left").select("cell", F.coalesce("size", F.lit(0).cast("long")).alias("size"))
    in_order = sized.agg(F.array_sort(F.collect_list(F.struct("cell", "size"))).alias("cells"), F.sum("size").alias("total"))
    summary = in_order.select(F.col("cells.size").alias("sizes"), "total")
    return cells.sparkSession.sql(SHARD_CUTS_SQL, cells=summary, shards=shards, last_cell=CELLS - 1)


def _cell() -> F.Column:
    return F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(CELLS)).cast("int")


def _size() -> F.Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD


def shard_documents(docs: DataFrame, shards: int = SHARDS, order: tuple[str, ...] = ()) -> DataFrame:
    """Each document's shard and its gapless position there.

    Only ``doc_id``, ``text`` and the columns of ``order`` are read. A null text counts as empty. Equal texts
    always share a shard, so a text whose copies outweigh an even share fills one
    shard alone. Positions follow the columns of ``order`` within a shard, or a hash
    order without them; rows that repeat each other completely get different positions.
    """
    slim = docs.select(
        "doc_id",
        _size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        _cell().alias("cell"),
        *order,
    )
    key = [*order, "doc_id", "text_crc32"]
    if order:
        # The stored partition number cuts the order into ranges, so no task holds a whole shard.
        slim = slim.repartitionByRange(*key).withColumn("range", F.spark_partition_id())
    slim = materialize(slim, "shard_sizes")
    cells = shard_of_cells(slim.groupBy("cell").agg(F.sum("size").alias("size")), shards)
    placed = slim.join(F.broadcast(cells), "cell").drop("cell")
    one = F.lit(1).cast("long")
    return with_running_total(placed, "shard", one, "slot", key, part="range" if order else None).drop("range", *order)


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write whole documents as Parquet, one folder ``shard=N`` for each shard."""
    sizes = docs.select(_cell().alias("cell"), _size().alias("size")).groupBy("cell").agg(F.sum("size").alias("size"))
    cells = shard_of_cells(sizes, shards).withColumnRenamed("cell", "_cell")
    placed = docs.drop("shard").withColumn("_cell", _cell()).join(F.broadcast(cells), "_cell").drop("_cell")
    placed.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, equal texts together."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
