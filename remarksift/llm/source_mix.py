"""Interleave documents of several sources so that every prefix follows target weights.

Each source's documents form a row of turns of equal bytes. Sources are the leaves
of a binary tree, and each fork shares its places out to its two sides in
proportion to their exact weights, rounded to the nearest whole place. So the place
of any turn follows by formula from its number and the forks above its source, for
any number of sources and without an end. Light sides are joined first, which keeps
the sum of all roundings on a source's way below three turns; with turns of a third
of a block, every source stays within one block of its ideal share at any point.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarksift.llm.running_totals import with_running_total
from remarksift.session import materialize, read_table

BLOCK_BYTES = 1 << 18
TURNS_PER_BLOCK = 3
#: Weights are whole multiples of this part of their sum.
WEIGHT_UNITS = 1 << 50
#: Sources whose forks are found together; only the sums of such groups meet in one place.
GROUP_SOURCES = 1 << 10
#: Turns of a source that meet in one task at least when their places are computed.
STRETCH_TURNS = 1 << 10
FORKS = "array<struct<own: bigint, whole: bigint, shift: bigint>>"


def forks_above(weights: list[int]) -> list[list[tuple[int, int, int]]]:
    """For each weight the forks from its leaf up to the root, the two lightest sides joined first.

    A fork is (own side's weight, both sides' weight, shift): of the first k places of
    the fork, the side gets floor((k * own + shift) / whole), which is k * own / whole
    rounded to the nearest number. The two sides' shifts make them add up to k.
    """
    sides = [(weight, leaf) for leaf, weight in enumerate(weights)]
    heapq.heapify(sides)
    above: dict[int, tuple[int, tuple[int, int, int]]] = {}
    for fork in range(len(weights), 2 * len(weights) - 1):
        (a, left), (b, right) = heapq.heappop(sides), heapq.heappop(sides)
        whole = a + b
        above[left] = fork, (a, whole, whole // 2)
        above[right] = fork, (b, whole, whole - 1 - whole // 2)
        heapq.heappush(sides, (whole, fork))
    found = []
    for side in range(len(weights)):
        found.append([])
        while side in above:
            side, step = above[side]
            found[-1].append(step)
    return found


def source_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """``source`` and ``weight``: each source's bytes to the given power, which lifts small sources."""
    total = F.greatest(F.coalesce(F.sum(_size(docs)), F.lit(0)), F.lit(1))
    return docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.pow(total, F.lit(power)).alias("weight"))


def _size(docs: DataFrame) -> F.Column:
    return F.col("mix_bytes") if "mix_bytes" in docs.columns else F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def source_forks(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """``sizes`` (_source, _bytes) with ``_forks``, all forks from each source up to the root.

    Sources without a weight share the smallest one. One number for each
    GROUP_SOURCES sources reaches Spark's driver.
    """
    spark = sizes.sparkSession
    known = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("_weight"))
    found = materialize(sizes.join(known, "_source", "left"), "mix_weights")
    n, unknown, least = found.agg(F.count("*"), F.count_if(F.isnull("_weight")), F.min("_weight")).first()
    weight = F.coalesce("_weight", F.lit((least or 1.0) / max(unknown, 1)))
    total = found.agg(F.sum(weight)).first()[0] or 1.0
    units = F.greatest(F.round(weight / total * WEIGHT_UNITS).cast("long"), F.lit(1).cast("long"))
    group = F.pmod(F.xxhash64("_source"), F.lit(-(-n // GROUP_SOURCES) or 1))
    found = found.select("_source", "_bytes", units.alias("_units"), group.alias("_group"))

    sums = found.groupBy("_group").agg(F.sum("_units").alias("units")).orderBy("_group").collect()
    upper = [(row["_group"], forks) for row, forks in zip(sums, forks_above([row["units"] for row in sums]))]
    upper = spark.createDataFrame(upper, f"_group bigint, _upper {FORKS}")
    members = found.groupBy("_group").agg(F.array_sort(F.collect_list(F.struct("_source", "_units", "_bytes"))).alias("_members"))
    lower = F.udf(lambda units: forks_above(units), f"array<{FORKS}>")(F.col("_members._units"))
    members = members.join(upper, "_group").select("_upper", F.explode(F.arrays_zip("_members", lower.alias("_lower"))).alias("_one"))
    return members.select("_one._members._source", "_one._members._bytes", F.concat("_one._lower", "_upper").alias("_forks"))


def _place(turn: F.Column, forks: F.Column) -> F.Column:
    """The place of a source's turn: at every fork, the first place by which its side got that many."""
    wide = lambda x: x.cast("decimal(19,0)")

    def up(at: F.Column, fork: F.Column) -> F.Column:
        least = wide(at + 1) * wide(fork["whole"]) - wide(fork["shift"])
        return F.call_function("div", least + wide(fork["own"]) - 1, wide(fork["own"])) - 1

    return F.aggregate(forks, turn, up)


def mix_sources(docs: DataFrame, weights: DataFrame | dict[str, float], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``mix_slot`` and ``mix_offset``: read in this order, sources follow their weights.

    ``weights`` has one row (source, weight) for each source, or is a dict of them.
    Every document is kept: when a source runs out, the others go on in their order.
    A document belongs to the turn in which its first byte falls. A null source is
    one source with the name ''; sources without a weight share the smallest one.
    Input columns with the two names are replaced; ``doc_id``, ``source`` and
    ``text`` are read, and only ``mix_bytes`` instead of ``text`` where it exists.
    """
    if isinstance(weights, dict):
        weights = docs.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
    turn_bytes = max(1, block_bytes // TURNS_PER_BLOCK)
    stretch = turn_bytes * STRETCH_TURNS
    rows = docs.drop("mix_slot", "mix_offset").withColumn("_source", F.coalesce("source", F.lit("")))
    forks = source_forks(rows.groupBy("_source").agg(F.sum(_size(docs)).alias("_bytes")), weights)
    # One copy for each stretch of a source, so that a large source does not meet in one task.
    stretches = F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("_bytes") / stretch))).alias("_stretch")
    forks = forks.select("_source", "_forks", stretches)

    rows = with_running_total(rows, "_source", _size(docs), "mix_offset", key=["doc_id", "_source"])
    rows = rows.withColumn("_stretch", F.floor(F.col("mix_offset") / stretch)).join(forks, ["_source", "_stretch"])
    place = _place(F.floor(F.col("mix_offset") / turn_bytes), F.col("_forks"))
    return rows.withColumn("mix_slot", place).drop("_source", "_stretch", "_forks")


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The documents in their mixed order, so that files written from them hold it; their places stay as columns."""
    return mixed.repartitionByRange("mix_slot", "mix_offset").sortWithinPartitions("mix_slot", "mix_offset")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their place in a mix that lifts small sources by the square root of their size."""
    docs = read_table(spark, tables_dir, "documents")
    slim = docs.select("doc_id", "source", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("mix_bytes"))
    slim = materialize(slim, "mix_sizes")
    return mix_sources(slim, source_weights(slim)).withColumnRenamed("mix_bytes", "n_bytes")
