"""Drop lines that many documents share, such as menus, notices and boilerplate.

Distinct line hashes are dealt over shards, and every shard indexes its hashes by
a minimal perfect hash into two compact arrays: a fingerprint and the number of
documents. Documents never join line by line. A few thousand of them at a time
send each shard their distinct hashes in one packed message and get back those
that are too frequent, so a line that stands in a third of all documents costs one
entry for each message, not one row for each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remarksift.llm import text_batches as tb
from remarksift.session import materialize, read_table

MIN_DOCUMENTS = 10
#: Line hashes in one shard of the index, in bytes.
SHARD_BYTES = 64 << 20
_BLANK = b" \t\n\x0b\x0c\r"
_HASH = np.dtype([("a", "<u8"), ("b", "<u8")])
_EMPTY_LINE = bytes(16)


def line_hash(line: bytes) -> bytes:
    """128 bits of a line without outer ASCII white space and with A-Z lower-cased; zeros if nothing is left."""
    key = line.strip(_BLANK).lower()
    return hashlib.blake2b(key, digest_size=16).digest() if key else _EMPTY_LINE


class LineIndex:
    """A minimal perfect hash over line hashes with their fingerprints and document counts.

    Each level is a bit table in which a hash takes a bit of its own; hashes that
    meet there move on to the next level. A hash's slot is the number of set bits
    before its bit.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, counts: np.ndarray) -> None:
        self.levels, self.fingerprints, self.counts = levels, fingerprints, counts

    @staticmethod
    def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (tb.mix(hashes["a"] ^ tb.mix(hashes["b"] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray, counts: np.ndarray) -> LineIndex:
        """Index distinct hashes."""
        levels, left = [], hashes
        while len(left):
            size = 2 * len(left) + 8
            places = cls._place(left, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[places]]
        index = cls(levels, np.zeros(len(hashes), np.uint32), np.zeros(len(hashes), np.uint32))
        slots = index._slots(hashes)
        index.fingerprints[slots] = hashes["b"] >> np.uint64(32)
        index.counts[slots] = counts
        return index

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash; -1 where no level has a bit for it."""
        slots = np.full(len(hashes), -1, dtype=np.int64)
        open_, before = np.arange(len(hashes)), 0
        for level, bits in enumerate(self.levels):
            places = self._place(hashes[open_], level, len(bits))
            found = bits[places]
            slots[open_[found]] = before + np.cumsum(bits)[places[found]] - 1
            open_, before = open_[~found], before + int(bits.sum())
        return slots

    def documents(self, hashes: np.ndarray) -> np.ndarray:
        """In how many documents each line stands; 0 for a line that is not in the index."""
        slots = self._slots(hashes)
        found = slots >= 0
        found[found] = self.fingerprints[slots[found]] == hashes["b"][found] >> np.uint64(32)
        counts = np.zeros(len(hashes), dtype=np.int64)
        counts[found] = self.counts[slots[found]]
        return counts

    def to_row(self) -> dict:
        levels = [np.packbits(x).tobytes() for x in self.levels]
        return {"sizes": [len(x) for x in self.levels], "levels": levels, "fingerprints": self.fingerprints.tobytes(), "counts": self.counts.tobytes()}

    @classmethod
    def from_row(cls, row: dict) -> LineIndex:
        levels = [np.unpackbits(np.frombuffer(x, np.uint8), count=n).astype(bool) for n, x in zip(row["sizes"], row["levels"])]
        return cls(levels, np.frombuffer(row["fingerprints"], np.uint32), np.frombuffer(row["counts"], np.uint32))


def _document_lines(docs: DataFrame) -> DataFrame:
    """Per document its line hashes in order, and a number shared by the few thousand documents read together."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for group in tb.groups(batch):
                lines = [b"".join(map(line_hash, (text or "").encode().split(b"\n"))) for text in group["text"].to_pylist()]
                group = group.drop_columns(["text"]).append_column("chunk", pa.array([chunk] * len(lines), pa.int64()))
                yield group.append_column("lines", pa.array(lines, pa.binary()))
                chunk += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(hashed, f"doc_id {kind}, _row long, chunk long, lines binary")


def _messages(lines: DataFrame, shards: int) -> DataFrame:
    """One row per chunk of documents and shard: distinct line hashes and the chunk's documents with each."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = batch["chunk"].to_numpy()
            for chunk in np.unique(chunks).tolist():
                own = batch["lines"].filter(pa.array(chunks == chunk)).to_pylist()
                distinct = [np.unique(np.frombuffer(x, _HASH)) for x in own]
                hashes, counts = np.unique(np.concatenate(distinct), return_counts=True)
                known = (hashes["a"] != 0) | (hashes["b"] != 0)
                hashes, counts = hashes[known], counts[known].astype(np.uint32)
                shard = (tb.mix(hashes["a"]) % np.uint64(shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                firsts = np.flatnonzero(np.diff(shard[order], prepend=-1))
                rows = [
                    {"shard": int(shard[order[a]]), "chunk": chunk, "hashes": hashes[order[a:b]].tobytes(), "counts": counts[order[a:b]].tobytes()}
                    for a, b in zip(firsts.tolist(), [*firsts[1:].tolist(), len(order)])
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("shard", pa.int64()), ("chunk", pa.int64()), ("hashes", pa.binary()), ("counts", pa.binary())])
    return lines.select("chunk", "lines").mapInArrow(packed, "shard long, chunk long, hashes binary, counts binary")


_INDEX_SCHEMA = pa.schema(
    [("shard", pa.int64()), ("sizes", pa.list_(pa.int64())), ("levels", pa.list_(pa.binary())), ("fingerprints", pa.binary()), ("counts", pa.binary())]
)


def line_index(messages: DataFrame) -> DataFrame:
    """The index of all lines, one row with its arrays for each shard."""

    def build(table: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.frombuffer(x, _HASH) for x in table["hashes"].to_pylist()])
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
        distinct, at = np.unique(hashes, return_inverse=True)
        index = LineIndex.build(distinct, np.bincount(at, weights=counts).astype(np.uint32))
        return pa.Table.from_pylist([{"shard": table["shard"][0].as_py()} | index.to_row()], _INDEX_SCHEMA)

    return messages.groupBy("shard").applyInArrow(
        build, "shard long, sizes array<long>, levels array<binary>, fingerprints binary, counts binary"
    )


def _frequent(messages: DataFrame, index: DataFrame, least: int) -> DataFrame:
    """The answer to each message: those of its hashes that stand in at least ``least`` documents."""

    def probe(asked: pa.Table, shard: pa.Table) -> pa.Table:
        index = LineIndex.from_row(shard.to_pylist()[0])
        rows = []
        for chunk, packed in zip(asked["chunk"].to_pylist(), asked["hashes"].to_pylist()):
            hashes = np.frombuffer(packed, _HASH)
            frequent = hashes[index.documents(hashes) >= least]
            if len(frequent):
                rows.append({"chunk": chunk, "frequent": frequent.tobytes()})
        return pa.Table.from_pylist(rows, pa.schema([("chunk", pa.int64()), ("frequent", pa.binary())]))

    asked = messages.select("shard", "chunk", "hashes").groupBy("shard")
    return asked.cogroup(index.groupBy("shard")).applyInArrow(probe, "chunk long, frequent binary")


def _lines_to_drop(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """The documents that lose lines, with a mark for each of their lines."""
    schema = lines.select("doc_id", "_row").schema.add("_dropped", T.ArrayType(T.BooleanType()))

    def mark(docs: pa.Table, answers: pa.Table) -> pa.Table:
        gone = np.unique(np.frombuffer(b"".join(answers["frequent"].to_pylist()), _HASH))
        hashes = [np.frombuffer(x, _HASH) for x in docs["lines"].to_pylist()]
        marks = [np.isin(x, gone) if len(gone) else np.zeros(len(x), bool) for x in hashes]
        hit = [bool(x.any()) for x in marks]
        marked = docs.select(["doc_id", "_row"]).filter(pa.array(hit, pa.bool_()))
        return marked.append_column("_dropped", pa.array([x for x, some in zip(marks, hit) if some], pa.list_(pa.bool_())))

    return lines.groupBy("chunk").cogroup(frequent.groupBy("chunk")).applyInArrow(mark, schema)


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents hold.

    Lines are compared without outer ASCII white space and with A-Z lower-cased;
    lines with nothing else in them stay. A frequent line goes from every document,
    the first included. ``text`` holds the other lines joined by line feeds; null
    and empty texts are one empty line and become ''. ``n_lines`` (before dropping)
    and ``n_dropped`` are added, in place of input columns of these names. Repeated
    rows count as documents of their own.
    """
    # The given columns travel as one, so none of their names can clash.
    rows = docs.select(F.struct(*map(_quoted, docs.columns)).alias("given"), "doc_id", F.xxhash64("doc_id", "text").alias("_row"), "text")
    lines = materialize(_document_lines(rows.select("doc_id", "_row", "text")), "document_lines")
    size = lines.agg(F.sum(F.length("lines"))).first()[0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    messages = materialize(_messages(lines, shards), "line_messages")
    index = materialize(line_index(messages), "line_index")
    drops = _lines_to_drop(lines, _frequent(messages, index, min_documents)).dropDuplicates(["doc_id", "_row"])
    joined = rows.join(drops.withColumnsRenamed({"doc_id": "_doc_id", "_row": "_drop_row"}), F.expr("doc_id <=> _doc_id AND _row = _drop_row"), "left")
    text = F.coalesce("text", F.lit(""))
    kept = F.filter(F.split(text, "\n"), lambda line, at: ~F.col("_dropped")[at])
    changed = {
        "text": F.when(F.col("_dropped").isNull(), text).otherwise(F.array_join(kept, "\n")),
        "n_lines": (F.length(text) - F.length(F.translate(text, "\n", "")) + 1).cast("long"),
        "n_dropped": F.when(F.col("_dropped").isNull(), 0).otherwise(F.size(F.filter("_dropped", lambda x: x))).cast("long"),
    }
    others = [F.col("given")[name].alias(name) for name in docs.columns if name not in changed]
    return joined.select("given", *[column.alias(name) for name, column in changed.items()]).select(*others, *changed)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of lines, how many of them ten or more documents share, and a digest of the rest."""
    docs = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
