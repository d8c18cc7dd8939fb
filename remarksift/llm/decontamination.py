"""Find and remove passages of benchmark items that leaked into training documents.

The benchmark's word windows are small next to the corpus, so they travel to the
documents as a broadcast hash set and the documents never shuffle. A benchmark
with more windows than one broadcast may hold is matched in several passes, each
with its own share of the windows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remarksift.llm import text_batches as tb
from remarksift.session import materialize, read_table

WINDOW = 10
#: Windows in one broadcast: about 100 MB as Python objects in each worker.
MAX_BROADCAST_WINDOWS = 200_000
#: An item shorter than a window condemns a document when it makes up this share of its words.
FILLED = 0.8

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.LongType())),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("longest", T.LongType()),
    ]
)
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int64())), ("items", pa.list_(pa.string())), ("longest", pa.int64())])


def normal_words(text: bytes) -> list[bytes]:
    """Lower-cased words (A-Z only) of ASCII letters, digits and any characters beyond ASCII."""
    return _WORD.findall(text.lower())


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: hash, length, the words themselves and the item's id.

    A window is ``size`` consecutive words; an item of fewer words is one window
    and an item without words has none. Items without an id keep an empty id.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist()):
                words = normal_words((text or "").encode())
                length = min(size, len(words))
                hashes, _, _ = tb.word_hashes(pa.array([text or ""]), tb.PLAIN_WORDS)
                for i, value in enumerate(tb.window_hashes(hashes, length).tolist() if length else ()):
                    rows.append({"hash": value - (1 << 63), "length": length, "words": b" ".join(words[i : i + length]), "item": item})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("hash", pa.int64()), ("length", pa.int32()), ("words", pa.binary()), ("item", pa.string())])
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("string").alias("text"))
    return items.mapInArrow(windows, "hash long, length int, words binary, item string").distinct()


class _WindowSet:
    """Broadcast form of the windows: a bit table for quick misses and exact words for hits."""

    BITS = 20

    def __init__(self, rows: list) -> None:
        self.words: dict[int, dict[bytes, list[str]]] = defaultdict(lambda: defaultdict(list))
        hashes = defaultdict(list)
        for row in rows:
            self.words[row["hash"] + (1 << 63)][bytes(row["words"])].append(row["item"])
            hashes[row["length"]].append(row["hash"] + (1 << 63))
        self.words = {k: dict(v) for k, v in self.words.items()}
        self.tables = {}
        for length, values in hashes.items():
            table = np.zeros(1 << self.BITS, dtype=bool)
            table[np.array(values, dtype=np.uint64) >> np.uint64(64 - self.BITS)] = True
            self.tables[length] = table

    def find(self, texts: pa.Array) -> list[dict]:
        """For each text its number of words, the hit words' positions, the items that hit them and the longest hit's words."""
        hashes, first, starts = tb.word_hashes(texts, tb.PLAIN_WORDS)
        data, bounds = tb.text_bytes(texts)
        hits: dict[int, set[int]] = defaultdict(set)
        items: dict[int, set[str]] = defaultdict(set)
        longest: dict[int, int] = defaultdict(int)
        for length, table in self.tables.items():
            runs = tb.window_hashes(hashes, length)
            for at in np.flatnonzero(table[runs >> np.uint64(64 - self.BITS)]).tolist():
                known = self.words.get(int(runs[at]))
                if not known:
                    continue
                text = int(np.searchsorted(first, at, side="right")) - 1
                if at + length > first[text + 1]:
                    continue
                end = starts[at + length] if at + length < first[text + 1] else bounds[text + 1]
                if found := known.get(b" ".join(normal_words(data[starts[at] : end].tobytes()))):
                    hits[text].update(range(at - first[text], at - first[text] + length))
                    items[text].update(found)
                    longest[text] = max(longest[text], length)
        return [
            {"n_words": n, "hits": sorted(hits.get(i, ())), "items": sorted(items.get(i, ())), "longest": longest.get(i, 0)}
            for i, n in enumerate(np.diff(first).tolist())
        ]


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` with a column ``contamination``: number of words, hit word positions, item ids and longest hit.

    A word is hit when it lies inside any occurrence of a benchmark window. Only
    ``text`` is read; null and empty texts have no words. All other columns pass
    through, except that an input column named ``contamination`` is replaced.
    """
    spark = docs.sparkSession
    windows = materialize(benchmark_windows(benchmark, size), "benchmark_windows")
    passes = max(1, -(-windows.count() // MAX_BROADCAST_WINDOWS))
    docs = docs.drop("contamination")
    found = None
    for part in range(passes):
        rows = windows.where(F.pmod("hash", F.lit(passes)) == part).collect()
        found = _scan(found if found is not None else docs, spark.sparkContext.broadcast(rows))
        if part + 1 < passes:
            found = materialize(found, "contamination")
    return found


def _scan(docs: DataFrame, rows) -> DataFrame:
    """One pass over the texts with one broadcast share of the windows."""
    earlier = "contamination" in docs.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _WindowSet(rows.value)
        for batch in batches:
            for group in tb.groups(batch):
                found = windows.find(group["text"])
                if earlier:
                    for new, old in zip(found, group["contamination"].to_pylist()):
                        new["hits"] = sorted({*new["hits"], *old["hits"]})
                        new["items"] = sorted({*new["items"], *old["items"]})
                        new["longest"] = max(new["longest"], old["longest"])
                    group = group.drop_columns(["contamination"])
                yield group.append_column("contamination", pa.array(found, _FOUND_ARROW))

    plain = [f for f in docs.schema if f.name != "contamination"]
    docs = docs.select(*[F.col(f"`{f.name}`") for f in plain], *(["contamination"] if earlier else []))
    return docs.mapInArrow(scan, T.StructType([*plain, T.StructField("contamination", _FOUND)]))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents, all columns kept, that hold no full benchmark window and no item that nearly fills them.

    Items of a few common words stand in many clean documents, so an item of fewer
    than ``size`` words counts only where it makes up FILLED of a document's words.
    """
    longest = F.col("contamination.longest")
    leaked = (longest > 0) & ((longest >= size) | (longest >= F.col("contamination.n_words") * FILLED))
    return find_contamination(docs, benchmark, size).where(~leaked).drop("contamination")


def cut_contaminated_spans(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """All documents with the hit words cut out of ``text``; what stands between words stays."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, hits in zip(batch["text"].to_pylist(), batch["contamination"].field("hits").to_pylist()):
                if hits:
                    gone, raw = set(hits), text.encode()
                    spans = [m.span() for i, m in enumerate(_WORD.finditer(raw.lower())) if i in gone]
                    kept = [raw[a:b] for a, b in zip([0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(raw)])]
                    text = b"".join(kept).decode()
                texts.append(text)
            at = batch.schema.get_field_index("text")
            yield batch.drop_columns(["contamination"]).set_column(at, "text", pa.array(texts, pa.string()))

    found = find_contamination(docs, benchmark, size)
    return found.mapInArrow(cut, T.StructType([f for f in found.schema if f.name != "contamination"]))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages and which items they come from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    hit = F.size("contamination.hits").cast("long")
    items = F.col("contamination.items")
    return found.select(
        "doc_id",
        F.col("contamination.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
