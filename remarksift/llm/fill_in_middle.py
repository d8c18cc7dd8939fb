"""Rearrange documents so that a model learns to fill in the middle of a text.

A document is cut at two random places, and its suffix moves before its middle.
No document is rearranged as one string. Every task cuts its texts into pieces of
bounded size that carry their document and their position in the output; one
shuffle brings a document's pieces together, sorted by position, and whoever
writes or digests them reads a stream. The same pieces, sorted again within their
partition, give back the text, which proves that nothing was lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarksift.llm import text_batches as tb
from remarksift.session import read_table

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: Texts in a hundred that stay as they are, and those of the others whose suffix comes first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
#: Code points in a piece.
PIECE_CHARS = 8192

_KEY = ["doc_id", "text_id"]


def cuts(doc_id: int | None, text: str) -> tuple[str, int | None, int | None]:
    """A text's form and the code points of its prefix and middle, drawn from a digest of its id.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``. Empty texts and texts that hold a mark are always plain.
    """
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, plain, swapped = (int(digest[at : at + 8], 16) for at in range(0, 32, 8))
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in MARKS):
        return "plain", None, None
    first, last = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    return "spm" if swapped % 100 < SUFFIX_FIRST_PERCENT else "psm", first, last - first


def pieces_of(text: str, form: str, prefix: int | None, middle: int | None) -> Iterator[str]:
    """The output text in pieces; a mark stands at the beginning of a piece of its own part."""
    if form == "plain":
        parts = [("", 0, len(text))]
    else:
        parts = [(PREFIX, 0, prefix), (SUFFIX, prefix + middle, len(text)), (MIDDLE, prefix, prefix + middle)]
        if form == "spm":
            parts[0], parts[1] = parts[1], parts[0]
    for mark, start, stop in parts:
        yield mark + text[start : min(stop, start + PIECE_CHARS)]
        for at in range(start + PIECE_CHARS, stop, PIECE_CHARS):
            yield text[at : min(stop, at + PIECE_CHARS)]


def output_pieces(docs: DataFrame) -> DataFrame:
    """The rearranged texts in pieces, each document's in order within one partition.

    Columns: ``doc_id``, ``text_id`` (a hash of the text, so that different texts of
    one id stay apart), ``at`` (the piece's number), ``piece``, and on every piece the
    document's ``form``, ``n`` (code points of the text), ``prefix_chars`` and
    ``middle_chars`` (null if plain). A null text counts as empty and gives one empty
    piece. Rows that repeat each other repeat every piece. Only ``doc_id`` and
    ``text`` are read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in tb.groups(batch):
                owner, at, pieces, plans = [], [], [], []
                for row, (doc_id, text) in enumerate(zip(group["doc_id"].to_pylist(), group["text"].to_pylist())):
                    text = text or ""
                    plan = cuts(doc_id, text)
                    own = list(pieces_of(text, *plan))
                    pieces += own
                    at += range(len(own))
                    owner += [row] * len(own)
                    plans += [(*plan, len(text))] * len(own)
                form, prefix, middle, n = zip(*plans)
                columns = [group.column(name).take(pa.array(owner)) for name in _KEY]
                columns += [pa.array(at, pa.int64()), pa.array(pieces, pa.string()), pa.array(form, pa.string())]
                columns += [pa.array(x, pa.int64()) for x in (n, prefix, middle)]
                yield pa.RecordBatch.from_arrays(columns, [*_KEY, "at", "piece", "form", "n", "prefix_chars", "middle_chars"])

    cut_up = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text").mapInArrow(
        cut, "doc_id long, text_id long, at long, piece string, form string, n long, prefix_chars long, middle_chars long"
    )
    return cut_up.repartition(*_KEY).sortWithinPartitions(*_KEY, "at")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """The rows of sorted pieces, one stream for each document."""
    rows = (dict(zip(batch.schema.names, row)) for batch in batches for row in zip(*(x.to_pylist() for x in batch.columns)))
    for _, own in groupby(rows, key=lambda row: (row["doc_id"], row["text_id"])):
        yield own


_HEAD = {"doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}
_HEAD_DDL = "doc_id long, n long, form string, prefix_chars long, middle_chars long"


def infilling_texts(docs: DataFrame) -> DataFrame:
    """Every document's rearranged ``text`` with its form, joined from its pieces: rows ready to train on."""
    schema = pa.schema(_HEAD | {"text": pa.string()})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[dict]:
            for own in _documents(batches):
                held, copies = [], 0
                for row in own:
                    copies += row["at"] == 0
                    if row["at"] == len(held):
                        held.append(row["piece"])
                whole = {name: row.get(name) for name in _HEAD} | {"text": "".join(held)}
                yield from [whole] * copies

        yield from tb.record_batches(texts(), schema, "text")

    return output_pieces(docs).mapInArrow(join, _HEAD_DDL + ", text string")


def infilling_digests(docs: DataFrame) -> DataFrame:
    """Digests of every document's rearranged text and of the text restored from it.

    The first pass streams a document's pieces in output order into a digest and
    reads the marks to learn where each piece belongs in the text. Sorted by that,
    the second pass streams them into the digest of the restored text. Neither
    pass holds more than a batch of pieces, and the sorts spill to disk.
    """
    head, head_ddl = _HEAD | {"output_sha256": pa.string()}, _HEAD_DDL + ", output_sha256 string"
    back = pa.schema(head | {"text_id": pa.int64(), "copies": pa.int64(), "at": pa.int64(), "piece": pa.string()})
    final = pa.schema(head | {"restored_sha256": pa.string()})

    def digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def placed() -> Iterator[dict]:
            for own in _documents(batches):
                digest, copies, count, part = hashlib.sha256(), 0, 0, 0
                for row in own:
                    copies += row["at"] == 0
                    if row["at"] < count:
                        continue
                    piece = row["piece"]
                    digest.update(piece.encode())
                    if row["form"] != "plain" and piece.startswith(MARKS):
                        part = (PREFIX, MIDDLE, SUFFIX).index(piece[:3]) << 40
                        piece = piece[3:]
                    yield {"doc_id": row["doc_id"], "text_id": row["text_id"], "at": part + count, "piece": piece}
                    count += 1
                yield row | {"output_sha256": digest.hexdigest(), "copies": copies, "at": -1, "piece": None}

        yield from tb.record_batches(placed(), back, "piece")

    def digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def restored() -> Iterator[dict]:
            for own in _documents(batches):
                first, digest = next(own), hashlib.sha256()
                for row in own:
                    digest.update(row["piece"].encode())
                yield from [first | {"restored_sha256": digest.hexdigest()}] * first["copies"]

        yield from tb.record_batches(restored(), final, "form")

    placed = output_pieces(docs).mapInArrow(digest_output, head_ddl + ", text_id long, copies long, at long, piece string")
    return placed.sortWithinPartitions(*_KEY, "at").mapInArrow(digest_restored, head_ddl + ", restored_sha256 string")


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's form, cuts and digests of the rearranged and the restored text."""
    return infilling_digests(read_table(spark, tables_dir, "documents"))
