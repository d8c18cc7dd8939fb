"""Texts of Arrow batches as bytes, and vectorised hashes of their words.

Work inside a task goes through these helpers in groups of a few megabytes, so
memory follows the group size and the longest single text, not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GROUP_BYTES = 8 << 20
BLOCK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)


def _ascii(*ranges: tuple[int, int]) -> np.ndarray:
    inside = np.zeros(256, dtype=bool)
    for first, last in ranges:
        inside[first : last + 1] = True
    return inside


def _folded(separators: np.ndarray) -> np.ndarray:
    """A byte table that lower-cases A-Z and maps separators to 0."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[separators] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACED_WORDS = _folded(_ascii((0x20, 0x20), (0x09, 0x0D)))
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
PLAIN_WORDS = _folded(_ascii((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: One random value for each byte; separators count nothing.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_VALUES[0] = 0


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer block needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, length: int) -> _Powers:
        if length > len(self.up):
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                factors = np.full(length, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        return self


_POWERS = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offsets between them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def groups(batch: pa.RecordBatch, column: str = "text", limit: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``limit`` bytes of text each, and one row at least."""
    _, bounds = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop


def record_batches(rows: Iterator[dict], schema: pa.Schema, text: str, limit: int = GROUP_BYTES // 2) -> Iterator[pa.RecordBatch]:
    """Rows as record batches with about ``limit`` characters in column ``text``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row.get(text) or "")
        if size >= limit:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def word_hashes(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all words, where each text's words begin in them, and each word's first byte."""
    data, bounds = text_bytes(texts)
    folded = table[data]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), dtype=np.uint64)
    word = 0
    while word < len(starts):
        stop = max(word + 1, int(np.searchsorted(starts, starts[word] + BLOCK_BYTES)))
        first, last = starts[word], starts[stop] if stop < len(starts) else len(data)
        powers = _POWERS.reach(int(last - first))
        values = _BYTE_VALUES[folded[first:last]] * powers.up[: last - first]
        own = starts[word:stop] - first
        hashes[word:stop] = np.add.reduceat(values, own) * powers.down[own]
        word = stop
    return mix(hashes), np.searchsorted(starts, bounds), starts


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words; runs that cross texts are the caller's to leave out."""
    count = max(0, len(words) - size + 1)
    hashes = words[:count].copy()
    for shift in range(1, size):
        hashes *= _NEXT_WORD
        hashes += words[shift : shift + count]
    return mix(hashes + np.uint64(size))


def shingle_sets(texts: pa.Array, size: int, table: np.ndarray = SPACED_WORDS) -> Iterator[np.ndarray]:
    """Each text's sorted distinct runs of ``size`` words; a shorter text is one run, an empty one none."""
    words, first, _ = word_hashes(texts, table)
    runs = window_hashes(words, size)
    for start, stop in zip(first[:-1].tolist(), first[1:].tolist()):
        if stop - start >= size:
            yield np.unique(runs[start : stop - size + 1])
        else:
            yield window_hashes(words[start:stop], max(1, stop - start))
