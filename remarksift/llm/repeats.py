"""Remove long byte strings that already stand earlier in the corpus.

Suffixes that cannot begin a repeated string are ruled out first. Every string of
LENGTH bytes is named by the smallest hash among the short grams inside it, so
equal strings share a name and neighbouring suffixes mostly do, too. Only names
that occur twice in the corpus go on. Each name's suffixes meet in one task, which
builds their suffix array with the lengths of common prefixes. A scan with a stack
reads the tree of common-prefix intervals off it. Intervals whose suffixes follow
different bytes are maximal repeats with all their occurrences; all but the first
occurrence are removed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remarksift.llm import text_batches as tb
from remarksift.session import materialize, read_table

LENGTH = 100
GRAM = 32
#: Suffixes in one run at most. Only periodic texts have longer runs of one name; these are cut.
RUN = LENGTH - GRAM + 1
#: Texts are hashed in groups of about this many bytes.
GROUP_BYTES = 2 << 20
#: Names are dealt into shards of about this many bytes.
SHARD_BYTES = 32 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTES = tb.mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def _joined(left: np.ndarray, right: np.ndarray, shift: int, size: int) -> np.ndarray:
    """Hashes of strings made of a left part and the ``size`` bytes that follow after ``shift``."""
    count = max(0, len(right) - shift)
    return left[:count] * _power(size) + right[shift:]


def _extremes(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: reach - width], values[width - reach :]) if reach < width else values


def suffix_names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each suffix of LENGTH bytes or more its name and the hash of its first LENGTH bytes; all grams' hashes."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64),) * 3
    hashes = {1: _BYTES[data]}
    for size in (1, 2, 4, 8, 16, 32):
        hashes[2 * size] = _joined(hashes[size], hashes[size], size, size)
    whole = _joined(_joined(hashes[64], hashes[32], 64, 32), hashes[4], 96, 4)
    grams = tb.mix(hashes[GRAM])
    return _extremes(grams, LENGTH - GRAM + 1, np.minimum), tb.mix(whole), grams


def naming_grams(names: np.ndarray, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the grams stand that name a suffix of their text."""
    own = np.concatenate([names, np.zeros(len(grams) - len(names), np.uint64)])
    for end in bounds[1:].tolist():
        own[max(0, end - LENGTH + 1) : end] = 0
    padded = np.concatenate([np.zeros(LENGTH - GRAM, np.uint64), own])
    return np.flatnonzero(_extremes(padded, LENGTH - GRAM + 1, np.maximum) == grams)


def _name_runs(names: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first, end) of the runs of suffixes with one name, none reaching over its text's end."""
    begins = np.ones(len(names), dtype=bool)
    begins[1:] = names[1:] != names[:-1]
    begins[bounds[:-1][bounds[:-1] < len(names)]] = True
    first = np.flatnonzero(begins)
    end = np.append(first[1:], len(names))
    text = np.searchsorted(bounds, first, side="right") - 1
    end = np.minimum(end, bounds[text + 1] - LENGTH + 1)
    good = end > first
    text, first, end = text[good], first[good], end[good]
    pieces = -(-(end - first) // RUN)
    number = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(first, pieces) + RUN * number
    return np.repeat(text, pieces), first, np.minimum(first + RUN, np.repeat(end, pieces))


def _names_of_texts(docs: DataFrame) -> DataFrame:
    """Per document the names of its suffixes, one for each place of a naming gram, and the group it was read in."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for group in tb.groups(batch, limit=GROUP_BYTES):
                data, bounds = tb.text_bytes(group["text"])
                names, _, grams = suffix_names(data)
                at = naming_grams(names, grams, bounds) if len(grams) else np.zeros(0, int)
                places = np.searchsorted(at, bounds).tolist()
                names = grams[at]
                group = group.drop_columns(["text"]).append_column("chunk", pa.array([chunk] * group.num_rows, pa.int64()))
                yield group.append_column("names", pa.array([names[a:b].tobytes() for a, b in zip(places, places[1:])], pa.binary()))
                chunk += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(name, f"doc_id {kind}, _row long, _text long, chunk long, names binary")


def _shards(named: DataFrame) -> int:
    """Into how many parts the names are dealt, so that a task's part keeps its size in a larger corpus."""
    size = named.agg(F.sum(F.length("names"))).first()[0] or 0
    return max(int(named.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))


def _repeated_names(named: DataFrame, shards: int) -> DataFrame:
    """For each document that has any, the names that occur at least twice in the corpus.

    Each group of documents sends one packed message to every shard of the names.
    """
    message = pa.schema([("shard", pa.int64()), ("chunk", pa.int64()), ("names", pa.binary()), ("twice", pa.binary())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = batch["chunk"].to_numpy()
            for chunk in np.unique(chunks).tolist():
                own = np.frombuffer(b"".join(batch["names"].filter(pa.array(chunks == chunk)).to_pylist()), np.uint64)
                names, counts = np.unique(own, return_counts=True)
                shard = (tb.mix(names) % np.uint64(shards)).astype(np.int64)
                rows = []
                for number in np.unique(shard).tolist():
                    mine = shard == number
                    rows.append({"shard": number, "chunk": chunk, "names": names[mine].tobytes(), "twice": (counts[mine] > 1).tobytes()})
                yield pa.RecordBatch.from_pylist(rows, message)

    answer = pa.schema([("chunk", pa.int64()), ("repeated", pa.binary())])

    def reply(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x, np.uint64) for x in table["names"].to_pylist()]
        twice = [np.frombuffer(x, bool) for x in table["twice"].to_pylist()]
        names, counts = np.unique(np.concatenate([*asked, *(a[t] for a, t in zip(asked, twice))]), return_counts=True)
        known = names[counts > 1]
        rows = [{"chunk": c, "repeated": np.intersect1d(a, known, True).tobytes()} for c, a in zip(table["chunk"].to_pylist(), asked)]
        return pa.Table.from_pylist([r for r in rows if r["repeated"]], answer)

    def mark(docs: pa.Table, answers: pa.Table) -> pa.Table:
        known = np.frombuffer(b"".join(answers["repeated"].to_pylist()), np.uint64)
        packed = docs["names"].to_pylist()
        names = np.frombuffer(b"".join(packed), np.uint64)
        found, ends = np.isin(names, known), np.cumsum([len(x) // 8 for x in packed]).tolist()
        own = [np.unique(names[a:b][found[a:b]]).tobytes() for a, b in zip([0, *ends], ends)]
        marked = docs.select(["_row"]).append_column("repeated", pa.array(own, pa.binary()))
        return marked.filter(pa.array([len(x) > 0 for x in own], pa.bool_()))

    messages = named.select("chunk", "names").mapInArrow(ask, "shard long, chunk long, names binary, twice binary")
    answers = messages.groupBy("shard").applyInArrow(reply, "chunk long, repeated binary")
    return named.select("_row", "chunk", "names").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(mark, "_row long, repeated binary")


def later_occurrences(hashes: np.ndarray, order: tuple[np.ndarray, ...]) -> np.ndarray:
    """Which suffixes share their first LENGTH bytes with one that comes earlier by ``order`` (most important key first)."""
    by = np.lexsort((*order[::-1], hashes))
    later = np.zeros(len(hashes), dtype=bool)
    later[by[1:]] = hashes[by[1:]] == hashes[by[:-1]]
    return later


def branching_suffixes(hashes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Suffixes that share their first LENGTH bytes with others which follow another byte.

    ``left`` is the byte before each suffix, or -1 where its run begins, which counts
    as different from all. Suffixes left out repeat only as part of a longer repeat.
    """
    by = np.argsort(hashes, kind="stable")
    begins = np.ones(len(by), dtype=bool)
    begins[1:] = hashes[by[1:]] != hashes[by[:-1]]
    first = np.flatnonzero(begins)
    if not len(first):
        return by
    sizes = np.diff(np.append(first, len(by)))
    least, most = np.minimum.reduceat(left[by], first), np.maximum.reduceat(left[by], first)
    return by[np.repeat((sizes > 1) & ((least < 0) | (least != most)), sizes)]


def suffix_array(data: np.ndarray, at: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of suffixes that keeps all common prefixes together, and what each shares with the one before it.

    Suffix i is the ``sizes[i]`` bytes from ``at[i]``, LENGTH to LENGTH + RUN - 1 of
    them. The first LENGTH bytes are compared by hash, the others as they are; less
    than LENGTH common bytes count as 0.
    """
    width = -(-RUN // 8) * 8
    # No UTF-8 byte is 255, so 0 is free to mark the end.
    padded = np.concatenate([data + np.uint8(1), np.zeros(LENGTH + width, np.uint8)])
    tails = np.lib.stride_tricks.sliding_window_view(padded, width)[at + LENGTH]
    tails[np.arange(width) >= (sizes - LENGTH)[:, None]] = 0
    words = tails.view(">u8").astype(np.uint64)
    order = np.lexsort((*words.T[::-1], hashes))
    tails, sizes, hashes = tails[order], sizes[order], hashes[order]
    differs = tails[1:] != tails[:-1]
    same = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    shared = np.zeros(len(order), dtype=np.int64)
    shared[1:] = np.minimum(LENGTH + same, np.minimum(sizes[1:], sizes[:-1])) * (hashes[1:] == hashes[:-1])
    return order, shared


def maximal_repeats(shared: np.ndarray, left: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(length, first, end) of the intervals of a suffix array that are maximal repeats, inner ones first.

    Suffixes ``first`` to ``end`` - 1 are all occurrences of one string, which neither
    the same next byte nor the same byte before (``left``, -1 for none) follows everywhere.
    """
    changes = left < 0
    changes[1:] |= left[1:] != left[:-1]
    varied = np.cumsum(changes).tolist()
    alone = (left < 0).tolist()
    stack = [(0, 0)]
    for place, length in enumerate([*shared[1:].tolist(), 0], 1):
        begin = place - 1
        while stack[-1][0] > length:
            depth, begin = stack.pop()
            if alone[begin] or varied[place - 1] > varied[begin]:
                yield depth, begin, place
        if stack[-1][0] < length:
            stack.append((length, begin))


def repeated_lengths(repeats: Iterable[tuple[int, int, int]], age: np.ndarray) -> np.ndarray:
    """For each suffix the longest maximal repeat that has an occurrence of smaller ``age``; 0 for none."""
    lengths, ages = np.zeros(len(age), dtype=np.int64), age.tolist()
    waiting: list[int] = []
    seen = 0
    for length, begin, end in repeats:
        waiting.extend(range(seen, end))
        seen = end
        inner = bisect_left(waiting, begin)
        members = waiting[inner:]
        earliest = min(members, key=ages.__getitem__)
        lengths[members] = length
        lengths[earliest] = 0
        waiting[inner:] = [earliest]
    return lengths


_SUFFIXES = "bucket int, _id long, _row long, start long, size long, bytes binary"
_SUFFIX_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("_id", pa.int64()), ("_row", pa.int64()), ("start", pa.int64()), ("size", pa.int64()), ("bytes", pa.binary())]
)
_SPAN_SCHEMA = pa.schema([("_row", pa.int64()), ("start", pa.int64()), ("size", pa.int64())])


def _suffix_runs(texts: DataFrame, buckets: int) -> DataFrame:
    """Runs of suffixes with repeated names, each with the bytes it spans.

    What repeats inside one group of texts is settled there: such a run comes with
    its size and without bytes. So a passage that very many documents share is sent
    on once for each group. Settled runs need no company and are dealt out evenly.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in tb.groups(batch, limit=GROUP_BYTES):
                data, bounds = tb.text_bytes(group["text"])
                names, hashes, _ = suffix_names(data)
                text, first, end = _name_runs(names, bounds)
                known = np.unique(np.frombuffer(b"".join(group["repeated"].to_pylist()), np.uint64))
                good = np.isin(names[first], known)
                text, first, end = text[good], first[good], end[good]
                sizes = end - first
                at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
                owner = np.repeat(np.arange(len(first)), sizes)
                ids, rows = group["_id"].to_numpy(), group["_row"].to_numpy()
                later = later_occurrences(hashes[at], (ids[text[owner]], rows[text[owner]], at))
                asks = np.zeros(len(first), dtype=bool)
                asks[owner[~later]] = True
                start = first - bounds[text]
                spread = rows[text].astype(np.uint64) + start.astype(np.uint64)
                bucket = (tb.mix(np.where(asks, names[first], spread)) % np.uint64(buckets)).astype(np.int32)
                raw = data.tobytes()
                sent = [raw[a : b + LENGTH - 1] if ask else None for a, b, ask in zip(first.tolist(), end.tolist(), asks.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (bucket, ids[text], rows[text], start)] + [pa.array(sizes), pa.array(sent, pa.binary())], schema=_SUFFIX_SCHEMA
                )

    return texts.mapInArrow(cut, _SUFFIXES)


def _ordered_suffixes(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The suffix array of some runs: (run, place in it, bytes shared with the one before, byte before) of each suffix.

    Only suffixes that can begin a maximal repeat are in it.
    """
    data, bounds = tb.text_bytes(runs.cast(pa.large_binary()))
    size = np.diff(bounds) - LENGTH + 1
    owner = np.repeat(np.arange(len(size)), size)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    hashes = np.concatenate([np.zeros(0, np.uint64), *_hashed(data, bounds)])
    at = bounds[owner] + inside
    left = np.where(inside > 0, data[at - 1].astype(np.int16), np.int16(-1))
    chosen = branching_suffixes(hashes, left)
    order, shared = suffix_array(data, at[chosen], size[owner[chosen]] + LENGTH - 1 - inside[chosen], hashes[chosen])
    chosen = chosen[order]
    return owner[chosen], inside[chosen], shared, left[chosen]


def _repeated_spans(runs: DataFrame) -> DataFrame:
    """``_row``, ``start`` and ``size`` of byte spans whose strings stand earlier in the corpus."""

    def settle(table: pa.Table) -> pa.Table:
        ids, rows, start, size = (table[c].to_numpy() for c in ("_id", "_row", "start", "size"))
        asked = ~np.array(table["bytes"].is_null())
        settled = {"_row": rows[~asked], "start": start[~asked], "size": size[~asked] + LENGTH - 1}
        ids, rows, start = ids[asked], rows[asked], start[asked]
        owner, inside, shared, left = _ordered_suffixes(table["bytes"].filter(pa.array(asked)))
        start = start[owner] + inside
        age = np.empty(len(owner), dtype=np.int64)
        age[np.lexsort((start, rows[owner], ids[owner]))] = np.arange(len(owner))
        lengths = repeated_lengths(maximal_repeats(shared, left), age)
        later = lengths > 0
        found = {"_row": rows[owner[later]], "start": start[later], "size": lengths[later]}
        return pa.Table.from_pydict({k: np.concatenate([settled[k], found[k]]) for k in settled}, _SPAN_SCHEMA)

    return runs.groupBy("bucket").applyInArrow(settle, "_row long, start long, size long")


def _hashed(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Suffix hashes of strings that stand in one array, some megabytes at a time."""
    at = 0
    while at < len(bounds) - 1:
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + GROUP_BYTES, side="right")) - 1)
        part = bounds[at : stop + 1] - bounds[at]
        _, hashes, _ = suffix_names(data[bounds[at] : bounds[stop]])
        sizes = np.diff(part) - LENGTH + 1
        yield hashes[np.repeat(part[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))]
        at = stop


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a hash of id and text and one of the text alone; a null text is empty."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_row"), F.xxhash64("text").alias("_text"), "text")


def repeat_groups(docs: DataFrame) -> DataFrame:
    """Strings of LENGTH bytes or more that occur more than once, each with all its occurrences.

    Returns ``repeat`` (the string's MD5), ``doc_id``, ``start`` and ``length`` in
    bytes, one row for each occurrence. Texts are searched in runs of up to
    LENGTH + RUN - 1 bytes, which equal passages are cut into alike. A group is a
    maximal repeat of these runs: its occurrences are not all preceded or followed
    by the same byte of their run. So every repeated string of LENGTH bytes lies, with
    all its occurrences, in one group, and a longer passage gives overlapping groups.

    Equal runs are searched once, however many documents share them, and are joined
    with their places afterwards. Null and short texts have no repeats; rows that
    repeat each other completely count once.
    """
    docs = _numbered(docs)
    named = materialize(_names_of_texts(docs), "suffix_names")
    shards = _shards(named)
    repeated = _repeated_names(named, shards).dropDuplicates(["_row"])
    texts = docs.join(repeated, "_row").dropDuplicates(["_row"]).select("doc_id", "text", "repeated")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in tb.groups(batch, limit=GROUP_BYTES):
                data, bounds = tb.text_bytes(group["text"])
                names, _, _ = suffix_names(data)
                text, first, end = _name_runs(names, bounds)
                good = np.isin(names[first], np.frombuffer(b"".join(group["repeated"].to_pylist()), np.uint64))
                text, first, end = text[good], first[good], end[good]
                raw = data.tobytes()
                runs = [raw[a : b + LENGTH - 1] for a, b in zip(first.tolist(), end.tolist())]
                bucket = (tb.mix(names[first]) % np.uint64(4 * shards)).astype(np.int32)
                columns = [pa.array(bucket), group["doc_id"].take(pa.array(text)), pa.array(first - bounds[text]), pa.array(runs, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["bucket", "doc_id", "at", "run"])

    found = pa.schema([("run", pa.binary()), ("inside", pa.int64()), ("length", pa.int64())])

    def search(table: pa.Table) -> pa.Table:
        # A run with several places stands in the array twice, so that it is a repeat by itself.
        copies = np.repeat(np.arange(len(table)), 1 + table["shared"].to_numpy().astype(np.int64))
        owner, inside, shared, left = _ordered_suffixes(table["run"].take(pa.array(copies)))
        place = copies[owner] * RUN + inside
        groups = [(length, np.unique(place[a:b])) for length, a, b in maximal_repeats(shared, left)]
        places = np.concatenate([np.zeros(0, np.int64), *(p for _, p in groups)])
        lengths = np.repeat([n for n, _ in groups], [len(p) for _, p in groups]).astype(np.int64)
        return pa.Table.from_arrays([table["run"].take(pa.array(places // RUN)), pa.array(places % RUN), pa.array(lengths)], schema=found)

    places = materialize(texts.mapInArrow(cut, f"bucket int, doc_id {kind}, at long, run binary"), "suffix_runs")
    runs = places.groupBy("bucket", "run").agg((F.count("*") > 1).alias("shared"))
    groups = runs.groupBy("bucket").applyInArrow(search, "run binary, inside long, length long")
    repeat = F.md5(F.expr("substring(run, int(inside) + 1, int(length))"))
    return places.join(groups, "run").select(repeat.alias("repeat"), "doc_id", (F.col("at") + F.col("inside")).alias("start"), "length")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Per document what stays when strings of LENGTH bytes that stand earlier are cut out.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in the
    same one; where different texts share an id, a hash of the text decides, and a
    null id comes first. Strings are judged on the texts as given, and every byte
    that such a string covers goes. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept`` (the other bytes). A null text is
    empty. Rows that repeat each other completely count once and get equal results.
    """
    docs = _numbered(docs)
    named = materialize(_names_of_texts(docs), "suffix_names")
    shards = _shards(named)
    # A text that equals an earlier one is removed as a whole, so only first copies are searched.
    first = named.groupBy("_text").agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    first = materialize(first, "first_copies")
    repeated = materialize(_repeated_names(named, shards), "repeated_names").join(first, "_row", "left_semi").dropDuplicates(["_row"])
    # Both sides meet by _row, so a row that repeats another is dropped without a further shuffle.
    texts = docs.join(repeated, "_row").dropDuplicates(["_row"])
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    runs = _suffix_runs(texts.select(order.alias("_id"), "_row", "text", "repeated"), 4 * shards)
    spans = _repeated_spans(runs).groupBy("_row").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    found = materialize(first.join(spans, "_row", "left").withColumn("is_first", F.lit(True)), "repeated_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, counts, kept = [], [], []
            for text, spans, is_first in zip(*(batch[c].to_pylist() for c in ("text", "spans", "is_first"))):
                data = np.frombuffer(text.encode(), np.uint8)
                gone = np.full(len(data), not is_first and len(data) >= LENGTH)
                for span in spans or ():
                    gone[span["start"] : span["start"] + span["size"]] = True
                removed.append(int(gone.sum()))
                counts.append(int(np.count_nonzero(np.diff(gone, prepend=False) & gone)))
                kept.append(data[~gone].tobytes())
            sizes = [a + len(b) for a, b in zip(removed, kept)]
            columns = [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (sizes, removed, counts)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = docs.join(found, "_row", "left").select("doc_id", "text", "spans", "is_first")
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])
    return marked.mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many bytes repeat strings of 100 bytes from earlier texts, and a digest of the rest."""
    cut = cut_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
