"""Find personal data in documents: fixed patterns plus a trained segment model.

The fixed patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. A semi-Markov conditional random field adds spans that miss a pattern but
read like one, such as a phone number without its country code: it scores whole
candidate segments and chooses their boundaries and types together. It learns from
the fixed patterns' own matches in a sample of the documents, whose leading marks
are hidden half of the time.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remarksift.llm import text_batches as tb
from remarksift.session import read_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile("[0-9@]")
_GAP = re.compile(r"[\x20\n\t\r]")
_WORD = re.compile(r"[\x20]|([^\x20]*[A-Za-z0-9)])?[^\x20]*")

#: The model learns from at most this many runs of at most MAX_RUN characters.
MAX_RUNS, MAX_RUN = 3000, 200
#: Pieces in one segment: a phone or card number written in groups, with the spaces between.
MAX_PIECES = 9
#: Longer segments are never personal data of these kinds.
MAX_SEGMENT = 200
ROUNDS = 6


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _at_most_255(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 3 or len(number) == 3 and number <= "255"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from left to right, found from each @ so that every character is read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        if domain := _DOMAIN.match(text, at + 1):
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns' matches, by start and then as KINDS lists them."""
    found = [(*span, "email") for span in _emails(text)]
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def segment_features(segment: str, kind: str) -> list[str]:
    """Features of a whole candidate segment for one kind."""
    digits = _digits(segment)
    shape = re.sub("[0-9]+", "9", re.sub("[A-Za-z]+", "a", segment))
    facts = [f"shape={shape[:24]}", f"digits={min(len(digits), 20)}", f"letters={any(c.isalpha() for c in segment)}"]
    if len(digits) >= 12:
        facts.append(f"luhn={luhn(digits)}")
    if "@" in segment:
        facts.append(f"at={segment.count('@')},dot={'.' in segment.rpartition('@')[2]}")
    return [f"{kind}:{fact}" for fact in (*facts, "any")]


def runs(text: str, taken: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """Stretches of space-separated words that each hold a digit or an @, outside the spans taken."""
    at = 0
    first = last = -1
    spans = iter([*taken, (len(text), len(text) + 1, "")])
    start, stop, _ = next(spans)
    while found := _TRIGGER.search(text, at):
        here = found.start()
        while stop <= here:
            at, (start, stop, _) = max(at, stop), next(spans)
        if start <= here:
            at = stop
            continue
        left = max(at, *(text.rfind(gap, at, here) + 1 for gap in " \n\t\r"))
        gap = _GAP.search(text, here, start)
        right = gap.start() if gap else min(start, len(text))
        if last >= 0 and left == last + 1 and text[last] == " ":
            last = right
        else:
            if last >= 0:
                yield first, last
            first, last = left, right
        at = right
    if last >= 0:
        yield first, last


class _Lattice:
    """A run's candidate segments: (first piece, end piece, kind, features)."""

    def __init__(self, run: str) -> None:
        self.ends = [0]
        for word in _WORD.finditer(run):
            # Punctuation at the end of a word comes off one by one.
            whole = word.end(1) if word[1] else word.start() + 1
            self.ends += range(whole, word.end() + 1) if word[0] else ()
        self.into: list[list[tuple[int, str, list[str]]]] = [[]]
        for end in range(1, len(self.ends)):
            found = []
            for start in range(max(0, end - MAX_PIECES), end):
                if self.ends[end] - self.ends[start] > MAX_SEGMENT:
                    continue
                segment = run[self.ends[start] : self.ends[end]]
                if segment[0] != " " and segment[-1] != " " and _TRIGGER.search(segment):
                    found += [(start, kind, segment_features(segment, kind)) for kind in KINDS]
            self.into.append(found)


def decode(run: str, weights: dict[str, float]) -> list[tuple[int, int, str]]:
    """The best split of a run into typed segments of at most MAX_PIECES pieces and single other pieces."""
    lattice = _Lattice(run)
    best: list[tuple[float, int, str]] = [(0.0, 0, "")]
    for end in range(1, len(lattice.ends)):
        choices = [(best[start][0] + sum(weights.get(f, 0.0) for f in features), start, kind) for start, kind, features in lattice.into[end]]
        best.append(max([(best[end - 1][0], end - 1, ""), *choices], key=lambda choice: choice[0]))
    spans, end = [], len(lattice.ends) - 1
    while end:
        _, start, kind = best[end]
        if kind:
            spans.append((lattice.ends[start], lattice.ends[end], kind))
        end = start
    return spans[::-1]


def fit_segment_model(examples: list[tuple[str, list[tuple[int, int, str]]]]) -> dict[str, float]:
    """Feature weights that raise the likelihood of the examples' splits (run, spans), by gradient steps."""
    weights: dict[str, float] = {}
    lattices = [(_Lattice(run), set(spans)) for run, spans in examples]
    for step in range(ROUNDS):
        rate = 0.5 / (1 + step)
        for lattice, spans in lattices:
            size = len(lattice.ends)
            scores = [[sum(weights.get(f, 0.0) for f in features) for _, _, features in into] for into in lattice.into]
            forward, backward = [0.0] * size, [0.0] * size
            for end in range(1, size):
                forward[end] = _log_sum([forward[end - 1], *(forward[s] + x for (s, _, _), x in zip(lattice.into[end], scores[end]))])
            paths: list[list[float]] = [[] for _ in range(size)]
            for end in range(size - 1, 0, -1):
                backward[end] = _log_sum(paths[end]) if paths[end] else 0.0
                paths[end - 1].append(backward[end])
                for (start, _, _), x in zip(lattice.into[end], scores[end]):
                    paths[start].append(backward[end] + x)
            for end in range(1, size):
                for (start, kind, features), x in zip(lattice.into[end], scores[end]):
                    expected = math.exp(forward[start] + x + backward[end] - forward[-1])
                    step_by = rate * (((lattice.ends[start], lattice.ends[end], kind) in spans) - expected)
                    if abs(step_by) > 1e-6:
                        for f in features:
                            weights[f] = weights.get(f, 0.0) + step_by
    return weights


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def training_runs(docs: DataFrame) -> DataFrame:
    """Runs of the texts with the fixed patterns' matches in them; of every second phone number only the national part."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                spans = base_spans(text or "")
                starts = [a for a, _, _ in spans]
                for first, last in runs(text or "", []):
                    inside = [s for s in spans[bisect_left(starts, first) : bisect_left(starts, last)] if s[1] <= last]
                    if inside and inside[0][2] == "phone" and " " in text[inside[0][0] : inside[0][1]] and inside[0][1] % 2:
                        start, end, kind = inside[0]
                        first = text.index(" ", start) + 1
                        inside = [(first, end, kind), *(s for s in inside[1:] if s[0] >= end)]
                    if 0 < last - first <= MAX_RUN:
                        found.append({"run": text[first:last], "spans": ",".join(f"{a - first}:{b - first}:{k}" for a, b, k in inside)})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("run", pa.string()), ("spans", pa.string())]))

    return docs.select("text").mapInArrow(collect, "run string, spans string")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base_spans`` and ``added_spans``: arrays of start, end (exclusive, in code points) and kind.

    Only ``text`` is read; null and empty texts have no spans. Spans of different
    kinds may overlap among the fixed patterns' matches; an added span never
    overlaps any. Input columns of the two names are replaced.
    """
    docs = docs.drop("base_spans", "added_spans")
    chosen = training_runs(docs).distinct().orderBy(F.xxhash64("run"), "run", "spans").limit(MAX_RUNS).collect()
    examples = [(r["run"], [(int(a), int(b), k) for a, b, k in (x.split(":") for x in r["spans"].split(",") if x)]) for r in chosen]
    weights = docs.sparkSession.sparkContext.broadcast(fit_segment_model(examples))
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("kind", T.StringType())])
    names = ("start", "end", "kind")
    arrow = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in tb.groups(batch):
                base, added = [], []
                for text in group["text"].to_pylist():
                    spans = base_spans(text) if text and _TRIGGER.search(text) else []
                    more = [
                        (first + a, first + b, kind)
                        for first, last in (runs(text, _merged(spans)) if text else ())
                        for a, b, kind in decode(text[first:last], weights.value)
                    ]
                    base.append([dict(zip(names, s)) for s in spans])
                    added.append([dict(zip(names, s)) for s in more])
                yield group.append_column("base_spans", pa.array(base, arrow)).append_column("added_spans", pa.array(added, arrow))

    new = [T.StructField(name, T.ArrayType(span)) for name in ("base_spans", "added_spans")]
    return docs.mapInArrow(find, T.StructType([*docs.schema, *new]))


def _merged(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Overlapping spans as one."""
    merged: list[tuple[int, int, str]] = []
    for start, end, kind in spans:
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]), kind)
        else:
            merged.append((start, end, kind))
    return merged


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for row in batch.select(["text", "base_spans", "added_spans"]).to_pylist():
                text = row["text"]
                spans = sorted((s["start"], s["end"], s["kind"]) for s in (*row["base_spans"], *row["added_spans"]))
                kept, at = [], 0
                for start, end, kind in _merged(spans):
                    kept += [text[at:start], f"[{kind}]"]
                    at = end
                texts.append("".join([*kept, text[at:]]) if kept else text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["base_spans", "added_spans"])

    found = find_personal_data(docs)
    return found.mapInArrow(mask, T.StructType([f for f in found.schema if f.name not in ("base_spans", "added_spans")]))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of pattern matches of each kind and all spans of personal data."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    place = {kind: i for i, kind in enumerate(KINDS)}
    order = lambda s: F.struct(s["start"].alias("a"), F.create_map(*[F.lit(x) for kv in place.items() for x in kv])[s["kind"]].alias("k"), s.alias("s"))
    both = F.transform(F.array_sort(F.transform(F.concat("base_spans", "added_spans"), order)), lambda x: x["s"])
    return found.select(
        "doc_id",
        *[F.expr(f"CAST(size(filter(base_spans, s -> s.kind = '{kind}')) AS LONG)").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
        listed(both).alias("spans"),
    )
