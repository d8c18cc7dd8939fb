"""Format conversations for training, and prove that each can be read back.

Every turn is written between control strings. A grammar without choices reads the
result back; where the recovered turns differ from the source, because a text holds
control strings of its own, that text is escaped and the conversation read again,
until both are identical. A conversation is written as parts of whole turns, so its
length is not bounded by a task's memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remarksift.llm import text_batches as tb

#: What opens and closes a turn; roles without an entry are named inside a turn of their own kind.
ROLE_MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("[SYS]", "[/SYS]")}
OTHER_ROLE, ROLE_ENDS, OTHER_END = "[ROLE]", "[TURN]", "[/TURN]"
#: Texts under the loss mask are those of this role.
LEARNT_ROLE = "assistant"
#: Code points after which a conversation goes on in another part.
PART_CHARS = 1 << 20

_CONTROLS = [mark for marks in ROLE_MARKS.values() for mark in marks] + [OTHER_ROLE, ROLE_ENDS, OTHER_END]
_CONTROL = re.compile("(" + "|".join(map(re.escape, _CONTROLS)) + ")")
_ESCAPABLE = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in _CONTROLS))
_CLOSING = {opening: (role, closing) for role, (opening, closing) in ROLE_MARKS.items()}

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])

Turn = tuple[str, str]


def escape(text: str) -> str:
    """``text`` with a backslash after the first character of every control string, escaped ones included."""
    return _ESCAPABLE.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPABLE.sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text)


def render(role: str, text: str) -> tuple[str, int]:
    """A turn between its control strings, and where its text begins."""
    if role in ROLE_MARKS:
        opening, closing = ROLE_MARKS[role]
    else:
        opening, closing = f"{OTHER_ROLE} {escape(role)} {ROLE_ENDS}", OTHER_END
    return f"{opening} {text} {closing}", len(opening) + 1


def parse(formatted: str) -> list[Turn] | None:
    """The turns of a formatted conversation; None if it does not follow the grammar.

    conversation = { opening " " text " " closing
    | "[ROLE] " role " [TURN] " text " [/TURN]" }, and a text holds no control string.
    """
    parts = _CONTROL.split(formatted)
    turns, at = [], 0
    while at + 1 < len(parts):
        between, opening = parts[at : at + 2]
        if between:
            return None
        if opening == OTHER_ROLE:
            expected, fields = [ROLE_ENDS, OTHER_END], parts[at + 2 : at + 6]
        elif opening in _CLOSING:
            expected, fields = [_CLOSING[opening][1]], parts[at + 2 : at + 4]
        else:
            return None
        texts, controls = fields[::2], fields[1::2]
        if controls != expected or not all(len(x) >= 2 and x[0] == x[-1] == " " for x in texts):
            return None
        texts = [unescape(x[1:-1]) for x in texts]
        turns.append((texts[0] if opening == OTHER_ROLE else _CLOSING[opening][0], texts[-1]))
        at += 2 * len(expected) + 2
    return turns if not parts[at] else None


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted turns and the spans of the texts to learn, in code points."""
    written = [text for _, text in turns]
    while True:
        rendered = [render(role, text) for (role, _), text in zip(turns, written)]
        formatted = "".join(x for x, _ in rendered)
        if parse(formatted) == turns:
            break
        clashing = [parse(x) != [turn] for (x, _), turn in zip(rendered, turns)]
        written = [escape(text) if clashes else text for text, clashes in zip(written, clashing)]
    spans, at = [], 0
    for (role, _), text, (whole, begins) in zip(turns, written, rendered):
        if role == LEARNT_ROLE:
            spans.append((at + begins, at + begins + len(text)))
        at += len(whole)
    return formatted, spans


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations as text: ``conv_id``, ``part`` (from 0), ``formatted`` and ``learnt`` spans.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    read. Turns go by ``turn``, nulls first, ties by role, then text; a row that
    repeats another is a turn of its own. A null role or text is an empty one. The
    parts of a conversation stand together and in order within one partition, and
    joined in order they are the whole conversation. ``learnt`` holds start and end
    (exclusive) of every assistant text in its part.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()), ("learnt", pa.list_(_SPAN))])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            part, held, size = 0, [], 0
            for _, role, text in own:
                if held and size + len(text) > PART_CHARS:
                    yield _part(conv_id, part, held)
                    part, held, size = part + 1, [], 0
                held.append((role, text))
                size += len(text)
            yield _part(conv_id, part, held)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from tb.record_batches(parts(batches), schema, "formatted")

    texts = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *texts)
    together = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return together.mapInArrow(write, "conv_id long, part long, formatted string, learnt array<struct<start:long,end:long>>")


def _part(conv_id: int | None, part: int, turns: list[Turn]) -> dict:
    formatted, spans = format_turns(turns)
    return {"conv_id": conv_id, "part": part, "formatted": formatted, "learnt": [{"start": a, "end": b} for a, b in spans]}


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text.

    Takes the result of :func:`format_conversations`, or the same rows read from a
    file and sorted again by ``conv_id`` and ``part`` within partitions. ``turns_sha256`` digests every turn as
    role, line feed, text, line feed; ``loss_chars`` and ``loss_sha256`` cover the texts
    under the loss mask.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
        + [("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            digest, learnt = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, formatted, spans in own:
                for role, text in parse(formatted):
                    digest.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in spans:
                    text = unescape(formatted[span["start"] : span["end"]])
                    learnt.update(text.encode())
                    loss_chars += len(text)
                chars += len(formatted)
            yield {
                "conv_id": conv_id,
                "n_turns": n_turns,
                "turns_sha256": digest.hexdigest(),
                "loss_chars": loss_chars,
                "loss_sha256": learnt.hexdigest(),
                "formatted_chars": chars,
            }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from tb.record_batches(conversations(batches), schema, "turns_sha256")

    return formatted.select("conv_id", "formatted", "learnt").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
