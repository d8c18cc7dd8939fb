"""Rearranged documents against whole-string versions, on made-up texts with odd ones among them."""

import hashlib
import random

import pytest

from remarksift.llm import fill_in_middle


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _rearranged(doc_id, text):
    """The definition, on one string."""
    digest = _sha(f"1:{doc_id}")
    one, two, plain, swapped = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    prefix, suffix = "<P>" + text[:a], "<S>" + text[b:]
    form = "spm" if swapped % 100 < 20 else "psm"
    return form, a, b - a, (suffix + prefix if form == "spm" else prefix + suffix) + "<M>" + text[a:b]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = ["".join(rng.choices("aé 漢\n<P>SM😀", k=rng.randint(1, 60))) for _ in range(150)]
    texts += ["", None, "a", "<M>", "<P", "ąč" * 100_000, "x" * fill_in_middle.PIECE_CHARS]
    return [*enumerate(texts), (3, texts[3]), (3, texts[3]), (3, "another text of a repeated id")]


def test_output_and_restored_text_equal_the_definition(spark, rows, scratch):
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, piece string, at int")
    table.write.parquet(f"{scratch}/documents.parquet")
    got = sorted(tuple(r) for r in fill_in_middle.document_infilling(spark, scratch).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256").collect())
    expected = []
    for doc_id, text in rows:
        form, prefix, middle, output = _rearranged(doc_id, text or "")
        expected.append((doc_id, len(text or ""), form, prefix, middle, _sha(output), _sha(text or "")))
    assert sorted(expected, key=repr) == sorted(got, key=repr)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


def test_texts_to_train_on_equal_the_definition(spark, rows):
    texts = fill_in_middle.infilling_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r["doc_id"], r["form"], r["text"]) for r in texts.collect())
    assert got == sorted((i, *(_rearranged(i, text or "")[k] for k in (0, 3))) for i, text in rows)


def test_no_documents_and_a_document_without_id(spark):
    schema = "doc_id long, text string"
    assert fill_in_middle.infilling_digests(spark.createDataFrame([], schema)).count() == 0
    (row,) = fill_in_middle.infilling_digests(spark.createDataFrame([(None, "some text")], schema)).collect()
    assert row["doc_id"] is None and row["restored_sha256"] == _sha("some text")
