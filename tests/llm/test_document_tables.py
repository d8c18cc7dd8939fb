"""Jobs on a folder of tables, every result column against a plain version of its definition.

All texts, addresses and numbers are made up. Odd rows are among them: null and empty
texts, a very long one, a repeated row, and input columns named like the jobs' own.
"""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from remarksift.llm import decontamination, jaccard_join, line_dedup, pii, repeats, sharding, toxicity, vector_search

SPACE = " \t\n\x0b\x0c\r"
CLASHING = "_row long, _text string, shard int, size int, slot int, evidence int, contamination string"


def _sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _words(rng, count):
    return " ".join("".join(rng.choices("abcdeéž", k=rng.randint(2, 7))) for _ in range(count))


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables and the documents in it by id."""
    rng = random.Random(8)
    near, passage, leak = _words(rng, 150), _words(rng, 60), _words(rng, 14)
    texts = [_words(rng, rng.randint(1, 90)) for _ in range(25)]
    texts += [near, near + " tail", near.replace("a", "A"), f"{_words(rng, 9)} {passage}", f"{passage}\n{_words(rng, 3)} {passage}"]
    texts += [f"{_words(rng, 3)}\n\t Shared LINE \x0b\n\n\xa0{_words(rng, 2)}" for _ in range(11)]
    texts += [f"{_words(rng, 7)}. {leak.replace(' ', ', ').replace('a', 'A')}! {_words(rng, 7)}", "Tiny, item?", "ab " * 90, _words(rng, 30_000)]
    texts += ["x.y@mail.example.org 10.0.0.1 1.2.3.400 4111-1111 1111 1111 4111 1111 1111 1112 +1 (555) 010-0199 ž+12", None, "", "\n", " \t ", "a b", "A b"]
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(7 * i + 1, text, f"s{i % 3}", 1, "x", 2, 3, 4, 5, "y") for i, text in enumerate(texts)]
    _write(spark, folder, "documents", [*rows, rows[3]], f"doc_id long, text string, source string, {CLASHING}")
    items = [(1, _lower(leak)), (20, "tiny item"), (3, "nowhere to be found"), (4, None), (5, "...")]
    _write(spark, folder, "benchmark", items, "item_id long, text string")
    return folder, {row[0]: row[1] for row in rows}


def _same(found, names, expected):
    """Every document has one row, the repeated one two, with exactly the expected values."""
    rows = found.select("doc_id", *names).collect()
    assert len(rows) == len(expected) + 1
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected
    assert len(set(map(tuple, rows))) == len(expected)


def test_frequent_lines(spark, corpus):
    folder, texts = corpus
    key = lambda line: _lower(line.strip(SPACE))
    seen = {}
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            seen.setdefault(key(line), set()).add(doc_id)
    gone = {k for k, ids in seen.items() if k and len(ids) >= 10}
    expected = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in gone]
        expected[doc_id] = (len(lines), len(lines) - len(kept), _sha("\n".join(kept)))
    assert gone == {"shared line"}
    _same(line_dedup.documents_without_repeated_lines(spark, folder), ["n_lines", "n_dropped", "kept_sha256"], expected)


def test_similar_documents(spark, corpus):
    folder, texts = corpus
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", _lower(text))
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {d: d for d in sets}
    for _ in range(3):
        for a, first in sets.items():
            for b, second in sets.items():
                if first and second and 100 * len(first & second) >= 85 * len(first | second):
                    group[a] = group[b] = min(group[a], group[b])
    assert len(set(group.values())) < len(group)
    _same(jaccard_join.similar_documents(spark, folder), ["n_shingles", "component_id"], {d: (len(s), group[d]) for d, s in sets.items()})


def test_repeated_passages(spark, corpus):
    folder, texts = corpus
    seen, expected = {}, {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if seen.setdefault(data[i : i + 100], (doc_id, i)) != (doc_id, i):
                gone[i : i + 100] = True
        spans = len(re.findall("1+", "".join(map(str, gone.astype(int)))))
        expected[doc_id] = (len(data), int(gone.sum()), spans, _sha(bytes(b for b, g in zip(data, gone) if not g)))
    _same(repeats.documents_without_repeats(spark, folder), ["n_bytes", "n_removed", "n_spans", "kept_sha256"], expected)


def test_benchmark_passages(spark, corpus):
    folder, texts = corpus
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", _lower(text))
    windows = {}
    for item, text in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    expected = {}
    for doc_id, text in texts.items():
        words, hits, items = split(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if words[i] == window[0] and tuple(words[i : i + len(window)]) == window:
                    hits.update(range(i, i + len(window)))
                    items |= owners
        expected[doc_id] = (len(words), len(hits), len(items), _sha(",".join(sorted(items))), bool(hits))
    assert sum(row[4] for row in expected.values()) == 2
    names = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    _same(decontamination.benchmark_contamination(spark, folder), names, expected)


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark, corpus):
    folder, texts = corpus
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    expected, listed = {}, {}
    for doc_id, text in texts.items():
        spans = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, (p, good)) in enumerate(kinds.items()) for m in re.finditer(p, text or "") if good(m[0])]
        listed[doc_id] = [s for _, _, s in sorted(spans)]
        expected[doc_id] = (*(sum(s.startswith(k) for s in listed[doc_id]) for k in kinds), _sha(",".join(listed[doc_id])))
    found = pii.document_personal_data(spark, folder)
    _same(found, ["n_email", "n_ip", "n_card", "n_phone", "base_sha256"], expected)
    assert max(sum(row[:4]) for row in expected.values()) >= 3
    for r in found.collect():
        spans = r["spans"].split(",") if r["spans"] else []
        assert set(listed[r["doc_id"]]) <= set(spans)
        assert [int(s.split(":")[1]) for s in spans] == sorted(int(s.split(":")[1]) for s in spans)


def test_shards(spark, corpus):
    folder, texts = corpus
    rows = sharding.document_shards(spark, folder).collect()
    assert len(rows) == len(texts) + 1
    slots, homes = {}, {}
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(data, set()).add(r["shard"])
    assert set(slots) <= set(range(40)) and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(len(own) == 1 for own in homes.values())


def test_nearest_vectors(spark, scratch):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((400, 16)).astype(np.float32)
    vectors[101] = vectors[102] = vectors[100]
    _write(spark, scratch, "embeddings", [*((i, v.tolist(), 1) for i, v in enumerate(vectors)), (500, None, 1), (600, [0.0] * 16, 1)], "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in vector_search.nearest_vectors(spark, scratch).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["score"], r["vec_id"]))
    assert sorted(got) == [0, 100, 200, 300]
    hits = 0
    for query, found in got.items():
        far = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        found.sort()
        assert [rank for rank, _, _ in found] == list(range(1, 11)) and [r[1:] for r in found] == sorted(r[1:] for r in found)
        assert all(abs(score - far[i]) < 1e-12 for _, score, i in found)
        hits += len({i for _, _, i in found} & set([i for i in np.lexsort((np.arange(400), far)) if i != query][:10]))
    assert hits >= 36 and [i for _, _, i in got[100][:2]] == [101, 102]


@pytest.fixture(scope="module")
def rated(spark, tmp_path_factory):
    """Documents of which a third are marked toxic by a made-up word; some are copies, some hold a benchmark passage."""
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(400)]
    toxic = {i for i in range(400) if i % 3 == 0}
    texts = {i: " ".join(rng.choices(words, k=60) + ["zgrubx"] * (3 * (i in toxic))) for i in range(400)}
    leak = " ".join(rng.choices(words, k=20))
    texts |= {400: texts[1], 401: texts[1] + " end", 402: texts[2], 403: f"{leak} {texts[4][:50]}", 404: None, 405: ""}
    folder = str(tmp_path_factory.mktemp("rated"))
    _write(spark, folder, "documents", [(i, t, "en", "large" if i % 4 else "small", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    _write(spark, folder, "labels", [(i, 1, int(i in toxic)) for i in range(400)], "doc_id long, quality int, toxic int")
    _write(spark, folder, "benchmark", [(1, leak)], "item_id long, text string")
    return folder, texts, toxic


def test_toxicity_of_documents_without_a_label_in_training(spark, rated):
    folder, texts, toxic = rated
    rows = toxicity.document_toxicity(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 400]
    assert sum(r["predicted"] == (r["doc_id"] in toxic) for r in held) >= 0.95 * len(held)


def test_all_stages_keep_clean_documents_and_drop_the_others(spark, rated):
    folder, texts, toxic = rated
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in rows}
    assert len(kept) == len(rows)
    assert len(kept & {1, 400, 401}) == 1 and len(kept & {2, 402}) == 1 and 403 not in kept
    clean = set(range(400)) - toxic - {1, 2}
    assert len(kept & toxic) <= 0.05 * len(toxic) and len(kept & clean) >= 0.95 * len(clean)


def test_all_stages_accept_empty_tables(spark, scratch):
    _write(spark, scratch, "documents", [], "doc_id long, text string, lang string, source string, n_chars long")
    _write(spark, scratch, "labels", [], "doc_id long, quality int, toxic int")
    _write(spark, scratch, "benchmark", [], "item_id long, text string")
    assert corpus_pipeline.run(spark, scratch).count() == 0
