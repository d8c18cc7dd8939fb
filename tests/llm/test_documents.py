"""Document operators against brute force on small made-up rows, odd ones included."""

import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

import corpus_pipeline
from remarksift.llm import decontamination, jaccard_join, line_dedup, pii, repeats, sharding, source_mix, token_counts, toxicity

SCHEMA = "doc_id long, text string, source string, shard string"


def _texts():
    """Made-up texts: random words, copies, a shared passage, repeated lines, empty and null texts."""
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(n))
    passage, near = words(40), words(120)
    texts = [words(rng.randint(1, 150)) for _ in range(20)]
    texts += [near, near + " end", near.encode().upper().decode(), near, f"{words(30)} {passage} {words(9)}", f"{passage}\n{words(5)}", "xy " * 80]
    texts += [f"{words(4)}\n  Same LINE \n{words(4)}\n\n" for _ in range(12)]
    return [*texts, "", None, " \n\t", "a b", "a b", "A b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "x") for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "no id", "s1", None)], SCHEMA)


def _pairs(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def test_lines_of_ten_documents_go(docs):
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    for doc_id, text in _pairs(docs):
        lines = (text or "").split("\n")
        kept = [x for x in lines if x.strip().lower() != "same line"]
        assert got[doc_id] == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_long_texts_take_linear_time(spark):
    # Made-up texts: many lines, then runs of digits and letters that almost match a pattern again and again.
    lines = "\n".join(f"{i % 50} same" if i % 3 else str(i) for i in range(200_000))
    table = spark.createDataFrame([(i, lines, "kept", 7) for i in range(10)], "doc_id long, text string, _dropped string, _row int")
    started = time.time()
    for r in line_dedup.drop_repeated_lines(table).collect():
        assert (r["n_lines"], r["n_dropped"], r["text"], r["_dropped"], r["_row"]) == (200_000, 200_000, "", "kept", 7)
    for text in ("1" * 1_000_000, "1." * 300_000, "a" * 1_000_000 + " @", "x@" * 300_000, "@" * 50_000, "a@b." * 100_000, "+1 " * 100_000):
        pii.base_spans(text)
        sum(1 for _ in pii.runs(text, []))
    pii.decode("12" * 500_000 + " " + "@" * 20_000, {})
    assert time.time() - started < 90


@given(st.text(alphabet="a1.@-+ _%é0", max_size=40))
def test_patterns_equal_plain_expressions(text):
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    expected = [(*m.span(), "email") for m in email.finditer(text)]
    expected += [(*m.span(), "ip") for m in ip.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    assert [s for s in pii.base_spans(text) if s[2] in ("email", "ip")] == sorted(expected)


def test_similar_documents_are_linked_by_a_forest():
    rng = np.random.default_rng(3)
    alike = np.eye(200, dtype=bool)
    alike[:120, :120] = True
    alike[150, 151] = alike[151, 150] = alike[151, 152] = alike[152, 151] = True
    links = jaccard_join._forest(alike, rng.permutation(200)).to_pylist()
    assert len(links) == 119 + 2


def test_perfect_hash_finds_every_line_and_no_other():
    rng = np.random.default_rng(1)
    hashes = np.unique(rng.integers(1, 2**63, (5000, 2)).astype(np.uint64).view(line_dedup._HASH).ravel())
    index = line_dedup.LineIndex.from_row(line_dedup.LineIndex.build(hashes[:4000], np.arange(1, 4001)).to_row())
    assert index.documents(hashes[:4000]).tolist() == list(range(1, 4001))
    assert not index.documents(hashes[4000:]).any()


def test_repeated_strings_are_cut_but_for_the_first(docs):
    seen, expected = {}, {}
    for doc_id, text in sorted(_pairs(docs), key=lambda r: -1 if r[0] is None else r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if seen.setdefault(data[i : i + 100], (doc_id, i)) != (doc_id, i):
                gone[i : i + 100] = True
        expected[doc_id] = (int(gone.sum()), bytes(b for b, g in zip(data, gone) if not g))
    got = {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in repeats.cut_repeats(docs).collect()}
    assert got == expected


def test_every_repeated_string_lies_in_one_group_with_all_its_occurrences(docs):
    texts = {doc_id: (text or "").encode() for doc_id, text in _pairs(docs)}
    places, groups = {}, {}
    for doc_id, data in texts.items():
        for i in range(len(data) - 99):
            places.setdefault(data[i : i + 100], set()).add((doc_id, i))
    for r in repeats.repeat_groups(docs).collect():
        string = texts[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert hashlib.md5(string).hexdigest() == r["repeat"] and len(string) == r["length"]
        own = groups.setdefault(string, set())
        assert (r["doc_id"], r["start"]) not in own
        own.add((r["doc_id"], r["start"]))
    assert all(len(own) > 1 for own in groups.values())
    covered = {}
    for string, own in groups.items():
        for shift in range(len(string) - 99):
            covered.setdefault(string[shift : shift + 100], []).append({(d, at + shift) for d, at in own})
    repeated = {string: own for string, own in places.items() if len(own) > 1}
    assert set(covered) == set(repeated) and len(repeated) > 500
    assert all(own in covered[string] for string, own in repeated.items())


def test_interval_tree_gives_all_maximal_repeats_with_all_occurrences():
    rng = random.Random(5)
    blocks = ["".join(rng.choices("ab", k=n)) for n in (53, 60, 7, 1)] + ["a" * 70]
    texts = [("".join(rng.choices(blocks, k=6)) + "ab" * 50)[: rng.randint(100, 168)].encode() for _ in range(60)]
    occurrences = {}
    for number, text in enumerate(texts):
        for begin in range(len(text) - 99):
            for end in range(begin + 100, len(text) + 1):
                occurrences.setdefault(text[begin:end], []).append((number, begin))

    def varied(places, step):
        """Whether the bytes beside all places differ; a text's edge differs from everything."""
        beside = [texts[n][at + step : at + step + 1] if at + step >= 0 else b"" for n, at in places]
        return b"" in beside or len(set(beside)) > 1

    repeated = {s: p for s, p in occurrences.items() if len(p) > 1}
    expected = {(len(s), frozenset(p)) for s, p in repeated.items() if varied(p, -1) and varied(p, len(s))}

    data = np.frombuffer(b"".join(texts), np.uint8)
    places = [(n, at) for n, text in enumerate(texts) for at in range(len(text) - 99)]
    bounds = np.cumsum([0, *map(len, texts)])
    at = np.array([bounds[n] + begin for n, begin in places])
    hashes = np.array([hash(data[i : i + 100].tobytes()) for i in at])
    left = np.array([data[i - 1] if begin else -1 for i, (_, begin) in zip(at, places)], dtype=np.int16)
    chosen = repeats.branching_suffixes(hashes, left)
    sizes = np.array([len(texts[n]) - begin for n, begin in places])
    order, shared = repeats.suffix_array(data, at[chosen], sizes[chosen], hashes[chosen])
    order = chosen[order]
    found = [(length, frozenset(places[i] for i in order[a:b])) for length, a, b in repeats.maximal_repeats(shared, left[order])]
    assert len(found) == len(set(found))
    assert set(found) == expected
    assert any(len(p) > 2 for _, p in expected)


@pytest.mark.parametrize("block", [512, 2])
def test_similar_groups_equal_brute_force(docs, block, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", block)
    sets = {}
    for doc_id, text in _pairs(docs):
        words = (text or "").encode().lower().decode().split()
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {d: d for d in sets}
    for _ in range(3):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and None not in (a, b):
                    group[a] = group[b] = min(group[a], group[b])
    got = jaccard_join.similar_groups(docs, 4, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {d: (len(sets[d]), group[d]) for d in sets}


def test_one_document_of_each_group_stays(docs):
    kept = jaccard_join.keep_one_of_each_group(docs, 4, 85)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert 20 in ids and not {21, 22, 23} & ids


def test_benchmark_windows_are_found_across_passes(spark, docs, monkeypatch):
    texts = dict(_pairs(docs))
    leaked = " ".join(texts[24].split()[35:55])
    benchmark = spark.createDataFrame([(1, leaked.encode().upper().decode()), (2, "not there at all"), (3, None), (None, "...")], "item_id long, text string")
    for limit in (decontamination.MAX_BROADCAST_WINDOWS, 4):
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", limit)
        found = {r["doc_id"]: r["contamination"] for r in decontamination.find_contamination(docs, benchmark).collect()}
        assert {d for d, x in found.items() if x["hits"]} == {24, 25}
        assert found[24]["hits"] == list(range(35, 55)) and found[24]["items"] == ["1"]
    cut = {r["doc_id"]: r["text"] for r in decontamination.cut_contaminated_spans(docs, benchmark).collect()}
    assert cut[24].split() == texts[24].split()[:35] + texts[24].split()[55:] and cut[0] == texts[0]


def test_short_benchmark_items_remove_only_documents_they_fill(spark, monkeypatch):
    # Made-up items and texts.
    ten = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([(1, "of the"), (2, ten), (3, "what is the capital of france")], "item_id long, text string")
    texts = ["the end of the long road", f"so {ten} and much more of it than that", "Of the!", "Q: What is the capital of France?", "nothing", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for limit in (decontamination.MAX_BROADCAST_WINDOWS, 1):
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", limit)
        kept = decontamination.remove_contaminated(docs, benchmark)
        assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 4, 5, 6]


def test_shards_keep_equal_texts_together_and_have_gapless_slots(docs):
    rows = sharding.shard_documents(docs, 5).collect()
    assert len(rows) == docs.count()
    shards, texts = {}, {}
    for r in rows:
        shards.setdefault(r["shard"], []).append(r)
        texts.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in shards.values())
    assert all(len(own) == 1 for own in texts.values())
    sizes = [sum(r["size"] for r in own) for own in shards.values()]
    assert max(sizes) <= sum(sizes) / 5 + max(r["size"] for r in rows)


@pytest.mark.parametrize(
    "weights, places",
    [
        ({"a": 5.0, "b": 3.0, "c": 1.3, "d": 1e-9}, 1000),
        ({"large": 135_000.0} | {f"s{i}": 9.0 if i % 2 else 1.0 for i in range(3000)}, 150_000),
    ],
)
def test_every_prefix_of_the_mix_is_within_one_block(spark, weights, places):
    total, block = sum(weights.values()), 3
    names = np.repeat(list(weights), [int(w / total * places) + block for w in weights.values()])
    docs = spark.createDataFrame(pa.table({"doc_id": np.arange(len(names)), "source": names, "mix_bytes": np.ones(len(names), np.int64)}))
    mixed = source_mix.mix_sources(docs, weights, block_bytes=block).select("source", "mix_slot").orderBy("mix_slot").toArrow()
    slots, sources = mixed["mix_slot"].to_numpy()[:places], mixed["source"].to_pylist()[:places]
    assert slots.tolist() == list(range(places))
    taken = dict.fromkeys(weights, 0)
    for at, source in enumerate(sources):
        share = weights[source] / total
        assert abs(taken[source] - share * at) < block
        taken[source] += 1
        assert abs(taken[source] - share * (at + 1)) < block
    assert all(abs(n - weights[source] / total * places) < block for source, n in taken.items())


def test_mixing_keeps_every_document_and_column(docs):
    mixed = source_mix.mix_sources(docs, source_mix.source_weights(docs), block_bytes=300)
    assert sorted(map(str, source_mix.in_mixed_order(mixed).select(*docs.columns).collect())) == sorted(map(str, docs.collect()))


def test_shards_of_the_pipeline_keep_the_mixed_order(spark, scratch):
    # Made-up texts of 40 kB, so that both sources fill several blocks.
    rows = [(i, f"{i} " * (40_000 // len(f"{i} ")), "large" if i % 5 else "small", None) for i in range(150)]
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    place = {r["doc_id"]: (r["mix_slot"], r["mix_offset"]) for r in mixed.collect()}
    shards = {}
    for r in corpus_pipeline.shard(spark, mixed, scratch).collect():
        shards.setdefault(r["shard"], []).append((r["slot"], place[r["doc_id"]]))
    assert sum(map(len, shards.values())) == 150 and max(map(len, shards.values())) > 2
    for own in shards.values():
        own.sort()
        assert [slot for slot, _ in own] == list(range(len(own)))
        assert [at for _, at in own] == sorted(at for _, at in own)


def test_personal_data_patterns_and_learnt_spans(spark):
    # All addresses and numbers here are made up for the test.
    text = "mail a.b@c.example.com or 10.0.0.256 10.0.0.25, card 4111 1111 1111 1111 and +1 (555) 010-0199."
    kinds = [(text[a:b], k) for a, b, k in pii.base_spans(text)]
    assert kinds == [("a.b@c.example.com", "email"), ("10.0.0.25", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (555) 010-0199", "phone")]
    weights = pii.fit_segment_model([("(555) 010-0199", [(0, 14, "phone")]), ("12 34", [])] * 5)
    assert pii.decode("(555) 010-0123", weights) == [(0, 14, "phone")] and pii.decode("12 34", weights) == []
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(rows).collect()}
    assert "[email]" in masked[1] and "4111" not in masked[1] and masked[2] is None


def test_toxicity_is_learnt_and_empty_texts_are_scored(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(300)]
    make = lambda toxic: " ".join(rng.choices(words, k=60) + ["zgrubx"] * (3 * toxic))
    fresh = [(i, make(i % 2)) for i in range(40)] + [(99, None), (100, "")]
    learnt = [(1000 + i, make(i % 3 == 0)) for i in range(300)] + [(2000, None)]
    labels = spark.createDataFrame([(1000 + i, int(i % 3 == 0)) for i in range(300)] + [(2000, None), (3000, 1)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(*row, 5) for row in [*fresh, *learnt]], "doc_id long, text string, evidence int")
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(40)) and scores[99] == scores[100] < 0.5


def test_toxicity_uses_every_labelled_text_and_n_gram(spark, monkeypatch):
    rng, seen = random.Random(7), {}
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12))
    rows = [(i, " ".join(word() for _ in range(12)), i % 2) for i in range(13_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(8)
    build = toxicity.ClassModels.__init__
    monkeypatch.setattr(toxicity.ClassModels, "__init__", lambda self, grams: seen.update(grams=len(grams)) or build(self, grams[:100]))
    monkeypatch.setattr(toxicity, "fit_logistic", lambda rows: seen.update(texts=rows.count()) or (1.0, 0.0))
    toxicity.score_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    learnt = docs.selectExpr("text", "pmod(xxhash64(text), 4) = 0 AS other")
    grams = {x for r in learnt.where("NOT other").collect() for w in r["text"].split() for p in [toxicity._padded(w)] for x in (p[k : k + 5] for k in range(13))}
    assert seen == {"grams": len(grams), "texts": learnt.where("other").count()} and len(grams) > 1_000_000 and seen["texts"] > 3000


def test_token_counts_equal_the_best_split():
    pieces = {"▁a": -1.0, "b": -2.0, "ab": -1.5, "▁": -3.0, "bb": -2.5, "▁abb": -9.0}
    best = lambda w: min([(0.0, 0)] if not w else [(best(w[len(p) :])[0] - s, best(w[len(p) :])[1] + 1) for p, s in pieces.items() if w.startswith(p)] or [(1e9, 0)])
    words = {"▁a", "▁ab", "▁abb", "▁abab"}
    assert token_counts.TokenCounter(pieces).count_words(words) == {w: best(w)[1] for w in words}


def test_operators_accept_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert repeats.cut_repeats(empty).count() == 0
    assert repeats.repeat_groups(empty).count() == 0
    assert jaccard_join.similar_groups(empty).count() == 0
    assert sharding.shard_documents(empty).count() == 0
    assert pii.find_personal_data(empty).count() == 0
    assert source_mix.mix_sources(empty, {}).count() == 0
    assert toxicity.score_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
