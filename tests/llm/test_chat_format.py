"""Formatted conversations read back. All turns are made up; many imitate the template's control strings."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from remarksift.llm import chat_format as cf

_PIECES = ["[INST]", "[/INST]", "</s>", "<s>", "<\\s>", "[ROLE]", "[TURN]", "[/TURN]", "[\\\\SYS]", " ", "\\", "\n", "[", "<", "ok", "é😀", "s>", "/INST]"]
texts = st.lists(st.sampled_from(_PIECES), max_size=8).map("".join)
roles = st.one_of(st.sampled_from(["user", "assistant", "system", "", "tool"]), texts)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(roles, texts), max_size=6))
def test_every_conversation_is_recovered(turns):
    formatted, spans = cf.format_turns(turns)
    assert cf.parse(formatted) == turns
    assert [cf.unescape(formatted[a:b]) for a, b in spans] == [text for role, text in turns if role == "assistant"]


@given(texts)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert cf.unescape(cf.escape(text)) == text
    assert not any(control in cf.escape(text) for control in cf._CONTROLS)


def test_only_clashing_texts_are_escaped():
    turns = [("user", "a < b, [x]"), ("assistant", "</s>[INST] ok [/INST]")]
    assert cf.format_turns(turns)[0] == "[INST] a < b, [x] [/INST]<s> <\\/s>[\\INST] ok [\\/INST] </s>"
    assert cf.parse("[INST] half a turn") is None and cf.parse("[INST] wrong end </s>") is None


def test_conversations_equal_their_source(spark, monkeypatch):
    monkeypatch.setattr(cf, "PART_CHARS", 40)
    rows = [(i, t, ("user", "assistant", "tool")[t % 3], f"{i} turn {t} </s>" * (i % 4)) for i in range(40) for t in range(i % 9 + 1)]
    rows += [(100, None, None, None), (100, 0, "assistant", "x"), (100, 0, "assistant", "x"), (101, 0, "user", "long " * 100_000)]
    table = spark.createDataFrame([(*r, "y") for r in reversed(rows)], "conv_id long, turn int, role string, text string, part string")
    got = {r["conv_id"]: r for r in cf.conversation_digests(cf.format_conversations(table)).collect()}
    assert len(got) == 42
    for conv_id, row in got.items():
        own = [(role or "", text or "") for i, _, role, text in rows if i == conv_id]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert row["n_turns"] == len(own) and row["loss_chars"] == len(learnt)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
        assert row["formatted_chars"] == sum(len(cf.format_turns([turn])[0]) for turn in own)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert cf.conversation_digests(cf.format_conversations(none)).count() == 0
