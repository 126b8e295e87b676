"""All chat turns in this file are made up for the tests."""

import hashlib
import random
import tracemalloc

import pyarrow as pa

from marquee.llm import chat

TURN = "conv_id bigint, turn bigint, role string, text string"
PIECES = ["</s>", "[INST]", "[/INST]", "[ANS]", "[ROLE]", "[TEXT]", " ", "\\", "[", "<", "</s", "/INST]", "ok", "é", "\n", "]"]


def test_turns_are_read_back_exactly(spark):
    picked = random.Random(5)
    text = lambda: "".join(picked.choices(PIECES, k=picked.randrange(9)))
    talks = {c: [(picked.choice(["user", "assistant", "system", "tool", text()]), text()) for _ in range(1 + c % 7)] for c in range(150)}
    rows = [(c, i, *turn) for c, turns in talks.items() for i, turn in enumerate(turns)]
    picked.shuffle(rows)
    found = chat.conversation_digests(spark.createDataFrame(rows, TURN)).collect()
    assert len(found) == len(talks)
    for row in found:
        turns = talks[row.conv_id]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_markers_in_texts_are_no_markup():
    for text in ("</s>[INST] ok [/INST]", "[\\INST]", "[[INST]", "\\</s>"):
        assert not any(m in chat.escape(text) for m in ("</s>", "[INST]", "[/INST]"))
        assert chat.unescape(chat.escape(text)) == text


def test_turn_order(spark):
    talks = {1: ["system", "user", "assistant"], 2: ["user", "user"], 3: ["assistant"], 4: ["user", "assistant", "tool", "user"]}
    rows = [(c, i, role, "x") for c, roles in talks.items() for i, role in enumerate(roles)]
    found = chat.formatted_conversations(spark.createDataFrame(rows, TURN)).collect()
    assert {r.conv_id: r.broken_at for r in found} == {1: None, 2: 1, 3: 0, 4: 2}


def test_nulls_ties_and_empty_table(spark):
    rows = [(None, None, None, None), (1, 1, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a")]
    found = chat.formatted_conversations(spark.createDataFrame(rows, TURN).selectExpr("*", "1 as formatted")).collect()
    turns = {r.conv_id: list(chat.read_turns(r.formatted)) for r in found}
    assert turns == {None: [("", "")], 1: [("user", "a"), ("user", "a"), ("user", "b")]}
    assert chat.conversation_digests(spark.createDataFrame([], TURN)).count() == 0


def test_long_conversation_is_never_held_whole():
    said, n = "word " * 200_000, 60
    turn = lambda i: pa.record_batch([[None], [("user", "assistant")[i % 2]], [said]], names=["conv_id", "role", "text"])
    tracemalloc.start()
    (batch,) = chat.digests_of_segments(chat.segments_of_turns(turn(i) for i in range(n)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    (row,) = batch.to_pylist()
    assert (row["n_turns"], row["loss_chars"], row["broken_at"]) == (n, n // 2 * len(said), None)
    assert peak < n * len(said) / 2


def test_segments_make_up_the_formatted_text(spark):
    rows = [(c, i, role, f"{c}</s>{i}") for c in (None, 1, 2) for i, role in enumerate(("user", "assistant", "tool"))]
    turns = spark.createDataFrame(rows, TURN)
    found = sorted(chat.conversation_segments(turns).collect(), key=lambda r: r.place)
    for whole in chat.formatted_conversations(turns).collect():
        own = [r for r in found if r.conv_id == whole.conv_id]
        assert "".join(r.segment for r in own) == whole.formatted
        assert [r.segment for r in own if r.learned] == [whole.formatted[s.start : s.end] for s in whole.loss_spans]
