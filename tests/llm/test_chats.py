"""Chat transcripts: exact round trips, branches of reply trees, odd rows."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from millwright.llm import chats

# Pieces made up to imitate the template's own marks.
PIECES = st.lists(st.sampled_from(["\\", "### ", "assistant", ": ", "</turn>", "\n", "#", "a", "é", "%"]), max_size=12).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a: b", "", "系统"]), PIECES), max_size=5))
def test_texts_read_back_exactly(turns):
    text, spans = chats.transcript(turns)
    assert chats.read_transcript(text) == turns
    assert [chats.unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_branches_of_a_reply_tree(spark):
    # made up: 1 - 2 - 3, 2 - 4 - 5, an answer to a missing message, a circle with a branch, one tree of 40 messages
    rows = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 2, 5.0), (1, 4, 2, None), (1, 5, 4, 2.0), (1, 6, 99, 9.0),
            (2, 1, 2, 0.0), (2, 2, 1, 0.0), (2, 3, 1, 0.0)] + [(3, i, i - 1 or None, 0.0) for i in range(1, 41)]
    messages = spark.createDataFrame([(t, m, p, "user", f"m{m}", s) for t, m, p, s in rows],
                                     "tree_id int, message_id int, parent_id int, role string, text string, score double")
    paths = chats.leaf_paths(messages.select("tree_id", "message_id", "parent_id"))
    made = {}
    for r in chats.read_transcripts(chats.transcripts(messages, paths)).collect():
        made.setdefault(r.tree_id, set()).add(tuple(r.texts))
    assert made == {1: {("m1", "m2", "m3"), ("m1", "m2", "m4", "m5"), ("m6",)}, 3: {tuple(f"m{i}" for i in range(1, 41))}}
    best = chats.best_paths(paths, messages, "score", 2).select("tree_id", "leaf").distinct().collect()
    assert sorted(map(tuple, best)) == [(1, 3), (1, 6), (3, 40)]


def test_conversations_with_odd_rows(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", None), (1, 2, None, "x\\"), (1, 1, "assistant", None), (1, None, "assistant", "last"),
            (2, 5, "assistant", "long " * 50_000)]
    table = spark.createDataFrame([(*r, "clash") for r in rows],
                                  "conv_id long, turn long, role string, text string, message_id string")
    got = {r.conv_id: r for r in chats.transcript_digests(table).collect()}
    said = [("user", "hi"), ("assistant", ""), ("assistant", ""), ("", "x\\"), ("assistant", "last")]
    digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
    assert (got[1].n_turns, got[1].turns_sha256, got[1].loss_chars) == (5, digest, 4)
    assert got[1].loss_sha256 == hashlib.sha256(b"last").hexdigest()
    assert got[1].formatted_chars == len(chats.transcript(said)[0])
    assert (got[2].n_turns, got[2].loss_chars) == (1, 250_000)
    assert chats.transcript_digests(table.where("false")).count() == 0
