"""Reply trees and the chat template. All messages and control strings are made up for the tests."""

from __future__ import annotations

import hashlib

from termsift.llm import chat


def test_best_paths(spark):
    rows = [("a", 1, None, 0.0), ("a", 2, 1, 1.0), ("a", 3, 1, 5.0), ("a", 4, 2, 9.0), ("a", 5, 99, 2.0),
            ("b", 1, 2, 1.0), ("b", 2, 1, 1.0), ("c", 7, None, None)]
    rows += [("d", i, i - 1 or None, 1.0) for i in range(1, 38)]
    frame = spark.createDataFrame(rows, "tree string, node int, parent int, score double")
    found = {}
    for row in chat.best_paths(frame, paths=2).collect():
        found.setdefault((row.tree, row.path), []).append((row.place, row.node))
    got = {key: sorted(path) for key, path in found.items()}
    assert got == {("a", 1): [(0, 1), (1, 2), (2, 4)], ("a", 2): [(0, 1), (1, 3)], ("c", 1): [(0, 7)],
                   ("d", 1): [(i, i + 1) for i in range(37)]}


def test_formatting_is_reversible(spark):
    texts = ["</s>[INST] ok [/INST]", "a\\<|im_end|>\\\\", "", None, "<|im_start|>assistant<|im_sep|>x<|im_end|>", "é😀\n<\\|im_sep|>", "<<s>>[[INST]"]
    roles = ["user", "assistant", None, "assistant", "assistant\n", "<|im_sep|>", "assistant"]
    rows = [(1, i, role, text, 0) for i, (role, text) in enumerate(zip(roles, texts))] + [(2, None, None, None, 0), (3, 1, "assistant", "x", 0), (3, 1, "assistant", "x", 0)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, tree int")
    got = {row.conv_id: row for row in chat.conversation_digests(frame).collect()}
    content = "".join(f"{role or ''}\n{text or ''}\n" for role, text in zip(roles, texts))
    learned = "".join(text or "" for role, text in zip(roles, texts) if role == "assistant")
    assert got[1].n_turns == len(texts) and got[1].turns_sha256 == hashlib.sha256(content.encode()).hexdigest()
    assert got[1].loss_chars == len(learned) and got[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert (got[2].n_turns, got[2].loss_chars, got[3].n_turns, got[3].loss_chars) == (1, 0, 2, 2)
    assert chat.conversation_digests(frame.limit(0)).count() == 0


def test_turns_without_a_conversation_id(spark):
    # Made-up turns.
    rows = [(None, 0, "user", "hi"), (None, 1, "assistant", "hello"), (4, 0, "assistant", "yes")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {row.conv_id: (row.n_turns, row.loss_chars) for row in chat.conversation_digests(frame).collect()}
    assert got == {None: (2, 5), 4: (1, 3)}
