"""Chat formatting: the best paths of reply trees as conversations, with a mask for what a model learns from.

Every reply names the message it answers. Repeated self-joins double the reach
of each message's pointer to its ancestors, so a tree of any depth takes a
logarithmic number of joins. Leaves are ranked by the total score of their
path, and each chosen path becomes one text.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control
strings inside roles and texts get a backslash after their first character,
and backslashes are doubled, so no text can start or end a turn and every text
can be restored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: The first characters of control strings (of this template and of other common ones) and what follows them.
CONTROL = r"([<\[])(?=\|im_(?:start|sep|end)\|>|/?s>|/?INST\])"
LEARNED_ROLE = "assistant"


def escaped(text: F.Column) -> F.Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def restored(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def best_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """``(tree, path, place, node)``: the messages on each tree's ``paths`` best root-to-leaf paths, in order.

    ``messages`` holds ``(tree, node, parent, score)``; ``tree`` and ``node`` together name one message and are
    not null. A message whose parent is null or missing is a root. A null score counts as 0. Paths are ranked
    by total score, ties by the leaf's node. Messages in a ring of replies have no root and are on no path.
    """
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("_known"))
    # up: the ancestor 2**k steps above; steps and total cover the messages from here to just below it.
    reach = nodes.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("_known"), F.col("parent")).alias("up"), F.lit(1).cast("long").alias("steps"),
        F.col("score").alias("total")).checkpoint()
    parents = reach.where(F.col("up").isNotNull()).select("tree", F.col("up").alias("node")).distinct()
    leaves = reach.select("tree", "node").join(parents, ["tree", "node"], "left_anti")
    most = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    levels = [reach]
    for _ in range(most.bit_length()):
        if reach.where(F.col("up").isNotNull()).isEmpty():
            break
        above = reach.select("tree", F.col("node").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"),
                             F.col("total").alias("_total"))
        reach = reach.join(above, ["tree", "up"], "left").select(
            "tree", "node", F.col("_up").alias("up"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total")).checkpoint()
        levels.append(reach)

    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "node"))
    whole = reach.where(F.col("up").isNull()).join(leaves, ["tree", "node"])
    chosen = whole.withColumn("path", rank).where(F.col("path") <= paths).select("tree", "path", (F.col("steps") - 1).alias("place"), "node")
    # From the leaves upwards: each level adds, for all messages found so far, the one 2**k steps above.
    for k, level in reversed(list(enumerate(levels))):
        ups = level.where(F.col("up").isNotNull()).select("tree", "node", "up")
        higher = chosen.join(ups, ["tree", "node"]).select("tree", "path", (F.col("place") - 2**k).alias("place"), F.col("up").alias("node"))
        chosen = chosen.unionByName(higher).checkpoint()
    return chosen


def formatted(turns: DataFrame, keys: list[str], place: str = "place") -> DataFrame:
    """One row per conversation: ``keys``, ``formatted`` and ``loss``, the spans of text to learn from.

    ``turns`` holds ``role`` and ``text``; nulls count as empty. A span is ``(start, length)`` in characters of
    ``formatted`` and covers the text of one assistant turn.
    """
    turn = F.struct(
        F.col(place).alias("place"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.groupBy(*keys).agg(F.array_sort(F.collect_list(turn)).alias("_turns"))
    pieces = rows.withColumn("_pieces", F.transform("_turns", lambda t: F.struct(
        F.concat(F.lit(START), escaped(t["role"]), F.lit(MIDDLE)).alias("head"), escaped(t["text"]).alias("body"),
        (t["role"] == LEARNED_ROLE).alias("learned"))))
    length = lambda p: F.length(p["head"]) + F.length(p["body"]) + len(END)
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
    walked = F.aggregate("_pieces", state, lambda s, p: F.struct(
        (s["at"] + length(p)).alias("at"),
        F.when(p["learned"], F.concat(s["spans"], F.array(F.struct(
            (s["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))))).otherwise(s["spans"]).alias("spans")))
    text = F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return pieces.select(*keys, text.alias("formatted"), walked["spans"].alias("loss"))


def conversations(messages: DataFrame, paths: int = 1) -> DataFrame:
    """``(tree, path, formatted, loss)`` for the best paths of each tree; see ``best_paths`` and ``formatted``."""
    texts = messages.select("tree", "node", "role", "text")
    return formatted(best_paths(messages, paths).join(texts, ["tree", "node"]), ["tree", "path"])


def turns_of(text: F.Column) -> F.Column:
    """The turns of a formatted conversation, as ``(role, text)`` with control strings restored."""
    parts = F.filter(F.split(text, r"<\|im_end\|>"), lambda part: part != "")
    split = F.transform(parts, lambda part: F.split(F.substring(part, len(START) + 1, F.length(part)), r"<\|im_sep\|>"))
    return F.transform(split, lambda p: F.struct(restored(p[0]).alias("role"), restored(p[1]).alias("text")))


def learned_text(text: F.Column, loss: F.Column) -> F.Column:
    """All text under the loss mask, restored and joined without anything between."""
    return F.array_join(F.transform(loss, lambda s: restored(F.substring(text, s["start"] + 1, s["length"]))), "")


def linear_replies(turns: DataFrame) -> DataFrame:
    """Conversations stored turn by turn, ``(conv_id, turn, role, text)``, as messages that each answer the last.

    Turns without a number come first; ties go by role and text. ``tree`` wraps ``conv_id``, so that turns without
    one are a conversation too: a struct that holds a null is not null and equals its like.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(F.struct("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text").withColumns(
        {"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(0.0)})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe it as read back from the formatted text: turns, checksums, lengths."""
    read = conversations(linear_replies(turns)).select(
        F.col("tree")["conv_id"].alias("conv_id"), "formatted", turns_of(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    content = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(content.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
