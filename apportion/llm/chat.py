"""Chat-formatted conversations from reply trees.

Messages that answer one another form trees. Each root-to-leaf path is a
possible conversation; the paths of a tree are ranked by their messages' mean
score and the best ones are formatted.

Paths are found by joining the messages with themselves: after k joins every
message knows its ancestor 2^k replies up, so the number of joins grows with
the logarithm of the longest path.

A turn is its text between two control strings, with a space at each side. A
control string inside a text gets a backslash in front, after any that are
there, so formatted text can be read back without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apportion.llm.corpus import stored

# Control strings around the turns of each role; other roles are named.
TEMPLATE = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
NAMED = ("<role>", "<says>", "</role>")
LEARNED = "assistant"

_CONTROL = "|".join(re.escape(x) for x in [*sum(TEMPLATE.values(), ()), *NAMED])
_ESCAPED = re.compile(rf"\\(\\*(?:{_CONTROL}))")


def escape(text: Column) -> Column:
    """text with a backslash more before each control string."""
    return F.regexp_replace(text, rf"(\\*(?:{_CONTROL}))", r"\\$1")


def unescape(text: str) -> str:
    """The text that escape() was given."""
    return _ESCAPED.sub(r"\1", text)


def reply_chain(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as reply trees of one path:
    every row answers the one before it.

    Rows go by turn, null turns first, and rows of the same turn by role and
    text. Null roles and texts are empty.
    """
    texts = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = texts.withColumn("message", F.row_number().over(order).cast("long"))
    parent = F.when(F.col("message") > 1, F.col("message") - 1)
    return numbered.select(F.col("conv_id").alias("tree"), "message", parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the `branches` best root-to-leaf paths of each tree:
    tree, leaf, branch (1 is the best), depth (0 at the root), message.

    messages has tree, message (unique in its tree), parent (null at a root)
    and score (null counts as 0). Equal scores rank by leaf. Replies to a
    message that isn't there are left out, as are cycles.
    """
    messages = messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    # Per message: its ancestor `size` replies up, if any, and the sum of scores below that.
    hops = [stored(messages.select("tree", "message", F.col("parent").alias("up"), "score", F.lit(1).cast("long").alias("steps")), "reply-hops")]
    while not hops[-1].filter("up is not null").isEmpty() and len(hops) < 40:
        last = hops[-1]
        above = last.select("tree", F.col("message").alias("up"), F.col("up").alias("up2"), F.col("score").alias("score2"), F.col("steps").alias("steps2"))
        joined = last.filter("up is not null").join(above, ["tree", "up"])
        ended = last.filter("up is null")
        further = joined.select("tree", "message", F.col("up2").alias("up"), (F.col("score") + F.col("score2")).alias("score"), (F.col("steps") + F.col("steps2")).alias("steps"))
        hops.append(stored(further.union(ended), "reply-hops"))
    rooted = hops[-1].filter("up is null").select("tree", "message", "score", "steps")
    leaves = rooted.join(messages.select("tree", F.col("parent").alias("message")), ["tree", "message"], "left_anti")
    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("steps")), "message")
    chosen = leaves.withColumn("branch", F.row_number().over(rank)).filter(F.col("branch") <= branches)
    # From each leaf, ancestors at every distance are sums of powers of two.
    path = chosen.select("tree", F.col("message").alias("leaf"), "branch", (F.col("steps") - 1).alias("depth"), "message")
    for k in range(len(hops) - 2, -1, -1):
        size = 1 << k
        hop = hops[k].filter((F.col("steps") == size) & F.col("up").isNotNull()).select("tree", "message", "up")
        here = F.struct("depth", "message")
        both = F.array(here, F.struct((F.col("depth") - size).alias("depth"), F.col("up").alias("message")))
        nodes = F.explode(F.when(F.col("up").isNull(), F.array(here)).otherwise(both)).alias("node")
        path = path.join(hop, ["tree", "message"], "left").select("tree", "leaf", "branch", nodes)
        path = path.select("tree", "leaf", "branch", "node.depth", "node.message")
    return path


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: tree, branch, formatted, and `learned`, the
    spans of formatted (from, to, in characters) that carry the loss: the
    texts of assistant turns.

    messages is as for best_paths, with role and text (null: empty). A
    conversation has to fit a row.
    """
    role, text = F.col("role"), escape(F.coalesce("text", F.lit("")))
    before = F.concat(F.lit(f"{NAMED[0]} "), escape(F.coalesce(role, F.lit(""))), F.lit(f" {NAMED[1]} "))
    after = F.lit(f" {NAMED[2]}")
    for name, (opening, closing) in TEMPLATE.items():
        before = F.when(role == name, F.lit(f"{opening} ")).otherwise(before)
        after = F.when(role == name, F.lit(f" {closing}")).otherwise(after)
    parts = F.struct("depth", before.alias("before"), text.alias("text"), after.alias("after"), (role == LEARNED).alias("learned"))
    path = best_paths(messages, branches).join(messages.select("tree", "message", "role", "text"), ["tree", "message"])
    whole = path.groupBy("tree", "branch").agg(F.array_sort(F.collect_list(parts)).alias("turns"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, learned = [], []
            for turns in batch.column("turns").to_pylist():
                pieces, spans, at = [], [], 0
                for turn in turns:
                    start = at + len(turn["before"])
                    end = start + len(turn["text"])
                    if turn["learned"]:
                        spans.append({"from": start, "to": end})
                    pieces += [turn["before"], turn["text"], turn["after"]]
                    at = end + len(turn["after"])
                formatted.append("".join(pieces))
                learned.append(spans)
            spans = pa.array(learned, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*batch.select(["tree", "branch"]).columns, pa.array(formatted), spans], ["tree", "branch", "formatted", "learned"])

    return whole.mapInArrow(join, "tree long, branch int, formatted string, learned array<struct<from: long, to: long>>")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    roles = {opening: role for role, (opening, _) in TEMPLATE.items()}
    marks = [x for x in re.finditer(_CONTROL, formatted) if formatted[x.start() - 1 : x.start()] != "\\" or x.start() == 0]
    turns, k = [], 0
    while k < len(marks):
        opening, closing = marks[k], marks[k + 1]
        inside = unescape(formatted[opening.end() + 1 : closing.start() - 1])
        k += 2
        if opening[0] == NAMED[0]:
            turns.append((inside, unescape(formatted[closing.end() + 1 : marks[k].start() - 1])))
            k += 1
        else:
            turns.append((roles[opening[0]], inside))
    return turns


def summarise(conversations: DataFrame) -> DataFrame:
    """What formatted conversations say when read back: conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, learned in zip(batch.column("formatted").to_pylist(), batch.column("learned").to_pylist()):
                turns = parse_turns(formatted)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                loss = "".join(unescape(formatted[x["from"] : x["to"]]) for x in learned)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, loss)]
                rows.append((len(turns), digests[0], len(loss), digests[1], len(formatted)))
            columns = [pa.array(x) for x in zip(*rows)] if rows else [pa.array([], x) for x in (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), *columns], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return conversations.mapInArrow(read, kind)
