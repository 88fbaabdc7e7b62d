"""Formatting reply trees as conversations for training.

In a reply tree several answers may follow one message.  Each path from the root to
a leaf is one possible conversation.  The paths are found by repeated self-joins that
double the distance covered each time, ranked by score within their tree, and the best
ones are written out with a chat template.  A loss mask tells which characters the
model learns to produce: the assistant's texts.

The template's control strings are escaped inside roles and texts, so a formatted
conversation can be read back without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargevol.llm.tables import stage

START, END = "<|im_start|>", "<|im_end|>"

# Control strings of this and other common templates, without their first character.
_CONTROLS = r"(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"
_ESCAPE = r"([<\[])(\\*)" + _CONTROLS
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _CONTROLS)

NODE_COLUMNS = ("tree_id", "node_id", "parent_id", "role", "text", "score")


def escaped(text: Column) -> Column:
    """Puts one more backslash after the first character of each control string."""
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2$3")


def unescaped(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def chain(conversations: DataFrame) -> DataFrame:
    """Conversations without branches (``conv_id, turn, role, text``) as reply trees.

    Each row answers the one before it by turn; rows of one turn follow by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.withColumn("node_id", F.row_number().over(order).cast("long")).select(
        F.col("conv_id").alias("tree_id"),
        "node_id",
        F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def leaf_paths(nodes: DataFrame) -> DataFrame:
    """``tree_id, leaf, node_id, up`` for all nodes from each leaf to its root, ``up`` steps above the leaf."""
    inner = nodes.select("tree_id", F.col("parent_id").alias("node_id"))
    paths = nodes.join(inner, ["tree_id", "node_id"], "left_anti").select(
        "tree_id", F.col("node_id").alias("leaf"), "node_id", F.lit(0).cast("long").alias("up")
    )
    total, distance = nodes.count(), 1
    jumps = nodes.where(F.col("parent_id").isNotNull()).select("tree_id", "node_id", F.col("parent_id").alias("above"))
    while not jumps.isEmpty():
        if distance > total:
            raise ValueError("some nodes are their own ancestors")
        jumps = stage(jumps, "reply-jumps")
        further = paths.join(jumps, ["tree_id", "node_id"]).select(
            "tree_id", "leaf", F.col("above").alias("node_id"), (F.col("up") + distance).alias("up")
        )
        paths = stage(paths.unionByName(further), "reply-paths")
        onward = jumps.select("tree_id", F.col("node_id").alias("from"), F.col("above").alias("node_id"))
        jumps = onward.join(jumps, ["tree_id", "node_id"]).select("tree_id", F.col("from").alias("node_id"), "above")
        distance *= 2
    return paths


def format_trees(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best conversations of each tree, formatted.

    ``nodes`` has the columns ``NODE_COLUMNS``.  A branch's score is the mean of its
    nodes' scores, a missing one counting as 0; equal branches rank by leaf id.  Returns
    ``tree_id, leaf, rank, score, formatted, loss`` with ``loss`` the spans
    (``start, end``) of the assistant's texts in ``formatted``, in code points.

    Missing roles and texts are empty.  Rows without tree or node id take no part, of
    rows with the same ids one stays, and a node whose parent is not there is a root.
    """
    nodes = nodes.where("tree_id IS NOT NULL AND node_id IS NOT NULL").select(
        "tree_id", "node_id", "parent_id", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    one = F.min(F.struct("parent_id", "role", "text", "score")).alias("n")
    nodes = stage(nodes.groupBy("tree_id", "node_id").agg(one).select("tree_id", "node_id", "n.*"), "reply-nodes")
    there = nodes.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("there"))
    linked = nodes.select("tree_id", "node_id", "parent_id").join(there, ["tree_id", "parent_id"], "left")
    linked = stage(linked.select("tree_id", "node_id", F.when(F.col("there"), F.col("parent_id")).alias("parent_id")), "reply-links")

    role = F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    turn = nodes.select("tree_id", "node_id", "score", "role", F.concat(F.lit(START), escaped(role), F.lit("\n")).alias("head"),
                        escaped(F.col("text")).alias("body"))
    path = Window.partitionBy("tree_id", "leaf").orderBy(F.desc("up"))
    size = F.length("head") + F.length("body") + len(END) + 1
    placed = leaf_paths(linked).join(turn, ["tree_id", "node_id"]).withColumn("end", F.sum(size).over(path) - len(END) - 1)
    span = F.when(F.col("role") == "assistant", F.struct((F.col("end") - F.length("body")).alias("start"), "end"))
    written = placed.groupBy("tree_id", "leaf").agg(
        F.avg("score").alias("score"),
        F.sort_array(F.collect_list(F.struct(-F.col("up"), F.concat("head", "body", F.lit(END + "\n")).alias("turn")))).alias("turns"),
        F.sort_array(F.collect_list(span)).alias("loss"),
    )
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")
    return written.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches).select(
        "tree_id", "leaf", "rank", "score", F.array_join("turns.turn", "").alias("formatted"), "loss"
    )


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns = []
    for turn in formatted.split(END + "\n")[:-1]:
        role, _, text = turn.removeprefix(START).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))
        turns.append((role, unescaped(text)))
    return turns


def digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back, as counts and digests."""

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for tree_id, text, loss in zip(frame["tree_id"], frame["formatted"], frame["loss"]):
                turns = read_back(text)
                learned = "".join(unescaped(text[span["start"]:span["end"]]) for span in loss)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((tree_id, len(turns), sha256(whole), len(learned), sha256(learned), len(text)))
            yield pd.DataFrame(rows, columns=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [column.split()[0] for column in schema.split(", ")]
    return formatted.select("tree_id", "formatted", "loss").mapInPandas(run, schema)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations without branches, and tells what can be read back from each."""
    return digests(format_trees(chain(conversations)))
