"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

Conversations are cut down from the end.  Starting at the longest ones, every step takes
those that end at the present length, merges them with what is left of the longer ones,
and groups both by their turns so far.  Each group is a node of the trie with its totals,
since everything below it has been counted already.  Its last turn is then stripped and
the next step goes on.

Conversations are sorted by their turns first, so that tasks can do this on neighbours.
Only the beginnings of a task's first and last conversation may go on elsewhere; these few
are finished together at the end.  Texts stay where they are: a turn travels as a digest
and its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.llm.mixing import word_count
from dialbook.operators.joins import hot_keys, salted_join
from dialbook.session import run_folder
from dialbook.sources.sinks import table_materialize

# A turn within a path: 16 bytes that identify role and text, 8 with the number of words.
STEP = 24
TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


@dataclass
class Trie:
    """``nodes`` has one row per node, ``ends`` the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns in order as one binary ``path``."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    # the length keeps a role apart from the text that follows it
    digest = F.unhex(F.md5(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said)))
    words = F.unhex(F.lpad(F.hex(word_count(said[1])), 16, "0"))
    steps = turns.select("conv_id", F.struct("turn", said[0].alias("role"), F.concat(digest, words).alias("step")).alias("t"))
    found = steps.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    found = found.select("conv_id", F.expr("unhex(array_join(transform(t.step, s -> hex(s)), ''))").alias("path"))
    if conversations is None:
        return found
    silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(found, "conv_id", "left_anti")
    return found.unionByName(silent.select("conv_id", F.unhex(F.lit("")).alias("path")))


def peel(rows: pd.DataFrame, first: bytes = b"", last: bytes = b"", part: bool = False) -> pd.DataFrame:
    """All nodes of the trie of ``rows`` (path, conv_id and totals of what ends or hangs there).

    If the rows are only ``part`` of all, nodes on the way to the paths ``first`` and
    ``last`` stay open: they are returned with what the rows contribute to them.
    """
    ended: dict[int, list] = {}
    for path, *totals in rows[["path", "conv_id", *TOTALS]].itertuples(index=False):
        ended.setdefault(len(path), []).append((path, totals))
    nodes, left = [], {}
    for length in range(max(ended, default=-STEP), -1, -STEP):
        here, left = left, {}
        for path, totals in ended.get(length, ()):
            merge(here, path, totals)
        for path, (conv, convs, children, leaves, saved) in here.items():
            if part and (first.startswith(path) or last.startswith(path)):
                nodes.append((path, conv, convs, children, leaves, saved, True))
                continue
            leaves, saved = leaves or 1, saved + (convs - 1) * int.from_bytes(path[-8:])
            nodes.append((path, conv, convs, children, leaves, saved, False))
            if path:
                merge(left, path[:-STEP], (conv, convs, 1, leaves, saved))
    return pd.DataFrame(nodes, columns=["path", "conv_id", *TOTALS, "open"])


def merge(nodes: dict[bytes, tuple], path: bytes, more: tuple) -> None:
    known = nodes.get(path)
    nodes[path] = tuple(more) if known is None else (min(known[0], more[0]), *map(sum, zip(known[1:], more[1:])))


def peel_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        if len(rows):
            yield peel(rows, rows["path"].iloc[0], rows["path"].iloc[-1], part=True)


def peel_rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rest = [rows for rows in batches if len(rows)]
    if rest:
        yield peel(pd.concat(rest))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are in the order of ``turn``, null first, then of role; turns equal in both have
    a fixed order too.  Null roles and texts count as empty ones and repeated rows as
    repeated turns.  ``conversations`` (conv_id) may name conversations without any turn,
    which end at the root.  Rows without conv_id are left out, and other columns are
    ignored.  No conversations give no nodes.

    ``nodes`` has node (an id that depends on the turns alone), depth, conv_id (the smallest
    of the conversations that begin so), parent_conv_id (that of the node above, null for
    the root), n_convs, n_children, n_leaves (ends of the trie below or at the node) and
    saved_tokens (words that need no second reading if conversations share what they can,
    below and at the node).  ``ends`` has conv_id and node.
    """
    folder = run_folder(turns.sparkSession, "conversation-trie")
    ended = table_materialize(paths(turns, conversations), f"{folder}/paths")
    # equal conversations become one row, so that no path is too frequent for a range
    zero = F.lit(0).cast("long")
    distinct = ended.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).select(
        "path", "conv_id", "n_convs", *[zero.alias(c) for c in TOTALS[1:]])
    schema = "path binary, conv_id long, " + ", ".join(f"{c} long" for c in TOTALS) + ", open boolean"
    found = table_materialize(distinct.repartitionByRange("path").sortWithinPartitions("path")
                              .mapInPandas(peel_neighbours, schema), f"{folder}/found")
    # at most the nodes above two conversations for each batch of many
    rest = found.where("open").repartition(1).mapInPandas(peel_rest, schema)
    nodes = table_materialize(found.where("not open").unionByName(rest).select(
        F.md5("path").alias("node"), F.when(F.length("path") > 0, F.md5(F.expr(f"left(path, length(path) - {STEP})")))
        .alias("parent"), (F.length("path") / STEP).cast("int").alias("depth"), "conv_id", *TOTALS), f"{folder}/nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # one node, such as the root, may have most of the others as its children
    joined = salted_join(nodes, parents, "parent", hot_keys(nodes, "parent"), salt_by=["node"])
    return Trie(joined.select("node", "depth", "conv_id", "parent_conv_id", *TOTALS),
                ended.select("conv_id", F.md5("path").alias("node")))
