"""Resharding a document collection with as few moved bytes as possible.

Old shards supply bytes, new shards have room for an equal part each, and a byte
costs nothing where it stays and one where it moves.  The cheapest flow says how
much each old shard sends to each new one.  Documents travel in hash blocks, which
are dealt to the flow's destinations largest first, so only one small table of
blocks is planned in one place, whatever the number of documents.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Blocks planned per new shard; more blocks balance finer.
BLOCKS_PER_SHARD = 256


def document_size(text: Column) -> Column:
    """UTF-8 bytes of the text, none for null, plus 8 for the id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def cheapest_flow(supply: list[int], room: list[float]) -> dict[tuple[int, int], float]:
    """Bytes that go from each old shard to each new one, with the least total moved.

    Old shard i may stay as new shard i.  All paths cost 0 (stay) or 1 (move), so
    filling the free paths first and the others after leaves no cheaper way round.
    """
    flow = {(i, i): min(supply[i], room[i]) for i in range(min(len(supply), len(room)))}
    surplus = [[i, s - flow.get((i, i), 0)] for i, s in enumerate(supply)]
    space = [[j, r - flow.get((j, j), 0)] for j, r in enumerate(room)]
    surplus, space = [s for s in surplus if s[1] > 0], [s for s in space if s[1] > 0]
    while surplus and space:
        moved = min(surplus[-1][1], space[-1][1])
        flow[surplus[-1][0], space[-1][0]] = moved
        surplus[-1][1] -= moved
        space[-1][1] -= moved
        if surplus[-1][1] <= 0:
            surplus.pop()
        if space and space[-1][1] <= 0:
            space.pop()
    return {way: size for way, size in flow.items() if size > 0}


def deal_blocks(blocks: list[tuple[int, int, int]], shards: int) -> list[int]:
    """New shard of each block (old shard, bytes, rows), following the cheapest flow."""
    supply = [0] * (1 + max((old for old, *_ in blocks), default=0))
    for old, size, _ in blocks:
        supply[old] += size
    left: dict[int, list] = {old: [] for old in range(len(supply))}
    for (old, new), size in cheapest_flow(supply, [sum(supply) / shards] * shards).items():
        heapq.heappush(left[old], (-size, new))
    dealt = [0] * len(blocks)
    for at in sorted(range(len(blocks)), key=lambda at: (-blocks[at][1], at)):
        old, size, _ = blocks[at]
        remaining, new = left[old][0]
        heapq.heapreplace(left[old], (remaining + size, new))
        dealt[at] = new
    return dealt


def reshard(documents: DataFrame, shards: int, old_shard: Column | None = None,
            blocks_per_shard: int = BLOCKS_PER_SHARD) -> DataFrame:
    """Add size, old_shard, shard and slot to every document (doc_id, text).

    ``old_shard`` (default: the file that a row comes from) names the present shard;
    in order of these names, null last, the first ones keep their number.  New shards
    are close to equal in bytes, and ``slot`` counts a shard's documents from 0 without
    gaps.  Null texts count 8 bytes.  Equal rows get slots of their own.  Columns named
    like the new ones are replaced.
    """
    spark = documents.sparkSession
    old_name = F.input_file_name() if old_shard is None else old_shard
    new = ["size", "old_shard", "shard", "slot"]
    # the row travels in one column, so that its names meet none of those used here
    documents = documents.select(F.struct(documents.drop(*new).columns).alias("document"), "doc_id", "text",
                                 old_name.cast("string").alias("old_shard"))
    names = sorted((r[0] for r in documents.select("old_shard").distinct().collect()), key=lambda n: (n is None, n or ""))
    blocks = max(1, shards * blocks_per_shard // max(1, len(names)))
    documents = documents.withColumns({
        "size": document_size(F.col("text")),
        "block": F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")})

    number = {name: i for i, name in enumerate(names)}
    filled = documents.groupBy("old_shard", "block").agg(F.sum("size"), F.count("*")).collect()
    filled.sort(key=lambda r: (number[r[0]], r[1]))
    dealt = deal_blocks([(number[r[0]], r[2], r[3]) for r in filled], shards)
    next_slot, first_slot = [0] * shards, []
    for (*_, rows), shard in zip(filled, dealt):
        first_slot.append(next_slot[shard])
        next_slot[shard] += rows
    plan = spark.createDataFrame(pa.table({
        "old": pa.array([r[0] for r in filled], pa.string()), "b": pa.array([r[1] for r in filled], pa.int32()),
        "shard": pa.array(dealt, pa.int32()), "first_slot": pa.array(first_slot, pa.int64())}))

    in_block = Window.partitionBy("old_shard", "block").orderBy("doc_id", F.xxhash64("text"))
    # the plan has at most BLOCKS_PER_SHARD rows for each new shard, or one for each old one
    return (documents.withColumn("row", F.row_number().over(in_block) - 1)
            .join(F.broadcast(plan), F.col("old_shard").eqNullSafe(F.col("old")) & (F.col("block") == F.col("b")))
            .withColumn("slot", F.col("first_slot") + F.col("row"))
            .select("document.*", *new))


def rewrite_changed(resharded: DataFrame, folder: str) -> DataFrame:
    """Write the new shards that gain or lose documents; return shard, old_shard and rewritten.

    ``folder`` must not exist; it gets one sub-folder for each rewritten shard.  A shard
    that holds exactly the documents of one old shard is left where it is.
    """
    moves = resharded.groupBy("shard", "old_shard").agg(F.count("*").alias("rows"))
    sources = moves.groupBy("shard").agg(F.count("*").alias("sources"), F.min("old_shard").alias("old_shard"))
    targets = moves.groupBy("old_shard").agg(F.count("*").alias("targets"))
    state = sources.join(targets, "old_shard", "left").select(
        "shard", "old_shard", ((F.col("sources") > 1) | (F.coalesce("targets", F.lit(2)) > 1)).alias("rewritten"))
    changed = state.where("rewritten").select("shard")
    (resharded.join(F.broadcast(changed), "shard", "left_semi").repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder))
    return state


def rewritten_shards(resharded: DataFrame, folder: str) -> DataFrame:
    """Rewrite the changed shards into ``folder`` and return the documents of all shards.

    Those of changed shards are read from ``folder``, where each shard has a sub-folder
    in the order of its slots, and those of unchanged shards from where they are.
    """
    state = rewrite_changed(resharded, folder)
    unchanged = [r.shard for r in state.where("not rewritten").collect()]
    written = resharded.sparkSession.read.schema(resharded.schema).parquet(folder).select(resharded.columns)
    return written.unionByName(resharded.where(F.col("shard").isin(unchanged))) if unchanged else written
