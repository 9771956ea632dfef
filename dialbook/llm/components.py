"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.session import run_folder
from dialbook.sources.sinks import table_materialize


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that is not itself the root.

    The root is a component's smallest node.  Every step hangs each node's
    neighbours on its smallest neighbour, first the larger ones, then the smaller
    ones, until all components are stars.  Each step is written to the checkpoint
    folder, so a lost executor costs one step and plans stay short.
    """
    links = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        links = table_materialize(links, run_folder(links.sparkSession, "components"))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b") % 1_000_003)).first()
        if now == state or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a")
                 .select(F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
