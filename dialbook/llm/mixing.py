"""Mixing document sources to target weights, exactly to the word budget.

Every document gets a hash-random key.  Within a source, documents in key order
form a random sequence; whole passes over the source fill the budget, and a last
partial pass ends where the running word count reaches what is left.  Running
counts are taken over key ranges first, so only the one range that holds a
source's cut is sorted row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialbook.session import run_folder
from dialbook.sources.sinks import table_materialize

WORD = r"[^\x20\x09-\x0D]+"
# Key ranges per source: each holds a 4096th of the source's documents.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Word budget of each source, from one row (source, source_size) per source.

    Sources in code point order, null last, take the weights in turn and share
    the total.  No budget exceeds ``most`` times its source; the excess goes to
    the others by weight.  Sorted by how soon a source reaches its limit, the
    sources that do come first, so one running sum finds them all.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy("ratio", F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
               .withColumn("ratio", most * F.col("source_size") / F.col("weight")))
    full = F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    # words per unit of weight if exactly the sources before this one are at their limit
    share = (F.sum("source_size").over(every) - full) / weight_left
    # the share peaks at the first source that stays below its limit
    level = F.max(F.when(F.col("ratio") >= F.col("share"), F.col("share"))).over(every)
    limit = (most * F.col("source_size")).cast("double")
    return (weighed.withColumn("share", share).withColumn("level", level)
            .select("source", "source_size",
                    F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit).alias("target")))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3,
                seed: int = 42) -> DataFrame:
    """Add size, source_size, target and copies to every document.

    ``documents`` has doc_id, text and source.  ``copies`` says how many times the
    mix takes the document, 0 to ``most``; size times copies summed over a source
    comes within half a document of its target.  Documents without words have size
    0.  Rows equal in id and text stand or fall together.  The same rows and seed
    give the same mix under any partitioning.  Columns named like the new ones are
    replaced.
    """
    spark = documents.sparkSession
    new = ["size", "source_size", "target", "copies"]
    # the row travels in one column, so that its names meet none of those used here
    documents = documents.select(F.struct(documents.drop(*new).columns).alias("document"), "source",
                                 word_count(F.col("text")).alias("size"),
                                 F.xxhash64(F.lit(seed), "doc_id", "text").alias("mix_key"))
    sized = table_materialize(documents.select("source", "size", "mix_key"), run_folder(spark, "mix"))
    sized = sized.withColumn("range", F.shiftright("mix_key", 64 - RANGE_BITS))

    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, most)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = (targets.withColumn("passes", passes.cast("int"))
               .withColumn("left_over", F.col("target") - F.col("passes") * F.col("source_size")))

    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.withColumn("offset", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    holds_cut = ((F.col("left_over") > 0) & (F.col("offset") <= F.col("left_over"))
                 & (F.col("offset") + F.col("range_size") > F.col("left_over")))
    cut = (offsets.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
           .where(holds_cut).select("s", "range", "offset", "left_over"))
    in_order = Window.partitionBy("s").orderBy("mix_key")
    inside = sized.join(cut.withColumnRenamed("range", "r"),
                        F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    # the default frame counts rows of one key together, so they share their fate
    taken = F.col("offset") + F.sum("size").over(in_order) - F.col("size") / 2 <= F.col("left_over")
    last = (inside.withColumn("taken", taken).groupBy("s")
            .agg(F.max(F.when(F.col("taken"), F.col("mix_key"))).alias("last_key"),
                 F.first("r").alias("cut_range")))
    plan = (targets.join(last.select(F.col("s").alias("cut_source"), "last_key", "cut_range"),
                         F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .select(F.col("source").alias("s"), "source_size", "target", "passes", "last_key", "cut_range"))
    # a source may hold most documents, so its one row of the plan is copied to several tasks
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = plan.withColumn("p", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    documents = documents.withColumn("mix_part", F.pmod("mix_key", F.lit(parts)).cast("int"))
    in_last_pass = (F.shiftright("mix_key", 64 - RANGE_BITS) < F.col("cut_range")) | (
        F.col("mix_key") <= F.col("last_key"))
    return (documents.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("mix_part") == F.col("p")), "left")
            .withColumn("copies", F.col("passes") + F.when(in_last_pass, 1).otherwise(0))
            .select("document.*", *new))
