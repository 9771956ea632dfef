"""Global ranking without a single-partition window.

``rank() over (order by v desc)`` with no partition runs in one task.  Here
the distinct values are first counted (a partial aggregation), cut into
value ranges at approximate quantiles, ranked inside each range with a
partitioned window and offset by the row counts of all higher ranges.  Only
the range boundaries (a bounded list) reach the driver, and the per-range
totals (one row per range) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from dialbook.operators.joins import hot_keys, salted_join
from dialbook.session import run_folder
from dialbook.sources.sinks import table_materialize


def rank_desc(df: DataFrame, value: str, rank_col: str = "ranking", ranges: int = 64,
              salt_by: list[str] | None = None, materialize: bool = True) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows of ``df`` with a larger ``value``.

    Ties share a rank and leave gaps; a NULL value counts as larger than any
    other value.  ``salt_by`` names columns that spread rows of a very common
    value over several tasks when ranks are joined back.  With
    ``materialize`` the input is checkpointed first (to the session's
    checkpoint folder), so the quantile pass and the ranking pass read it
    instead of recomputing it.
    """
    if materialize:
        df = df.checkpoint(eager=True)
    v = F.col(value)
    key = F.concat(F.when(v.isNull(), F.lit("N")).otherwise(F.lit("V")),
                   F.coalesce(v.cast("string"), F.lit("")))
    keyed = df.withColumn("_vkey", key)
    levels = keyed.groupBy("_vkey", value).agg(F.count(F.lit(1)).alias("_n"))

    probs = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(
        levels.where(v.isNotNull()).select(v.cast("double").alias("_d"))
        .approxQuantile("_d", probs, 1.0 / (4 * ranges))))
    above = F.lit(0)
    for q in bounds:
        above = above + F.when(v.cast("double") < F.lit(q), F.lit(1)).otherwise(F.lit(0))
    levels = levels.withColumn("_range", F.when(v.isNull(), F.lit(0)).otherwise(above + 1))

    in_range = Window.partitionBy("_range").orderBy(F.col(value).desc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("_prior", F.coalesce(F.sum("_n").over(in_range), F.lit(0)))
    totals = levels.groupBy("_range").agg(F.sum("_n").alias("_range_rows"))
    higher = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_range_rows").over(higher), F.lit(0)).alias("_offset"))
    ranked = (levels.join(F.broadcast(offsets), "_range")
              .select("_vkey", (F.col("_offset") + F.col("_prior") + 1).cast("int").alias(rank_col)))

    if salt_by:
        hot = hot_keys(keyed, "_vkey")
        out = salted_join(keyed, ranked, "_vkey", hot, salt_by=salt_by, how="inner")
    else:
        out = keyed.join(ranked, "_vkey", "inner")
    return out.drop("_vkey")


def numbered(df: DataFrame, order: list, by: list[str], position: str = "position") -> DataFrame:
    """Add each row's number, from 1, in ``order`` within its group ``by``.

    A group may hold most of the rows: the rows are dealt to ranges of the whole order, each
    range is numbered for itself, and the numbers of rows in the ranges before are added.
    ``order`` must tell all rows of a group apart, and ``by`` must not be NULL.  The dealt
    rows are written to the checkpoint folder, so a repeated task sees the same ranges.
    """
    dealt = df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    dealt = table_materialize(dealt, run_folder(df.sparkSession, "numbered"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        *by, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    in_range = F.row_number().over(Window.partitionBy(*by, "_range").orderBy(*order))
    return (dealt.withColumn(position, in_range).join(offsets, [*by, "_range"])
            .withColumn(position, F.col(position) + F.col("_before")).drop("_range", "_before"))
