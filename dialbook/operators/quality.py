"""Integrity checks: primary keys, foreign keys and record reconciliation.

Constraints are not enforced on write; these jobs report violations as
tables instead, without removing any row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dialbook.functions.keys import key_text


def check_primary_key(df: DataFrame, cols: list[str], table_name: str) -> DataFrame:
    """Key values held by two or more rows or having a NULL part.

    Returns table_name, key_value (parts as text joined by '|'), rows.
    Counting is a partial aggregation, so a key repeated by a third of the
    table still costs one row per map task.
    """
    any_null = None
    for c in cols:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    return (counted.where((F.col("rows") > 1) | any_null)
            .select(F.lit(table_name).alias("table_name"),
                    key_text(*cols).alias("key_value"),
                    F.col("rows").cast("long").alias("rows")))


def check_foreign_key(child: DataFrame, child_cols: list[str], parent: DataFrame,
                      parent_cols: list[str], constraint_name: str) -> DataFrame:
    """Child key values without a parent row; values with a NULL part pass.

    Child and parent rows are counted together by key value, after a partial
    aggregation of both.  So hot values cannot skew the check, and a task
    holds each value once instead of sorting both sides for a join.
    """
    def keys(df: DataFrame, cols: list[str], rows: int) -> DataFrame:
        named = df.select(*[F.col(c).alias(name) for c, name in zip(cols, child_cols)])
        return named.dropna().withColumn("rows", F.lit(rows).cast("long"))

    counted = (keys(child, child_cols, 1).unionByName(keys(parent, parent_cols, 0))
               .groupBy(*child_cols).agg(F.sum("rows").alias("rows"), F.min("rows").alias("_least")))
    # a value with a parent has a row that counts 0
    return counted.where(F.col("_least") > 0).select(
        F.lit(constraint_name).alias("constraint_name"), key_text(*child_cols).alias("child_value"), "rows")


def reconcile_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
