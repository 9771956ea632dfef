"""Row-level table edits expressed as new DataFrames.

Tables are immutable; each edit of the original batch scripts (delete,
update, lookup update, flag, fill) becomes a projection or a join that
returns a new frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, column: str, value, cond: Column, dtype: str | None = None) -> DataFrame:
    """Overwrite ``column`` with ``value`` where ``cond`` holds (adding it as NULL first)."""
    value = value if isinstance(value, Column) else F.lit(value)
    if column not in df.columns:
        df = df.withColumn(column, F.lit(None).cast(dtype or "string"))
    return df.withColumn(column, F.when(F.coalesce(cond, F.lit(False)), value).otherwise(F.col(column)))


def drop_columns(df: DataFrame, cols) -> DataFrame:
    return df.drop(*cols)


def lookup_update(df: DataFrame, dim: DataFrame, on: list[str], cols: list[str],
                  ambiguous: str = "fail") -> DataFrame:
    """Copy ``cols`` from the one matching ``dim`` row.

    No match keeps the old value (NULL for a new column); a matched NULL overwrites it.
    A row that matches several rows of ``dim`` fails the job, or with ``ambiguous="none"``
    counts as unmatched; no row is ever multiplied.
    """
    found = dim.groupBy(*on).agg(F.count(F.lit(1)).alias("_matches"), F.first(F.struct(*cols)).alias("_new"))
    if ambiguous == "none":
        found = found.where(F.col("_matches") == 1)
    out = df.join(found, on, "left")
    several = F.raise_error(F.concat(F.lit(f"several rows match on {', '.join(on)}: "), F.to_json(F.struct(*on))))
    for c in cols:
        old = F.col(c) if c in df.columns else F.lit(None)
        out = out.withColumn(c, F.when(F.col("_matches") == 1, F.col("_new")[c])
                             .when(F.col("_matches") > 1, several).otherwise(old))
    return out.drop("_matches", "_new")


def flag_if_member(df: DataFrame, other: DataFrame, on: list[str], flag: str) -> DataFrame:
    """1 where the key occurs in ``other``, else 0, without multiplying rows."""
    keys = other.select(*on).distinct().withColumn("_member", F.lit(1))
    return (df.join(keys, on, "left")
            .withColumn(flag, F.coalesce(F.col("_member"), F.lit(0)).cast("int"))
            .drop("_member"))


def delete_matching(df: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
    """Remove rows whose key occurs in ``other``."""
    return df.join(other.select(*on).distinct(), on, "left_anti")


def fill_default(df: DataFrame, defaults: dict) -> DataFrame:
    return df.fillna(defaults)
