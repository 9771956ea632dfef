"""Table writers.

Derived tables are written as Parquet and scanned back, which cuts lineage
and lets later jobs prune by column and partition.  Writers never delete a
path they were given: ``mode`` defaults to ``errorifexists`` and the caller
decides whether an existing table may be replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def table_materialize(df: DataFrame, path: str, partition_by=None,
                      mode: str = "errorifexists") -> DataFrame:
    """Write a query result and return a scan of the written table."""
    write_table(df, path, partition_by=partition_by, mode=mode)
    spark = SparkSession.getActiveSession() or df.sparkSession
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def folders_matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths below ``folder`` that match a glob ``pattern``; none if there is no such folder."""
    within = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = within.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(within, pattern))
    return [status.getPath().toString() for status in found or []]


def stored_table(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table stored below ``path``; it is built and written only if no earlier run finished it.

    Every attempt has a numbered folder of its own, so what a stopped run left behind is
    neither read nor removed.
    """
    for attempt in count(1):
        folder = f"{path}/{attempt}"
        if _exists(spark, f"{folder}/_SUCCESS"):
            return spark.read.parquet(folder)
        if not _exists(spark, folder):
            return table_materialize(build(), folder)


def view_define(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a named temporary view and return a scan of it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
