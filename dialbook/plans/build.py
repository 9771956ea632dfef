"""Materialise the warehouse: fact table, customer dimension and check reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, functions as F

from dialbook.functions.calendar import first_of_month
from dialbook.plans import warehouse as W
from dialbook.session import run_folder
from dialbook.sources.sinks import write_table


@dataclass
class WrittenWarehouse:
    folder: str
    fact: DataFrame
    customers: DataFrame
    key_violations: DataFrame
    orphans: DataFrame
    counts: DataFrame


def _write_all(spark: SparkSession, tables: dict[str, tuple[DataFrame, str | None]], folder: str) -> None:
    """Write independent tables at once from driver threads; they share the cluster."""
    def write_one(name: str, df: DataFrame, partition_by: str | None) -> None:
        write_table(df, f"{folder}/{name}", partition_by=partition_by)

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(write_one), name, df, part)
                   for name, (df, part) in tables.items()]
        for f in futures:
            f.result()


def write_warehouse(spark: SparkSession, tables_dir: str, folder: str | None = None,
                    as_of=W.AS_OF) -> WrittenWarehouse:
    """Build and write the warehouse below ``folder`` (a fresh run folder by default).

    The fact table is partitioned by calendar month of call_time so monthly
    reports prune whole partitions.  Integrity reports are written beside it;
    no row is removed because of them.  The fact table, the customer table
    and the key check are written together; the orphan check and the merge
    counts then read the written fact table (it holds exactly one row per
    distinct merged record), so the records are not merged a second time.
    """
    folder = folder or run_folder(spark, "warehouse")
    wh = W.build(W.RawTables.load(spark, tables_dir), as_of=as_of)
    _write_all(spark, {
        "fact": (wh.fact.withColumn("call_month", first_of_month("call_time")), "call_month"),
        "customers": (wh.customers, None),
        "primary_key_violations": (W.primary_key_violations(wh.raw), None),
    }, folder)
    written_fact = spark.read.parquet(f"{folder}/fact").select(*W.schemas.FACT.fieldNames())
    _write_all(spark, {
        "foreign_key_orphans": (W.foreign_key_orphans(written_fact, wh.current, wh.raw), None),
        "merge_counts": (W.merge_reconciliation(wh.raw, written_fact), None),
    }, folder)
    return WrittenWarehouse(
        folder=folder, fact=written_fact, customers=spark.read.parquet(f"{folder}/customers"),
        key_violations=spark.read.parquet(f"{folder}/primary_key_violations"),
        orphans=spark.read.parquet(f"{folder}/foreign_key_orphans"),
        counts=spark.read.parquet(f"{folder}/merge_counts"),
    )


__all__ = ["WrittenWarehouse", "write_warehouse"]
