"""Running totals over the growing fact table.

The fact table written by the fact stream is itself read as a file stream;
every new file holds only records that were new when written, so totals
count each record once.  A stateful aggregation keeps one row per key (a
bill, a day) with no watermark, so a late record still updates its own
month or day however old.  Each micro-batch emits the changed totals
(update mode), which are appended with the batch id; the current value of a
key is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dialbook.functions.calendar import first_of_month
from dialbook.streaming.fact_stream import FACT_WITH_DATE

GROUPINGS = {
    "monthly_bills": lambda: [F.col("phone_number"), first_of_month("call_time").alias("bill_month")],
    "daily_revenue": lambda: [F.to_date("call_time").alias("call_date")],
}


def start_running_totals(spark: SparkSession, fact_path: str, keys: list[Column], out_path: str,
                         checkpoint: str, available_now: bool = True):
    """Start a stream keeping calls and revenue per ``keys``; returns the query."""
    facts = (spark.readStream.schema(FACT_WITH_DATE).option("basePath", fact_path)
             .parquet(fact_path).where(F.col("call_time").isNotNull()))
    totals = facts.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("calls"),
                                      F.sum("total_cost").cast("decimal(28,2)").alias("revenue"))

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out_path)

    writer = (totals.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_totals(spark: SparkSession, out_path: str, key_names: list[str]) -> DataFrame:
    """The current total per key: its row from the latest batch that changed it."""
    try:
        changes = spark.read.parquet(out_path)
    except AnalysisException:
        return None
    latest = changes.groupBy(*key_names).agg(
        F.max_by(F.struct("calls", "revenue"), "batch_id").alias("_t"))
    return latest.select(*key_names, "_t.calls", "_t.revenue")
