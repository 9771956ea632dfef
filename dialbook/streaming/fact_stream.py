"""Priced fact table maintained from arriving connection records.

Records of the three sources arrive as Parquet files in three folders.  Each
micro-batch is handled by :func:`append_new_records`:

1. the batch is reduced to distinct five-column records;
2. records already in the fact table are removed with a null-safe anti join
   against only the fact partitions (days of call_time) the batch touches,
   so a re-delivery is caught however late it comes, while the work per
   batch stays bounded by the days it covers;
3. the new records are priced exactly as in the batch warehouse build and
   appended, partitioned by call date.

Replaying a batch after a failure appends nothing twice, because step 2
sees what the first attempt wrote.  Lateness never drops a record: there is
no watermark on this path.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, StructField, StructType

from dialbook import schemas
from dialbook.operators.joins import hot_keys
from dialbook.plans.warehouse import call_classify, contracted_connections, customers_dedup, price
from dialbook.sources.sinks import stored_table

FACT_WITH_DATE = StructType(schemas.FACT.fields + [StructField("call_date", DateType(), True)])


def arriving_connections(spark: SparkSession, folders: dict[str, str],
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of five-column records from the calls, voicemails and support folders."""
    def reader(schema):
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r

    calls = call_classify(reader(schemas.CALLS).parquet(folders["calls"]))
    cols = schemas.MERGED_RECORD
    parts = [calls.select(*cols)]
    for name in ("voicemails", "customer_service"):
        typed = reader(schemas.TYPED_CONNECTIONS).parquet(folders[name])
        parts.append(typed.select(*cols[:-1], F.col("call_type_id").alias("call_type")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(FACT_WITH_DATE).parquet(fact_path)
    except AnalysisException:
        return None


def append_new_records(batch: DataFrame, contracts: DataFrame, call_rates: DataFrame,
                       fact_path: str) -> None:
    spark = batch.sparkSession
    records = batch.distinct().persist()
    try:
        days = [r[0] for r in records.select(F.to_date("call_time")).distinct().collect()]
        existing = read_fact(spark, fact_path)
        if existing is not None and days:
            known = [d for d in days if d is not None]
            touched = F.col("call_date").isin(known) if known else F.lit(False)
            if None in days:
                touched = touched | F.col("call_date").isNull()
            seen = existing.where(touched).select(*schemas.MERGED_RECORD)
            cond = [records[c].eqNullSafe(seen[c]) for c in schemas.MERGED_RECORD]
            fresh = records.join(seen, cond, "left_anti")
        else:
            fresh = records
        priced = price(contracted_connections(fresh, contracts, hot_keys(fresh, "phone_number"), dedup=False), call_rates)
        (priced.select(*schemas.FACT.fieldNames())
         .withColumn("call_date", F.to_date("call_time"))
         .hint("rebalance", "call_date")     # else every task writes a small file for every day
         .write.mode("append").partitionBy("call_date").parquet(fact_path))
    finally:
        records.unpersist()


def start_fact_stream(spark: SparkSession, folders: dict[str, str], customers: DataFrame,
                      call_rates: DataFrame, fact_path: str, checkpoint: str,
                      contracts_path: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Start the stream; returns the ``StreamingQuery``.

    The current contract per phone number is written once to
    ``contracts_path`` (default: beside the checkpoint) and read by every
    batch, instead of re-aggregating the contracts each time.  A restart reads it back, or
    writes it anew if the stop came before it was finished.
    """
    contracts_path = contracts_path or f"{checkpoint}_contracts"
    contracts = stored_table(spark, contracts_path, lambda: customers_dedup(customers))
    rates = call_rates.select("call_type_id", "plan_id", "cost_per_minute")

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        append_new_records(batch_df, contracts, rates, fact_path)

    writer = (arriving_connections(spark, folders, max_files_per_trigger)
              .writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
