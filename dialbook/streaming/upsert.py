"""Customer dimension merged from arriving contract rows.

Contract rows arrive as Parquet files in any order and batch size; a file
may be delivered again.  The dimension is stored in buckets of phone numbers,
one row per number.  A batch reads the buckets that its numbers fall in, keeps
the winning contract of each number under the dedup order (latest start, then
dob, plan, grade and end date, NULL smallest), and writes these buckets anew;
all others stay as they are.  A maximum is idempotent and order free, so
re-applied batches change nothing and any batching gives the same dimension.

Every batch writes a version folder of its own.  A bucket's newest finished
version is the valid one, so a stop halfway leaves the former version in force.
Nothing is removed here; versions that no reader uses any more may be archived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dialbook import schemas
from dialbook.plans.warehouse import customers_dedup
from dialbook.sources.sinks import folders_matching, write_table

BUCKETS = 64


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("phone_number"), F.lit(buckets)).cast("int")


def _number(folder: str) -> int:
    """The number in a folder name like ``version=12``."""
    return int(folder.rsplit("=", 1)[1])


def bucket_folders(spark: SparkSession, out_path: str) -> dict[int, str]:
    """The folder that holds each bucket's valid rows."""
    finished = {path.rsplit("/", 1)[0] for path in folders_matching(spark, out_path, "version=*/_SUCCESS")}
    written = [path for path in folders_matching(spark, out_path, "version=*/bucket=*")
               if path.rsplit("/", 1)[0] in finished]
    return {_number(path): path for path in sorted(written, key=lambda path: _number(path.rsplit("/", 1)[0]))}


def merge_contracts(arrived: DataFrame, out_path: str, buckets: int = BUCKETS) -> None:
    """Update or insert ``arrived`` contracts in the dimension stored below ``out_path``.

    A dimension keeps the number of ``buckets`` that it was begun with.
    """
    spark = arrived.sparkSession
    touched = {row.bucket for row in arrived.select(_bucket(buckets).alias("bucket")).distinct().collect()}
    if not touched:
        return
    rows = arrived.select(*schemas.CUSTOMERS.fieldNames())
    stored = [path for bucket, path in bucket_folders(spark, out_path).items() if bucket in touched]
    if stored:
        rows = rows.unionByName(spark.read.schema(schemas.CUSTOMERS).parquet(*stored))
    version = 1 + max(map(_number, folders_matching(spark, out_path, "version=*")), default=0)
    merged = customers_dedup(rows).withColumn("bucket", _bucket(buckets)).repartition("bucket")
    write_table(merged, f"{out_path}/version={version}", partition_by="bucket")


def start_contract_upsert(spark: SparkSession, contracts_folder: str, out_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          buckets: int = BUCKETS):
    reader = spark.readStream.schema(schemas.CUSTOMERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(contracts_folder).writeStream
              .foreachBatch(lambda arrived, _: merge_contracts(arrived, out_path, buckets))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_dimension(spark: SparkSession, out_path: str) -> DataFrame:
    """The stored dimension: one row per phone number."""
    folders = bucket_folders(spark, out_path)
    if not folders:
        return spark.createDataFrame([], schemas.CUSTOMERS)
    return spark.read.schema(schemas.CUSTOMERS).parquet(*folders.values())
