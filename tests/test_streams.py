"""Streaming jobs on small arriving files: late records, re-deliveries and a restart."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from dialbook import schemas
from dialbook.plans import reports as R
from dialbook.plans import warehouse as W
from dialbook.streaming import (
    current_dimension, latest_totals, read_fact, start_contract_upsert, start_fact_stream,
    start_running_totals,
)
from dialbook.streaming.fact_stream import append_new_records
from dialbook.streaming.totals import GROUPINGS
from dialbook.streaming.upsert import bucket_folders, merge_contracts

T = dt.datetime


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def _setup(spark):
    customers = spark.createDataFrame([
        ("01 200 0001", dt.date(1980, 1, 1), 1, "A", dt.date(2019, 1, 1), None),
        ("01 200 0002", dt.date(1980, 1, 1), 2, "B", dt.date(2019, 1, 1), "2021-03-01"),
    ], schemas.CUSTOMERS)
    rates = spark.createDataFrame([(t, p, Decimal("0.10") * t) for t in range(1, 7) for p in (1, 2, 3)],
                                  schemas.CALL_RATES)
    return customers, rates


def _calls(spark, rows):
    return spark.createDataFrame(rows, schemas.CALLS)


def test_fact_stream_restart_and_redelivery(spark):
    folder = tempfile.mkdtemp(prefix="dialbook-stream-", dir="/tmp")
    customers, rates = _setup(spark)
    t1, t2 = T(2021, 1, 10, 10), T(2021, 2, 20, 20)
    first = [("a", "01 200 0001", t1, 60, "FALSE", "FALSE", t1),
             ("b", "01 200 0002", t2, 90, "TRUE", "FALSE", t2),
             ("n", "01 200 0002", None, None, None, None, t2)]
    # later files: a re-delivery five days late, a re-issue with another duration, a NULL record again
    later = [("a", "01 200 0001", t1, 60, "FALSE", "FALSE", t1 + dt.timedelta(days=5)),
             ("a", "01 200 0001", t1, 61, "FALSE", "FALSE", t1 + dt.timedelta(days=6)),
             ("n", "01 200 0002", None, None, None, None, t2 + dt.timedelta(days=1)),
             ("c", "089 000 0000", t2, 10, "FALSE", "TRUE", t2)]
    vm = spark.createDataFrame([("v", "01 200 0001", t1, 30, 5, t1)], schemas.TYPED_CONNECTIONS)
    folders = {n: f"{folder}/in/{n}" for n in ("calls", "voicemails", "customer_service")}
    _calls(spark, first).write.parquet(folders["calls"])
    vm.write.parquet(folders["voicemails"])
    spark.createDataFrame([], schemas.TYPED_CONNECTIONS).write.parquet(folders["customer_service"])
    fact_path, ckpt = f"{folder}/fact", f"{folder}/ckpt"
    _run(start_fact_stream(spark, folders, customers, rates, fact_path, ckpt))
    assert read_fact(spark, fact_path).count() == 4

    # the job stops; more files arrive; it restarts from its checkpoint
    _calls(spark, later).write.mode("append").parquet(folders["calls"])
    _calls(spark, first[:1]).write.mode("append").parquet(folders["calls"])
    _run(start_fact_stream(spark, folders, customers, rates, fact_path, ckpt))
    got = read_fact(spark, fact_path).drop("call_date")

    all_calls = _calls(spark, first + later)
    batch = W.build(W.RawTables(
        calls=all_calls, voicemails=vm, customer_service=spark.createDataFrame([], schemas.TYPED_CONNECTIONS),
        customers=customers, call_rates=rates, contract_plans=None, rate_types=None, phone_codes=None,
        nrs_descriptor=None)).fact
    assert got.count() == 6
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0

    # running bills follow the fact table, a late record updating its own month
    bills_out = f"{folder}/bills"
    _run(start_running_totals(spark, fact_path, GROUPINGS["monthly_bills"](), bills_out, f"{folder}/ckpt_bills"))
    bills = latest_totals(spark, bills_out, ["phone_number", "bill_month"])
    expected = (batch.where(F.col("call_time").isNotNull())
                .groupBy("phone_number", F.trunc(F.to_date("call_time"), "month").alias("bill_month"))
                .agg(F.count(F.lit(1)).alias("calls"), F.sum("total_cost").cast("decimal(28,2)").alias("revenue")))
    assert bills.exceptAll(expected).count() == 0 and expected.exceptAll(bills).count() == 0


def test_contract_upsert_any_order_and_repeats(spark):
    folder = tempfile.mkdtemp(prefix="dialbook-upsert-", dir="/tmp")
    rows = [("p", dt.date(1998, 3, 24), 1, "A", dt.date(2015, 1, 1), "2015-12-01"),
            ("p", dt.date(1970, 1, 1), 2, "B", dt.date(2019, 1, 1), None),
            ("q", None, 3, "C1", dt.date(2019, 1, 1), None),
            ("q", dt.date(1960, 1, 1), 1, None, dt.date(2019, 1, 1), None)]
    arrivals = f"{folder}/in"
    for batch in ([rows[1], rows[2]], [rows[0]], [rows[3]], [rows[1], rows[2]]):
        spark.createDataFrame(batch, schemas.CUSTOMERS).write.mode("append").parquet(arrivals)
    out, ckpt = f"{folder}/dim", f"{folder}/ckpt"
    _run(start_contract_upsert(spark, arrivals, out, ckpt, max_files_per_trigger=1))
    _run(start_contract_upsert(spark, arrivals, out, ckpt, max_files_per_trigger=1))
    dim = current_dimension(spark, out)
    expected = W.customers_dedup(spark.createDataFrame(rows, schemas.CUSTOMERS))
    assert dim.exceptAll(expected).count() == 0 and expected.exceptAll(dim).count() == 0


def test_contract_upsert_stores_one_row_per_number(spark, tmp_path):
    out = str(tmp_path / "dim")
    contract = lambda phone, year: (phone, None, 1, None, dt.date(year, 1, 1), None)
    batch = lambda *rows: spark.createDataFrame(list(rows), schemas.CUSTOMERS)
    assert current_dimension(spark, out).count() == 0
    merge_contracts(batch(*[contract(str(n), 2019) for n in range(40)]), out, buckets=8)
    before = bucket_folders(spark, out)
    merge_contracts(batch(contract("7", 2020), contract("7", 2018)), out, buckets=8)
    merge_contracts(batch(), out, buckets=8)
    after = bucket_folders(spark, out)
    assert sum(before[b] != after[b] for b in before) == 1      # only the bucket of number 7
    stored = {r.phone_number: r.contract_start_date.year for r in current_dimension(spark, out).collect()}
    assert stored == {str(n): 2020 if n == 7 else 2019 for n in range(40)}
    assert current_dimension(spark, out).count() == 40

    # a write that stopped halfway has no mark of success: the former version stays valid
    half = tmp_path / "dim" / "version=3" / "bucket=0"
    half.mkdir(parents=True)
    (half / "part-0.parquet").write_bytes(b"cut off")
    assert bucket_folders(spark, out) == after
    merge_contracts(batch(contract("new", 2021)), out, buckets=8)
    assert current_dimension(spark, out).count() == 41


def test_daily_totals_match_batch_report(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="dialbook-daily-", dir="/tmp")
    raw = W.RawTables.load(spark, sf0001)
    folders = {}
    for name in ("calls", "voicemails", "customer_service"):
        folders[name] = f"{folder}/in/{name}"
        getattr(raw, name).repartitionByRange(3, "recorded_at").write.parquet(folders[name])
    fact_path = f"{folder}/fact"
    _run(start_fact_stream(spark, folders, raw.customers, raw.call_rates, fact_path, f"{folder}/ckpt",
                           max_files_per_trigger=1))
    out = f"{folder}/daily"
    _run(start_running_totals(spark, fact_path, GROUPINGS["daily_revenue"](), out, f"{folder}/ckpt_daily"))
    got = latest_totals(spark, out, ["call_date"])
    fact = W.build(raw).fact.where(F.col("call_time").isNotNull())
    expected = R.calls_by_day(fact).join(
        fact.groupBy(F.to_date("call_time").alias("call_date")).agg(F.sum("total_cost").alias("revenue")),
        "call_date").select("call_date", F.col("total_calls").alias("calls"),
                            F.col("revenue").cast("decimal(28,2)").alias("revenue"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_restart_after_a_stop_while_the_contracts_were_written(spark, sf0001, tmp_path):
    raw = W.RawTables.load(spark, sf0001)
    folders = {}
    for name in ("calls", "voicemails", "customer_service"):
        folders[name] = str(tmp_path / "in" / name)
        getattr(raw, name).limit(50).coalesce(1).write.parquet(folders[name])
    half = tmp_path / "ckpt_contracts" / "1"
    half.mkdir(parents=True)
    (half / "part-0.parquet").write_bytes(b"cut off")
    _run(start_fact_stream(spark, folders, raw.customers, raw.call_rates, str(tmp_path / "fact"), str(tmp_path / "ckpt")))
    got = read_fact(spark, str(tmp_path / "fact"))
    assert got.where("plan_id is not null").count() > 0


def test_a_batch_writes_a_day_in_one_file(spark, tmp_path):
    customers, rates = _setup(spark)
    at = F.expr("timestamp_ntz'2021-01-01 00:00:00' + make_dt_interval(id % 3, 0, 0, id)")
    batch = spark.range(0, 3000, 1, 8).select(
        F.col("id").cast("string").alias("connection_id"), F.concat(F.lit("01 200 "), F.col("id") % 50).alias("phone_number"),
        at.alias("call_time"), F.lit(60).alias("duration"), F.lit(1).alias("call_type"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")     # as in a stream
    try:
        append_new_records(batch, W.customers_dedup(customers), rates, str(tmp_path / "fact"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(list((tmp_path / "fact").glob("call_date=*/*.parquet"))) == 3
    assert read_fact(spark, str(tmp_path / "fact")).count() == 3000
