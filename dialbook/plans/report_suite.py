"""The full report run: build the warehouse once, then write every report.

The warehouse is written first (fact table partitioned by calendar month,
customer dimension, check reports).  Two summaries of the fact table follow,
one by number, month and call type and one by day, part of the day, plan and
call type; the first is summed once more without its months, for the reports
that tell no months apart.  All reports but the two that need single
connections read these summaries, so the fact table is scanned four times in
all, however many reports there are.  Reports are written side by side below
one folder; the run returns a small table naming each report, its row count
and where it was written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, functions as F

from dialbook.plans import reports as R
from dialbook.plans import warehouse as W
from dialbook.plans.build import write_warehouse
from dialbook.session import run_folder
from dialbook.sources.sinks import table_materialize, write_table


def billing_report_frames(fact: DataFrame, numbers: DataFrame, callers: DataFrame, days: DataFrame,
                          cust: DataFrame, raw: W.RawTables) -> dict[str, DataFrame]:
    """Every report of the run, keyed by report name.

    ``numbers``, ``callers`` and ``days`` are the summaries of ``fact`` by number and month,
    by number alone, and by day.
    """
    plans, types, grades = raw.plans, raw.types, raw.nrs_descriptor
    return {
        # revenue
        "data_period": R.data_period(fact),
        "revenue_total": R.revenue_total(days),
        "revenue_by_quarter": R.revenue_by_quarter(days),
        "revenue_by_month": R.revenue_by_month(days),
        "revenue_by_customer": R.revenue_by_customer(callers),
        "customer_rank": R.customer_rank(callers),
        "customer_rank_in_month": R.customer_rank_in_month(numbers),
        "avg_cost_by_customer": R.avg_cost_by_customer(callers),
        "monthly_bills": R.monthly_bills(numbers),
        "itemised_bill": R.itemised_bill(numbers),
        "monthly_itemised_bills": R.monthly_itemised_bills(numbers),
        "revenue_by_plan": R.revenue_by_plan(days, plans),
        "revenue_by_plan_and_type": R.revenue_by_plan_and_type(days, plans, types),
        "avg_call_cost": R.avg_call_cost(days),
        "avg_cost_by_type": R.avg_cost_by_type(days, types),
        "plan_revenue_by_month": R.plan_revenue_by_month(days, plans),
        "revenue_by_county": R.revenue_by_county(callers, cust),
        "revenue_by_grade": R.revenue_by_grade(callers, cust, grades),
        "revenue_by_time_of_day": R.revenue_by_time_of_day(days, types),
        "roaming_share_by_county": R.roaming_share_by_county(callers, cust),
        # customers
        "age_distribution": R.age_distribution(cust),
        "avg_age": R.avg_age(cust),
        "grade_distribution": R.grade_distribution(cust, grades),
        "customers_by_county": R.customers_by_county(cust),
        "customers_by_location": R.customers_by_location(cust),
        "avg_tenure": R.avg_tenure(cust),
        "tenure_ranking": R.tenure_ranking(cust),
        "tenure_anomalies": R.tenure_anomalies(cust),
        "customer_360": R.customer_360(callers, cust),
        # cancellations
        "cancellations_by_date": R.cancellations_by_date(cust),
        "monthly_churn_rate": R.monthly_churn_rate(cust),
        "churn_rate_by_plan": R.churn_rate_by_plan(cust),
        # usage
        "calls_by_customer": R.calls_by_customer(callers),
        "calls_by_customer_in_month": R.calls_by_customer_in_month(numbers),
        "calls_by_time_of_day": R.calls_by_time_of_day(days),
        "calls_by_weekday": R.calls_by_weekday(days),
        "calls_by_day": R.calls_by_day(days),
        "calls_by_month": R.calls_by_month(days),
        "active_customer_count": R.active_customer_count(callers),
        "silent_customers": R.silent_customers(cust, callers),
        "last_call_by_customer": R.last_call_by_customer(callers),
        "approx_distinct_callers": R.approx_distinct_callers(numbers),
        "approx_duration_quantiles": R.approx_duration_quantiles(fact),
        "approx_top_callers": R.approx_top_callers(callers),
    }


def write_billing_reports(spark: SparkSession, tables_dir: str, folder: str | None = None,
                          parallel_reports: int = 8) -> DataFrame:
    """Write the warehouse and every report below ``folder``; return the run's index.

    ``folder`` defaults to a fresh folder below the checkpoint root.  The
    reports are independent jobs over the written warehouse, so up to
    ``parallel_reports`` of them are submitted at once from driver threads
    and share the cluster.  The index has one row per report: ``report``,
    ``rows`` (counted from the written table) and ``path``.
    """
    folder = (folder or run_folder(spark, "billing_reports")).rstrip("/")
    written = write_warehouse(spark, tables_dir, folder=f"{folder}/warehouse")
    raw = W.RawTables.load(spark, tables_dir)
    fact = spark.read.parquet(f"{written.folder}/fact")
    numbers = table_materialize(R.summary_by_number(fact), f"{folder}/summaries/numbers")
    callers = table_materialize(R.summary_by_caller(numbers), f"{folder}/summaries/callers")
    days = table_materialize(R.summary_by_day(fact), f"{folder}/summaries/days")
    frames = billing_report_frames(fact, numbers, callers, days, written.customers, raw)

    def write_one(name: str, df: DataFrame) -> DataFrame:
        path = f"{folder}/reports/{name}"
        write_table(df, path)
        return (spark.read.parquet(path)
                .agg(F.count(F.lit(1)).cast("long").alias("rows"))
                .select(F.lit(name).alias("report"), "rows", F.lit(path).alias("path")))

    with ThreadPoolExecutor(max_workers=max(1, parallel_reports)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(write_one), name, df)
                   for name, df in frames.items()]
        index = [f.result() for f in futures]
    return reduce(DataFrame.unionByName, index)
