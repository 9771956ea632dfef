"""Monthly churn cases.

A case is one customer in one month with at least one connection: spending,
connection count, usage flags, profile and the churn label.  The fact table
is aggregated to one row per (number, month) before anything is joined, so a
number with a very large share of the traffic is a handful of rows by the
time it meets the customer dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from dialbook.functions.calendar import first_of_month, whole_years, years_two_places
from dialbook.functions.hashing import md5_bucket
from dialbook.plans.warehouse import AS_OF, CALL_TYPES, end_date

ROAMING = CALL_TYPES["roaming"]
INTERNATIONAL = CALL_TYPES["international"]


def _monthly_usage(fact: DataFrame, month_col) -> DataFrame:
    ct = F.col("call_type")
    return (fact.where(F.col("call_time").isNotNull())
            .groupBy("phone_number", month_col)
            .agg(F.sum("total_cost").cast("decimal(28,2)").alias("cost_per_month"),
                 F.count(F.lit(1)).cast("long").alias("total_calls"),
                 F.max(F.when(ct == ROAMING, 1).otherwise(0)).cast("int").alias("made_roaming"),
                 F.max(F.when(ct == INTERNATIONAL, 1).otherwise(0)).cast("int").alias("made_international")))


def case_table(fact: DataFrame, cust: DataFrame, customer_service: DataFrame,
               as_of: dt.date = AS_OF) -> DataFrame:
    """One case per (phone_number, calendar month, years pooled).

    As the original modelling step defines it: the support flag is set for a
    number that ever called customer care, tenure runs to the first day of
    the end month (or ``as_of`` while open), and a case is churned when its
    month is the end date's month minus one.
    """
    usage = _monthly_usage(fact, F.month("call_time").alias("month_num"))
    end = end_date()
    profile = cust.select(
        "phone_number", "plan_id", "nrs", "age", "county",
        years_two_places(F.coalesce(F.trunc(end, "month"), F.lit(as_of)), F.col("contract_start_date"))
        .alias("years_under_contract"),
        F.month(end).alias("_end_month"))
    callers = customer_service.select("phone_number").distinct().withColumn("made_custserv", F.lit(1))
    cases = (usage.join(profile, "phone_number", "inner")
             .join(callers, "phone_number", "left"))
    churned = F.when(F.col("_end_month").isNotNull() & (F.col("month_num") == F.col("_end_month") - 1), 1)
    return cases.select(
        F.concat(F.col("phone_number"), F.col("month_num").cast("string")).alias("case_id"),
        "phone_number", F.col("month_num").cast("int").alias("month_num"), "cost_per_month",
        "total_calls", "plan_id", "nrs", "age", "county", "years_under_contract",
        F.coalesce(F.col("made_custserv"), F.lit(0)).cast("int").alias("made_custserv"),
        "made_roaming", "made_international",
        F.coalesce(churned, F.lit(0)).cast("int").alias("churned"))


def case_table_leak_free(fact: DataFrame, cust: DataFrame, customer_service: DataFrame) -> DataFrame:
    """Monthly cases whose inputs use nothing known only after the case month.

    Months keep their year; support calls, age and tenure are measured
    within or at the end of the case month; churned means the contract ends
    in the following calendar month.
    """
    usage = _monthly_usage(fact, first_of_month("call_time").alias("case_month"))
    end = end_date()
    profile = cust.select("phone_number", "plan_id", "nrs", "county", "dob", "contract_start_date",
                          end.alias("_end"))
    support = (customer_service.where(F.col("call_time").isNotNull())
               .select("phone_number", first_of_month("call_time").alias("case_month")).distinct()
               .withColumn("made_custserv", F.lit(1)))
    cases = (usage.join(profile, "phone_number", "inner")
             .join(support, ["phone_number", "case_month"], "left"))
    month_end = F.last_day("case_month")
    churned = F.when(F.trunc("_end", "month") == F.add_months("case_month", 1), 1)
    return cases.select(
        F.concat_ws("|", "phone_number", F.date_format("case_month", "yyyy-MM")).alias("case_id"),
        "phone_number", "case_month", "cost_per_month", "total_calls", "plan_id", "nrs",
        whole_years(month_end, F.col("dob")).alias("age"), "county",
        years_two_places(month_end, F.col("contract_start_date")).alias("years_under_contract"),
        F.coalesce(F.col("made_custserv"), F.lit(0)).cast("int").alias("made_custserv"),
        "made_roaming", "made_international",
        F.coalesce(churned, F.lit(0)).cast("int").alias("churned"))


def open_contract_months(fact: DataFrame, cust: DataFrame, customer_service: DataFrame,
                         months: list[dt.date]) -> DataFrame:
    """One case per customer and month (a first day) at whose end the contract is open, with or without calls.

    The inputs are those of :func:`case_table_leak_free`.  ``month_num`` stays
    NULL, which models leave out: a model for the next month must not learn
    from a month's number.
    """
    end, month_end = end_date(), F.last_day("case_month")
    customers = (cust.select("phone_number", "plan_id", "nrs", "county", "dob", "contract_start_date",
                             end.alias("_end"), F.explode(F.array(*map(F.lit, months))).alias("case_month"))
                 .where(F.coalesce(F.col("contract_start_date") <= month_end, F.lit(True))
                        & (F.col("_end").isNull() | (F.col("_end") > month_end))))
    in_months = lambda df: df.where((F.col("call_time") >= F.lit(min(months)))
                                    & (F.col("call_time") < F.add_months(F.lit(max(months)), 1)))
    usage = _monthly_usage(in_months(fact), first_of_month("call_time").alias("case_month"))
    support = (in_months(customer_service).select("phone_number", first_of_month("call_time").alias("case_month"))
               .distinct().withColumn("made_custserv", F.lit(1)))
    cases = (customers.join(usage, ["phone_number", "case_month"], "left")
             .join(support, ["phone_number", "case_month"], "left"))
    counted = {c: F.coalesce(c, F.lit(0)) for c in ("made_custserv", "made_roaming", "made_international")}
    leaves = F.trunc("_end", "month") == F.add_months("case_month", 1)
    return cases.select(
        F.concat_ws("|", "phone_number", F.date_format("case_month", "yyyy-MM")).alias("case_id"),
        "phone_number", "case_month", F.lit(None).cast("int").alias("month_num"),
        F.coalesce("cost_per_month", F.lit(0)).cast("decimal(28,2)").alias("cost_per_month"),
        F.coalesce("total_calls", F.lit(0)).cast("long").alias("total_calls"), "plan_id", "nrs",
        whole_years(month_end, F.col("dob")).alias("age"), "county",
        years_two_places(month_end, F.col("contract_start_date")).alias("years_under_contract"),
        *[value.cast("int").alias(name) for name, value in counted.items()],
        F.when(leaves, 1).otherwise(0).cast("int").alias("churned"))


def case_count(cases: DataFrame) -> DataFrame:
    return cases.agg(F.count(F.lit(1)).cast("long").alias("cases"),
                     F.count(F.when(F.col("churned") == 1, 1)).cast("long").alias("churned_cases"))


# ---------------------------------------------------------------- sampling

TEST_MAX_BUCKET = 20     # buckets 0..20 of 100 form the test sample
KEEP_ABOVE = 80          # non-churning training cases in buckets above this stay


def assign_samples(cases: DataFrame, seed: str = "0", max_bucket: int = TEST_MAX_BUCKET) -> DataFrame:
    """Add bucket (0..99, md5 of seed and case_id) and sample ('test' or 'train')."""
    bucket = md5_bucket("case_id", seed)
    return (cases.withColumn("bucket", bucket)
            .withColumn("sample", F.when(F.col("bucket") <= max_bucket, "test").otherwise("train")))


def split_test(cases: DataFrame, seed: str = "0", max_bucket: int = TEST_MAX_BUCKET) -> DataFrame:
    return assign_samples(cases, seed, max_bucket).where(F.col("sample") == "test").drop("sample")


def split_train(cases: DataFrame, seed: str = "0", max_bucket: int = TEST_MAX_BUCKET) -> DataFrame:
    return assign_samples(cases, seed, max_bucket).where(F.col("sample") == "train").drop("sample")


def target_view(test: DataFrame) -> DataFrame:
    return test.select("case_id", "churned")


def undersample(train: DataFrame, keep_above: int = KEEP_ABOVE, seed: str = "0") -> DataFrame:
    """Keep every churner and the non-churners whose bucket exceeds ``keep_above``."""
    if "bucket" not in train.columns:
        train = train.withColumn("bucket", md5_bucket("case_id", seed))
    return train.where((F.col("churned") == 1) | (F.col("bucket") > keep_above))


# ---------------------------------------------------------------- attribute profile

def model_attributes(train: DataFrame, target: str = "churned", identifier: str = "phone_number",
                     skip=("case_id", "bucket", "sample")) -> DataFrame:
    """Type, role, NULL count and distinct count of every column fed to a model.

    One aggregation pass computes all counts; the single result row is then
    unpivoted to one row per attribute.
    """
    fields = [f for f in train.schema.fields if f.name not in skip]
    aggs = []
    for f in fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).cast("long").alias(f"n_{f.name}"))
        aggs.append(F.count_distinct(F.col(f.name)).cast("long").alias(f"d_{f.name}"))
    stats = train.agg(*aggs)
    rows = []
    for f in fields:
        kind = "categorical" if f.dataType.typeName() == "string" else "numerical"
        role = "target" if f.name == target else "identifier" if f.name == identifier else "input"
        rows.append(F.struct(F.lit(f.name).alias("attribute_name"), F.lit(kind).alias("attribute_type"),
                             F.lit(role).alias("role"), F.col(f"n_{f.name}").alias("nulls"),
                             F.col(f"d_{f.name}").alias("distinct_values")))
    return stats.select(F.explode(F.array(*rows)).alias("a")).select("a.*")
