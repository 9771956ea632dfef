"""Reports over the built warehouse.

Each report is a function of the fact table (``fact``), the enriched
customer dimension (``cust``) and the fixed-size lookups.  Every grouped
report aggregates before it joins a lookup, so the joins see one row per
group, and Spark broadcasts the small lookups.  Sums of money are
exact decimals; means are rounded from exact cent sums and counts.
Sorting is only for presentation and always states where NULLs go.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from dialbook.functions.calendar import (
    day_name, first_of_month, month_name, period_months, time_of_day,
)
from dialbook.functions.money import cents, div_round_half_away, exact_mean, price_call
from dialbook.operators.ranking import rank_desc

JANUARY = 1
INTERNATIONAL, ROAMING = 3, 4   # call type ids


def _revenue() -> Column:
    return F.sum("total_cost").alias("revenue")


def _connections(fact: DataFrame) -> Column:
    """How many connections a row stands for: one in the fact table, more in a summary of it."""
    return F.col("connections") if "connections" in fact.columns else F.lit(1)


def _priced(fact: DataFrame) -> Column:
    return F.sum("priced") if "priced" in fact.columns else F.count("total_cost")


def _mean_cost(fact: DataFrame) -> Column:
    return exact_mean(F.sum(cents(F.col("total_cost"))), _priced(fact)).alias("avg_cost")


def _calls(fact: DataFrame, alias: str = "total_calls") -> Column:
    return F.sum(_connections(fact)).cast("long").alias(alias)


def _summary(fact: DataFrame, *keys: str | Column) -> DataFrame:
    """Fact rows summed per group, for the reports that need no single connection.

    ``call_time`` is the group's last, ``total_cost`` its exact sum; ``connections`` and
    ``priced`` count its rows and those with a cost.  The other columns are the named keys.
    """
    names = [key for key in keys if isinstance(key, str)]
    return fact.groupBy(*keys).agg(
        F.max("call_time").alias("last_call"), F.sum("total_cost").cast("decimal(18,2)").alias("total_cost"),
        _calls(fact, "connections"), _priced(fact).alias("priced"),
    ).select(*names, F.col("last_call").alias("call_time"), "total_cost", "connections", "priced")


def summary_by_number(fact: DataFrame) -> DataFrame:
    """One row per calling number, month and call type."""
    return _summary(fact, "phone_number", "call_type", first_of_month("call_time"))


def summary_by_caller(numbers: DataFrame) -> DataFrame:
    """One row per calling number and call type, from the fact table or its summary by number."""
    return _summary(numbers, "phone_number", "call_type")


def summary_by_day(fact: DataFrame) -> DataFrame:
    """One row per day, part of the day, plan and call type."""
    return _summary(fact, "plan_id", "call_type", F.to_date("call_time"), time_of_day("call_time"))



def _in_month(fact: DataFrame, month: int) -> DataFrame:
    """Fact rows whose call falls in calendar ``month`` (any year).

    On a written fact table that still carries its ``call_month`` partition
    column, the same condition on that column lets the scan skip the other
    months' partitions.
    """
    rows = fact.where(F.month("call_time") == F.lit(month))
    if "call_month" in fact.columns:
        rows = rows.where(F.month("call_month") == F.lit(month))
    return rows

# ---------------------------------------------------------------- period and revenue

def data_period(fact: DataFrame) -> DataFrame:
    span = fact.agg(F.min("call_time").alias("first_call"), F.max("call_time").alias("last_call"))
    return span.select("first_call", "last_call",
                       period_months(F.col("last_call"), F.col("first_call")).alias("period_months"))


def revenue_total(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("total_cost").cast("decimal(28,2)").alias("revenue"))


def revenue_by_quarter(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.quarter("call_time").alias("quarter")).agg(_revenue())
            .orderBy(F.col("revenue").desc_nulls_first(), F.col("quarter").asc_nulls_last()))


def revenue_by_month(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(month_name("call_time").alias("month_name")).agg(_revenue())
            .orderBy(F.col("revenue").desc_nulls_first(), F.col("month_name").asc_nulls_last()))


def revenue_by_customer(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("phone_number").agg(_revenue())
            .orderBy(F.col("revenue").desc_nulls_first(), F.col("phone_number").asc_nulls_last()))


def customer_rank(fact: DataFrame) -> DataFrame:
    """Rank of every calling number by revenue; ties share a rank and leave gaps."""
    totals = fact.groupBy("phone_number").agg(_revenue())
    ranked = rank_desc(totals, "revenue", "ranking", salt_by=["phone_number"])
    return ranked.select("phone_number", "revenue", "ranking").orderBy(
        "ranking", F.col("phone_number").asc_nulls_last())


def customer_rank_in_month(fact: DataFrame, month: int = JANUARY) -> DataFrame:
    return customer_rank(_in_month(fact, month))


def avg_cost_by_customer(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("phone_number").agg(_mean_cost(fact))
            .orderBy(F.col("avg_cost").desc_nulls_first(), F.col("phone_number").asc_nulls_last()))


def monthly_bills(fact: DataFrame, by_cost: bool = False) -> DataFrame:
    bills = fact.groupBy("phone_number", month_name("call_time").alias("month_name"),
                         F.month("call_time").alias("month_num")).agg(_revenue())
    bills = bills.select("phone_number", "month_name", "month_num", "revenue")
    if by_cost:
        return bills.orderBy(F.col("revenue").desc_nulls_first(), "month_num", "phone_number")
    return bills.orderBy(F.col("month_num").asc_nulls_last(), "phone_number")


def itemised_bill(fact: DataFrame, phone: str | None = None, month: int = JANUARY) -> DataFrame:
    """One bill: a line per call type, a subtotal and a grand total.

    Without ``phone`` it is the bill of the number with the most fact rows in ``month``, ties
    to the smallest text.  Each number carries its few lines along while the busiest is
    sought, so the fact is read once.
    """
    rows = _in_month(fact, month)
    if phone is not None:
        rows = rows.where(F.col("phone_number") == F.lit(phone))
    items = rows.groupBy("phone_number", "call_type").agg(_calls(fact, "calls"), F.sum("total_cost").alias("total"))
    bills = items.groupBy("phone_number").agg(
        F.sum("calls").alias("calls"), F.collect_list(F.struct("call_type", "total")).alias("items"))
    busiest = bills.orderBy(F.col("calls").desc(), F.col("phone_number").asc_nulls_last()).limit(1)
    lines = busiest.select("phone_number", F.inline("items")).rollup("phone_number", "call_type").agg(
        F.sum("total").cast("decimal(28,2)").alias("total"), F.grouping_id().alias("_level"))
    return (lines.orderBy("_level", F.col("call_type").asc_nulls_last())
            .select("phone_number", "call_type", "total"))


def monthly_itemised_bills(fact: DataFrame) -> DataFrame:
    """Every bill at once: item lines per call type and a subtotal per bill.

    Items are aggregated from the fact rows once; subtotals are summed from
    the items, so the fact table is read a single time.
    """
    items = (fact.where(F.col("call_time").isNotNull())
             .groupBy("phone_number", first_of_month("call_time").alias("bill_month"), "call_type")
             .agg(_calls(fact, "calls"), F.sum("total_cost").alias("total")))
    subtotals = (items.groupBy("phone_number", "bill_month")
                 .agg(F.sum("calls").cast("long").alias("calls"), F.sum("total").alias("total"))
                 .select("phone_number", "bill_month", F.lit("subtotal").alias("line"),
                         F.lit(None).cast("int").alias("call_type"), "calls", "total"))
    lines = items.select("phone_number", "bill_month", F.lit("item").alias("line"),
                         "call_type", "calls", "total")
    return lines.unionByName(subtotals).select(
        "phone_number", "bill_month", "line", "call_type", "calls",
        F.col("total").cast("decimal(28,2)").alias("total"))


def revenue_by_plan(fact: DataFrame, plans: DataFrame) -> DataFrame:
    """plans has contract_id, contract_name."""
    per_plan = fact.groupBy("plan_id").agg(_revenue())
    named = per_plan.join(plans, F.col("plan_id") == F.col("contract_id"), "inner")
    return (named.select("plan_id", F.col("contract_name").alias("plan_name"), "revenue")
            .orderBy(F.col("revenue").desc_nulls_first(), "plan_id"))


def revenue_by_plan_and_type(fact: DataFrame, plans: DataFrame, types: DataFrame) -> DataFrame:
    per_group = fact.groupBy("plan_id", "call_type").agg(_revenue())
    named = (per_group
             .join(plans, F.col("plan_id") == F.col("contract_id"), "inner")
             .join(types, F.col("call_type") == F.col("rate_type_id"), "inner"))
    return (named.select("plan_id", F.col("contract_name").alias("plan_name"), "call_type",
                         "rate_name", "revenue")
            .orderBy(F.col("revenue").desc_nulls_first(), "plan_id", "call_type"))


def avg_call_cost(fact: DataFrame) -> DataFrame:
    return fact.agg(_mean_cost(fact))


def avg_cost_by_type(fact: DataFrame, types: DataFrame) -> DataFrame:
    per_type = fact.groupBy("call_type").agg(_mean_cost(fact))
    named = per_type.join(types, F.col("call_type") == F.col("rate_type_id"), "inner")
    return (named.select("call_type", "rate_name", "avg_cost")
            .orderBy(F.col("avg_cost").desc_nulls_first(), "call_type"))


def plan_revenue_by_month(fact: DataFrame, plans: DataFrame) -> DataFrame:
    per_group = (fact.where(F.col("call_time").isNotNull())
                 .groupBy(first_of_month("call_time").alias("bill_month"), "plan_id")
                 .agg(_calls(fact, "calls"), _revenue()))
    named = per_group.join(plans, F.col("plan_id") == F.col("contract_id"), "inner")
    return (named.select("bill_month", "plan_id", F.col("contract_name").alias("plan_name"),
                         "calls", "revenue")
            .orderBy("bill_month", "plan_id"))


def _per_customer_usage(fact: DataFrame) -> DataFrame:
    return fact.groupBy("phone_number").agg(_calls(fact, "calls"), _revenue())


def revenue_by_county(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """Per county: paying customers, connections and revenue.

    The fact is reduced to one row per number before the customer join, so a
    number with a huge share of the traffic is a single row there.
    """
    usage = _per_customer_usage(fact).join(cust.select("phone_number", "county"), "phone_number", "inner")
    return (usage.groupBy("county")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.sum("calls").cast("long").alias("calls"),
                 F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_first(), F.col("county").asc_nulls_last()))


def revenue_by_grade(fact: DataFrame, cust: DataFrame, grades: DataFrame) -> DataFrame:
    usage = _per_customer_usage(fact).join(cust.select("phone_number", "nrs"), "phone_number", "inner")
    per_grade = (usage.groupBy("nrs")
                 .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                      F.sum("calls").cast("long").alias("calls"),
                      F.sum("revenue").cast("decimal(28,2)").alias("revenue")))
    named = per_grade.join(grades.select("nrs", "nrs_label"), "nrs", "inner")
    return (named.select("nrs", "nrs_label", "customers", "calls", "revenue")
            .orderBy(F.col("revenue").desc_nulls_first(), "nrs"))



def revenue_by_time_of_day(fact: DataFrame, types: DataFrame) -> DataFrame:
    """Connections and revenue per part of the day and call type, highest revenue first.

    The data behind pricing off-peak bundles.  Aggregated first; the call
    type names (``types`` has rate_type_id, rate_name) are joined to the few
    result rows, NULL for a type without a name.
    """
    per_group = (fact.groupBy(time_of_day("call_time").alias("time_of_day"), "call_type")
                 .agg(_calls(fact, "calls"), _revenue()))
    named = per_group.join(types, F.col("call_type") == F.col("rate_type_id"), "left")
    return (named.select("time_of_day", "call_type", "rate_name", "calls",
                         F.col("revenue").cast("decimal(28,2)").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_first(), F.col("time_of_day").asc_nulls_last(),
                     F.col("call_type").asc_nulls_last()))


def roaming_share_by_county(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """Per county: revenue, its roaming and international parts, and their share.

    foreign_share = (roaming + international revenue) / revenue, half away
    from zero to 4 places, computed from exact cents; NULL unless revenue is
    positive.  Numbers without a customer row are left out, as in
    :func:`revenue_by_county`.  The fact is reduced to one row per number
    before the customer join.
    """
    ct, cost = F.col("call_type"), F.col("total_cost")
    per_number = fact.groupBy("phone_number").agg(
        _revenue(),
        F.sum(F.when(ct == ROAMING, cost)).alias("roaming_revenue"),
        F.sum(F.when(ct == INTERNATIONAL, cost)).alias("international_revenue"))
    joined = per_number.join(cust.select("phone_number", "county"), "phone_number", "inner")
    zero = F.lit(0).cast("decimal(28,2)")
    per_county = joined.groupBy("county").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.coalesce(F.sum("roaming_revenue"), zero).cast("decimal(28,2)").alias("roaming_revenue"),
        F.coalesce(F.sum("international_revenue"), zero).cast("decimal(28,2)").alias("international_revenue"))
    foreign = cents(F.col("roaming_revenue") + F.col("international_revenue"))
    total = cents(F.col("revenue"))
    share = F.when(total > 0, div_round_half_away(foreign * 10000, total) / 10000.0)
    return (per_county.withColumn("foreign_share", share)
            .orderBy(F.col("foreign_share").desc_nulls_last(), F.col("county").asc_nulls_last()))


def tariff_what_if(fact: DataFrame, alternative_rates: DataFrame, plans: DataFrame) -> DataFrame:
    """Revenue per plan as billed and as it would be under ``alternative_rates``.

    ``alternative_rates`` is a rate card like call_rates (plan_id,
    call_type_id, cost_per_minute; one row per pair).  Every fact row with a
    plan is re-priced exactly as the warehouse prices it (by the second,
    half away from zero to cents); a pair missing from the card gives no
    cost, as in the fact table.  The card is a lookup, small enough to be
    broadcast, so the re-pricing runs in the scan and only per-plan partial
    sums are shuffled.  ``plans`` has contract_id, contract_name.
    """
    card = alternative_rates.select(F.col("plan_id").alias("_alt_plan"),
                                    F.col("call_type_id").alias("_alt_type"),
                                    F.col("cost_per_minute").alias("_alt_rate"))
    billed = fact.where(F.col("plan_id").isNotNull())
    repriced = billed.join(
        card,
        (F.col("plan_id") == F.col("_alt_plan")) & (F.col("call_type") == F.col("_alt_type")), "left")
    per_plan = repriced.groupBy("plan_id").agg(
        _calls(fact, "calls"), _revenue(),
        F.sum(price_call("duration", "_alt_rate")).alias("alternative_revenue"))
    named = per_plan.join(plans, F.col("plan_id") == F.col("contract_id"), "left")
    money = "decimal(28,2)"
    return (named.select(
        "plan_id", F.col("contract_name").alias("plan_name"), "calls",
        F.col("revenue").cast(money).alias("revenue"),
        F.col("alternative_revenue").cast(money).alias("alternative_revenue"),
        (F.coalesce(F.col("alternative_revenue"), F.lit(0))
         - F.coalesce(F.col("revenue"), F.lit(0))).cast(money).alias("change"))
        .orderBy("plan_id"))

# ---------------------------------------------------------------- customers

def age_distribution(cust: DataFrame) -> DataFrame:
    return (cust.groupBy("age").agg(F.count(F.lit(1)).cast("long").alias("frequency"))
            .orderBy(F.col("frequency").desc(), F.col("age").asc_nulls_last()))


def avg_age(cust: DataFrame) -> DataFrame:
    return cust.agg(exact_mean(F.sum(F.col("age").cast("long") * 100), F.count("age"),
                               "decimal(10,2)").alias("avg_age"))


def grade_distribution(cust: DataFrame, grades: DataFrame) -> DataFrame:
    per_grade = cust.groupBy("nrs").agg(F.count(F.lit(1)).cast("long").alias("frequency"))
    named = per_grade.join(grades, "nrs", "inner")
    return (named.select("nrs", "nrs_label", "nrs_description", "frequency")
            .orderBy(F.col("frequency").desc(), "nrs"))


def customers_by_county(cust: DataFrame) -> DataFrame:
    return (cust.groupBy("county").agg(F.count(F.lit(1)).cast("long").alias("customers"))
            .orderBy(F.col("customers").desc(), F.col("county").asc_nulls_last()))


def customers_by_location(cust: DataFrame) -> DataFrame:
    return (cust.groupBy("location").agg(F.count(F.lit(1)).cast("long").alias("customers"))
            .orderBy(F.col("customers").desc(), F.col("location").asc_nulls_last()))


def avg_tenure(cust: DataFrame) -> DataFrame:
    return cust.agg(exact_mean(F.sum(cents(F.col("years_under_contract"))),
                               F.count("years_under_contract"), "decimal(10,2)").alias("avg_years"))


def tenure_ranking(cust: DataFrame) -> DataFrame:
    return cust.select("phone_number", "years_under_contract").orderBy(
        F.col("years_under_contract").desc_nulls_first(), "phone_number")


def tenure_anomalies(cust: DataFrame, value=None) -> DataFrame:
    """Customers at one tenure (default: the minimum), with the minimum on every row."""
    minimum = cust.agg(F.min("years_under_contract")).scalar()
    target = minimum if value is None else F.lit(value).cast("decimal(5,2)")
    return (cust.where(F.col("years_under_contract") == target)
            .select(*cust.columns, minimum.cast("decimal(5,2)").alias("min_years"))
            .orderBy("phone_number"))


def cancellations_by_date(cust: DataFrame) -> DataFrame:
    return (cust.groupBy("contract_end_date")
            .agg(F.count("contract_end_date").cast("long").alias("cancelling"))
            .orderBy(F.col("cancelling").desc(), F.col("contract_end_date").asc_nulls_last()))


# ---------------------------------------------------------------- usage

def calls_by_customer(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("phone_number").agg(_calls(fact))
            .orderBy(F.col("total_calls").desc(), F.col("phone_number").asc_nulls_last()))


def calls_by_customer_in_month(fact: DataFrame, month: int = JANUARY) -> DataFrame:
    return calls_by_customer(_in_month(fact, month))


def calls_by_time_of_day(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(time_of_day("call_time").alias("time_of_day")).agg(_calls(fact))
            .orderBy(F.col("total_calls").desc(), F.col("time_of_day").asc_nulls_last()))


def calls_by_weekday(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(day_name("call_time").alias("day_name")).agg(_calls(fact))
            .orderBy(F.col("total_calls").desc(), F.col("day_name").asc_nulls_last()))


def calls_by_day(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.to_date("call_time").alias("call_date")).agg(_calls(fact))
            .orderBy(F.col("total_calls").desc(), F.col("call_date").asc_nulls_last()))


def calls_by_month(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.month("call_time").alias("month_num"),
                         month_name("call_time").alias("month_name")).agg(_calls(fact))
            .orderBy(F.col("total_calls").desc(), F.col("month_num").asc_nulls_last()))


def active_customer_count(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_distinct("phone_number").cast("long").alias("customers"))


def silent_customers(current: DataFrame, fact: DataFrame) -> DataFrame:
    """Customers with no fact row; the fact is reduced to distinct numbers first."""
    callers = fact.select("phone_number").distinct()
    return current.select("phone_number").join(callers, "phone_number", "left_anti").orderBy("phone_number")


def last_call_by_customer(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("phone_number").agg(F.max("call_time").alias("last_call"))
            .orderBy(F.col("last_call").asc_nulls_last(), "phone_number"))


def customer_360(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """One summary row per customer: contract, profile, usage and spending."""
    of_type = lambda call_type: F.sum(F.when(F.col("call_type") == call_type, _connections(fact))).cast("long")
    usage = fact.groupBy("phone_number").agg(
        _calls(fact),
        of_type(6).alias("support_calls"),
        of_type(ROAMING).alias("roaming_calls"),
        of_type(INTERNATIONAL).alias("international_calls"),
        F.sum("total_cost").alias("revenue"),
        F.max("call_time").alias("last_call"),
    )
    profile = cust.select("phone_number", "plan_id", "nrs", "age", "county",
                          "years_under_contract", "contract_end_date")
    joined = profile.join(usage, "phone_number", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "phone_number", "plan_id", "nrs", "age", "county", "years_under_contract", "contract_end_date",
        F.coalesce("total_calls", zero).alias("total_calls"),
        F.coalesce("support_calls", zero).alias("support_calls"),
        F.coalesce("roaming_calls", zero).alias("roaming_calls"),
        F.coalesce("international_calls", zero).alias("international_calls"),
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("revenue"),
        "last_call",
    )


def revenue_bridge(fact: DataFrame, current: DataFrame) -> DataFrame:
    """Each month's change in revenue, by what the callers behind it did.

    Callers of the month before who made no call this month are lost: cancelled
    if their contract ended by the end of this month, else silent.  The fact is
    reduced to one row per number and month first; each such row then counts as
    this month's revenue and as the next month's previous revenue.
    """
    from dialbook.plans.warehouse import end_date

    zero = F.lit(0).cast("decimal(28,2)")
    monthly = (fact.where(F.col("call_time").isNotNull())
               .groupBy("phone_number", first_of_month("call_time").alias("month"))
               .agg(F.coalesce(F.sum("total_cost"), zero).alias("revenue")))
    views = F.array(F.struct(F.col("month"), F.col("revenue").alias("now")),
                    F.struct(F.add_months("month", 1).alias("month"), F.lit(None).cast("decimal(28,2)").alias("now")))
    steps = (monthly.select("phone_number", "revenue", F.explode(views).alias("v"))
             .groupBy("phone_number", "v.month")
             .agg(F.max("v.now").alias("now"), F.max(F.when(F.col("v.now").isNull(), F.col("revenue"))).alias("before")))
    steps = steps.join(current.select("phone_number", end_date().alias("end")), "phone_number", "left")
    here, was = F.col("now").isNotNull(), F.col("before").isNotNull()
    cancelled = F.coalesce(F.col("end") <= F.last_day("month"), F.lit(False))

    def total(amount, *conditions):
        for condition in conditions:
            amount = F.when(condition, amount)
        return F.coalesce(F.sum(amount), zero).cast("decimal(28,2)")

    now, before = F.col("now"), F.col("before")
    return (steps.groupBy("month").agg(
        F.count("now").alias("callers"),
        total(before).alias("previous_revenue"),
        total(before, ~here, cancelled).alias("lost_cancelled"),
        total(before, ~here, ~cancelled).alias("lost_silent"),
        total(now, ~was).alias("gained"),
        total(now - before, here, was).alias("staying_change"),
        total(now).alias("revenue")).where("callers > 0").drop("callers").orderBy("month"))


def unusual_silence(fact: DataFrame, current: DataFrame) -> DataFrame:
    """Active customers who have been silent for longer than ever between two of their calls.

    Gaps are measured within each number's days first and then from day to day,
    so no task holds all calls of a busy number.
    """
    day, time = F.to_date("call_time").alias("day"), F.col("call_time")
    before = F.lag("call_time").over(Window.partitionBy("phone_number", "day").orderBy("call_time"))
    days = (fact.select("phone_number", day, "call_time", "total_cost").withColumn("gap", time - before)
            .groupBy("phone_number", "day")
            .agg(F.min("call_time").alias("first"), F.max("call_time").alias("last"), F.max("gap").alias("gap"),
                 F.sum("total_cost").alias("revenue")))
    day_before = F.lag("last").over(Window.partitionBy("phone_number").orderBy("day"))
    numbers = (days.withColumn("night", F.col("first") - day_before).groupBy("phone_number")
               .agg(F.min("first").alias("first_call"), F.max("last").alias("last_call"),
                    F.greatest(F.max("gap"), F.max("night")).alias("longest_gap"), F.sum("revenue").alias("revenue")))
    newest = numbers.agg(F.max("last_call")).scalar()
    active = current.where(F.col("contract_end_date").isNull()).select("phone_number")
    whole_days = lambda interval: F.extract(F.lit("DAY"), interval).cast("int")
    return (numbers.withColumn("silence", newest - F.col("last_call"))
            .where("first_call < last_call and silence > longest_gap").join(active, "phone_number")
            .select("phone_number", "last_call", whole_days(F.col("silence")).alias("silent_days"),
                    whole_days(F.col("longest_gap")).alias("longest_gap_days"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))
            .orderBy(F.col("silent_days").desc(), "phone_number"))


# ---------------------------------------------------------------- churn rates

PERIOD_FIRST = dt.date(2021, 1, 1)
PERIOD_LAST = dt.date(2021, 4, 1)


def _active_months(cust: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per contract and month m of [first, last] in which it is active.

    Active in m: started before the first of the next month and ending (if
    at all) after the first of m.  Each contract emits at most one row per
    month of the range, without any join.
    """
    from dialbook.plans.warehouse import end_date

    end = end_date()
    lo = F.greatest(F.lit(first), F.trunc("contract_start_date", "month"))
    hi = F.when(end.isNull(), F.lit(last)).otherwise(
        F.least(F.lit(last), F.trunc(F.date_sub(end, 1), "month")))
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array())
    start = F.col("contract_start_date")
    active = cust.select("plan_id", start, end.alias("_end"), F.explode(months).alias("month"))
    return active.select(
        "month", "plan_id",
        ((F.year("month") - F.year(start)) * 12 + F.month("month") - F.month(start)).alias("tenure_months"),
        F.when(F.trunc("_end", "month") == F.add_months("month", 1), 1).otherwise(0).alias("_cancels"))


def _rate(df: DataFrame) -> DataFrame:
    return df.withColumn("churn_rate", F.try_divide(F.col("cancelling").cast("double"),
                                                    F.col("active").cast("double")))


def monthly_churn_rate(cust: DataFrame, first: dt.date = PERIOD_FIRST, last: dt.date = PERIOD_LAST) -> DataFrame:
    spark = cust.sparkSession
    calendar = spark.createDataFrame([(m,) for m in month_starts(first, last)], "month date")
    active = _active_months(cust, first, last)
    counted = active.groupBy("month").agg(F.count(F.lit(1)).cast("long").alias("active"),
                                          F.sum("_cancels").cast("long").alias("cancelling"))
    filled = calendar.join(counted, "month", "left").select(
        "month", F.coalesce("active", F.lit(0).cast("long")).alias("active"),
        F.coalesce("cancelling", F.lit(0).cast("long")).alias("cancelling"))
    return _rate(filled).orderBy("month")


def churn_rate_by_plan(cust: DataFrame, first: dt.date = PERIOD_FIRST, last: dt.date = PERIOD_LAST) -> DataFrame:
    counted = _active_months(cust, first, last).groupBy("month", "plan_id").agg(
        F.count(F.lit(1)).cast("long").alias("active"), F.sum("_cancels").cast("long").alias("cancelling"))
    return _rate(counted).orderBy("month", F.col("plan_id").asc_nulls_last())


def retention_curve(cust: DataFrame, first: dt.date = PERIOD_FIRST, last: dt.date = PERIOD_LAST) -> DataFrame:
    """Per plan, the share of contracts still running after each number of months.

    Every month of a contract in the period counts at the age it had then, so
    long-running contracts need no long history.  The share is the product of
    the monthly rates of staying up to that age.
    """
    counted = _active_months(cust, first, last).groupBy("plan_id", "tenure_months").agg(
        F.count(F.lit(1)).alias("active"), F.sum("_cancels").cast("long").alias("cancelling"))
    # one row per plan and age in months, so a plan's window is short
    so_far = Window.partitionBy("plan_id").orderBy("tenure_months")
    return (counted.withColumn("survival", F.product(1 - F.col("cancelling") / F.col("active")).over(so_far))
            .orderBy(F.col("plan_id").asc_nulls_last(), "tenure_months"))


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


# ---------------------------------------------------------------- approximate reports

def approx_distinct_callers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct callers per month from a HyperLogLog++ sketch (1% standard error)."""
    rows = fact.where(F.col("call_time").isNotNull() & F.col("phone_number").isNotNull())
    return (rows.groupBy(first_of_month("call_time").alias("bill_month"))
            .agg(_calls(fact, "exact_rows"),
                 F.approx_count_distinct("phone_number", rsd).cast("long").alias("approx_callers"))
            .orderBy("bill_month"))


def approx_duration_quantiles(fact: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Median, p90 and p99 of duration per call type from a quantile sketch.

    With ``accuracy`` = 2000 the rank error is at most n / 2000.
    """
    rows = fact.where(F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    per_type = rows.groupBy("call_type").agg(F.count(F.lit(1)).cast("long").alias("calls"), q.alias("_q"))
    return per_type.select("call_type", "calls",
                           F.col("_q")[0].cast("int").alias("p50"),
                           F.col("_q")[1].cast("int").alias("p90"),
                           F.col("_q")[2].cast("int").alias("p99")).orderBy(F.col("call_type").asc_nulls_last())


def approx_top_callers(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Numbers making at least ``min_share`` of all connections.

    Counted exactly with a partial aggregation and compared with the total
    through a scalar subquery; at most ``1 / min_share`` rows come out.
    """
    counts = fact.groupBy("phone_number").agg(_calls(fact, "approx_calls"))
    # summed from the counts per number, so the records are read once
    total = counts.agg(F.sum("approx_calls")).scalar()
    return (counts.where(F.col("approx_calls") >= total * F.lit(min_share))
            .orderBy(F.col("approx_calls").desc(), "phone_number"))
