"""Bills put right and plans compared, per customer.

``bill_corrections`` takes records billed twice after a corrected re-issue off the bills,
and puts calls back on that were lost to a mistyped phone number.  ``plan_advice`` prices
every customer's own connections on all plans and names the cheapest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dialbook import schemas
from dialbook.functions.calendar import first_of_month
from dialbook.functions.money import price_call
from dialbook.operators.joins import salted_join
from dialbook.operators.transforms import lookup_update
from dialbook.plans import warehouse as W


def latest_issue(records: DataFrame) -> DataFrame:
    """Of each connection_id only the record that the switch exported last.

    A struct max, so copies are combined before anything is shuffled.  Records exported
    at the same time are told apart by their other columns.
    """
    others = [c for c in records.columns if c not in ("connection_id", "recorded_at")]
    last = records.groupBy("connection_id").agg(F.max(F.struct("recorded_at", *others)).alias("r"))
    return last.select(*[c if c == "connection_id" else F.col(f"r.{c}").alias(c) for c in records.columns])


def phone_owners(phones: DataFrame, current: DataFrame) -> DataFrame:
    """The customer that each phone_number, as written, belongs to: (phone_number, owner, plan_id).

    That is the customer with exactly this number, else the only one whose number has the
    same digits.  A number without digits, or with several such customers, has owner NULL.
    """
    digits = F.nullif(F.regexp_replace("phone_number", "[^0-9]", ""), F.lit("")).alias("digits")
    owned = current.select("phone_number", digits, F.col("phone_number").alias("owner"), "plan_id")
    phones = phones.select("phone_number", digits).distinct()
    by_digits = lookup_update(phones, owned, ["digits"], ["owner", "plan_id"], ambiguous="none")
    return lookup_update(by_digits, owned, ["phone_number"], ["owner", "plan_id"]).drop("digits")


def _monthly(records: DataFrame, phone: str, amount: str) -> DataFrame:
    dated = records.where(F.col("call_time").isNotNull())
    return dated.groupBy(F.col(phone).alias("phone_number"), first_of_month("call_time").alias("bill_month")).agg(
        F.sum(F.coalesce("total_cost", F.lit(0))).cast("decimal(28,2)").alias(amount))


def bill_corrections(wh: W.Warehouse) -> DataFrame:
    """Per customer and month, what was billed, what is right, and the difference.

    Right are the latest issues of all records, priced on the plan of the number's owner
    (see :func:`phone_owners`).  Months with neither a billed nor an owned record are absent.
    """
    raw = wh.raw
    records = W.connection_records(W.call_classify(latest_issue(raw.calls)), latest_issue(raw.voicemails),
                                   latest_issue(raw.customer_service))
    owners = phone_owners(records, wh.current).where(F.col("owner").isNotNull())
    owned = salted_join(records, owners, "phone_number", W.calling_hot_keys(raw), how="inner", distinct=True,
                        salt_by=["connection_id", "call_time", "duration"])
    corrected = _monthly(W.price(owned, raw.call_rates), "owner", "corrected")
    # the bills are a row per number and month before they meet the customers
    billed = _monthly(wh.fact, "phone_number", "billed").join(wh.current.select("phone_number"), "phone_number", "left_semi")
    both = billed.unionByName(corrected, allowMissingColumns=True).groupBy("phone_number", "bill_month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("billed", "corrected")])
    return both.withColumn("adjustment", (F.col("corrected") - F.col("billed")).cast("decimal(28,2)"))


def plan_advice(wh: W.Warehouse) -> DataFrame:
    """The plan on which each active customer's own connections would have cost least.

    Every connection is priced on all plans of the tariff at once, in a column each, so no
    row is multiplied.  A plan counts only if it has a price for every type of connection
    that the customer made.  Of equally cheap plans the customer's own wins, then the
    smallest id.  Customers without a connection or without such a plan are absent.
    """
    plans = sorted(r.plan_id for r in wh.raw.call_rates.select("plan_id").distinct().collect() if r.plan_id is not None)
    if not plans:
        plans = [0]     # an empty tariff: no plan has a price, so no customer gets advice
    rate = lambda plan: F.max(F.when(F.col("plan_id") == plan, F.col("cost_per_minute")))
    card = wh.raw.call_rates.groupBy(F.col("call_type_id").alias("call_type")).agg(
        *[rate(p).alias(f"rate_{p}") for p in plans])
    active = wh.priced.where(F.col("contract_found") & F.col("contract_end_date").isNull()
                             & F.col("duration").isNotNull() & F.col("call_type").isNotNull())
    priced = active.select("phone_number", "plan_id", "call_type", "duration").join(card, "call_type", "left")
    # a sum counts only if no connection lacks a price
    whole = lambda cost: F.when(F.count(cost) == F.count(F.lit(1)), F.sum(cost)).cast("decimal(28,2)")
    costs = priced.groupBy("phone_number", "plan_id").agg(
        *[whole(price_call("duration", f"rate_{p}")).alias(f"cost_{p}") for p in plans])
    offers = F.filter(F.array(*[F.struct(
        F.col(f"cost_{p}").alias("cost"), (~F.col("plan_id").eqNullSafe(F.lit(p))).alias("change"),
        F.lit(p).cast("int").alias("id")) for p in plans]), lambda o: o["cost"].isNotNull())
    best = costs.select("phone_number", "plan_id", F.array_min(offers).alias("best"),
                        F.get(F.filter(offers, lambda o: ~o["change"]), F.lit(0))["cost"].alias("current_cost"))
    names = wh.raw.contract_plans.select(F.col("id").alias("best_plan_id"), F.col("name").alias("best_plan_name"))
    return (best.where(F.col("best").isNotNull()).withColumn("best_plan_id", F.col("best.id"))
            .join(names, "best_plan_id", "left")
            .select("phone_number", "plan_id", "current_cost", "best_plan_id", "best_plan_name",
                    F.col("best.cost").alias("best_cost"),
                    (F.col("current_cost") - F.col("best.cost")).cast(schemas.MONEY_SUM).alias("saving")))
