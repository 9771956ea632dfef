"""What customers are worth, and how they differ: lifetime value and segments."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from dialbook.plans import reports as R
from dialbook.sources.sinks import table_materialize, write_table


def expected_months(curve: DataFrame, horizon: int) -> DataFrame:
    """Months that a customer of a plan and age will still stay, of the next ``horizon``.

    ``curve`` is a retention curve.  One row per plan_id and tenure_months at which the
    curve says something about the months ahead; everybody else stays for all of them.
    """
    ahead = curve.select(
        "plan_id", (1 - F.col("cancelling") / F.col("active")).alias("stays"),
        F.explode(F.sequence(F.lit(1), F.lit(max(horizon - 1, 1)))).alias("ahead"), "tenure_months")
    known = ahead.groupBy("plan_id", (F.col("tenure_months") - F.col("ahead")).alias("tenure_months")).agg(
        F.map_from_entries(F.collect_list(F.struct("ahead", "stays"))).alias("stays"))
    step = lambda so_far, n: F.struct(
        (so_far["chance"] * F.coalesce(F.col("stays")[n], F.lit(1.0))).alias("chance"),
        (so_far["months"] + so_far["chance"] * F.coalesce(F.col("stays")[n], F.lit(1.0))).alias("months"))
    begin = F.struct(F.lit(1.0).alias("chance"), F.lit(0.0).alias("months"))
    # month 0 ahead is not in the map: the first month is certain
    months = F.aggregate(F.sequence(F.lit(0), F.lit(horizon - 1)), begin, step, lambda end: end["months"])
    return known.select("plan_id", "tenure_months", months.alias("expected_months"))


def customer_lifetime_value(fact: DataFrame, current: DataFrame, horizon: int = 12,
                            first: dt.date = R.PERIOD_FIRST, last: dt.date = R.PERIOD_LAST) -> DataFrame:
    """Revenue that each active customer will still bring within ``horizon`` months.

    That is the customer's mean monthly revenue in the months ``first`` to ``last`` times
    the months that customers of the same plan and age are expected to stay.
    """
    start, months = F.col("contract_start_date"), len(R.month_starts(first, last))
    tenure = (F.year(F.lit(last)) - F.year(start)) * 12 + F.month(F.lit(last)) - F.month(start)
    active = (current.where(F.col("contract_end_date").isNull() & (start <= F.last_day(F.lit(last))))
              .select("phone_number", "plan_id", tenure.cast("int").alias("tenure_months")))
    in_period = F.trunc(F.to_date("call_time"), "month").between(F.lit(first), F.lit(last))
    revenue = fact.where(in_period).groupBy("phone_number").agg(F.sum("total_cost").cast("double").alias("revenue"))
    stays = expected_months(R.retention_curve(current, first, last), horizon).select(
        F.col("plan_id").alias("curve_plan"), F.col("tenure_months").alias("curve_tenure"), "expected_months")
    same = F.col("plan_id").eqNullSafe(F.col("curve_plan")) & (F.col("tenure_months") == F.col("curve_tenure"))
    return (active.join(revenue, "phone_number", "left").join(stays, same, "left")
            .select("phone_number", "plan_id", "tenure_months",
                    (F.coalesce("revenue", F.lit(0.0)) / F.least(F.lit(months), F.col("tenure_months") + 1))
                    .alias("monthly_revenue"),
                    F.coalesce("expected_months", F.lit(float(horizon))).alias("expected_months"))
            .withColumn("expected_revenue", F.col("monthly_revenue") * F.col("expected_months")))


# ---------------------------------------------------------------- segments

LOGARITHMIC = ["total_calls", "support_calls", "roaming_calls", "international_calls", "revenue"]
MEASURES = [*LOGARITHMIC, "age", "years_under_contract"]
EXACT = "decimal(20,9)"     # sums of decimals don't depend on the order of the rows


def standard_measures(customers: DataFrame) -> DataFrame:
    """phone_number, revenue as ``spent``, and the measures of each customer, each with mean 0 and deviation 1."""
    value = lambda name: (F.log1p(F.greatest(F.col(name), F.lit(0)).cast("double")) if name in LOGARITHMIC
                          else F.col(name).cast("double"))
    raw = customers.select("phone_number", F.col("revenue").alias("spent"), *[value(m).cast(EXACT).alias(f"m_{m}") for m in MEASURES])
    means = raw.agg(*[F.avg(f"m_{m}").cast(EXACT).alias(m) for m in MEASURES]).first()
    filled = raw.select("phone_number", "spent", *[
        F.coalesce(F.col(f"m_{m}") - F.lit(means[m]), F.lit(0)).cast(EXACT).alias(m) for m in MEASURES])
    spread = filled.agg(*[F.sqrt(F.avg((F.col(m) * F.col(m)).cast("decimal(28,12)"))).alias(m) for m in MEASURES]).first()
    scaled = lambda m: (F.col(m).cast("double") / F.lit(spread[m])).cast(EXACT) if spread[m] else F.lit(0).cast(EXACT)
    return filled.select("phone_number", "spent", *[scaled(m).alias(m) for m in MEASURES])


def _distance(centre: str) -> Column:
    return F.sqrt(sum((F.col(m).cast("double") - F.col(f"{centre}.{m}").cast("double")) ** 2 for m in MEASURES))


def merged_points(points: DataFrame, folder: str, most: int) -> DataFrame:
    """At most ``most`` weighted points that stand for all ``points``.

    Points that share a cell of a grid become their mean, with their joint weight.  The
    cells double in width until few enough are left; no point is left out.
    """
    width = 1 / 64
    while points.count() > most:
        weight = F.col("weight").cast("decimal(12,0)")
        cells = points.groupBy(*[F.floor(F.col(m).cast("double") / width).alias(f"cell_{m}") for m in MEASURES]).agg(
            *[(F.sum(F.col(m) * weight) / F.sum(weight)).cast(EXACT).alias(m) for m in MEASURES],
            F.sum("weight").alias("weight"))
        points = table_materialize(cells.select(*MEASURES, "weight"), f"{folder}/{width}")
        width *= 2
    return points


def _nearest(centres: list) -> Column:
    """The nearest centre's number as ``prediction``, after the squared distance to it, ``apart``."""
    apart = lambda centre: sum((F.col(m).cast("double") - F.lit(float(x))) ** 2 for m, x in zip(MEASURES, centre))
    return F.array_min(F.array(*[F.struct(apart(centre).alias("apart"), F.lit(n).alias("prediction"))
                                 for n, centre in enumerate(centres)]))


def settled_centres(measured: DataFrame, centres: list, rounds: int = 100) -> list:
    """Move ``centres`` to the means of their customers until that brings these less than 0.01 % closer."""
    centres, before = list(centres), None
    for _ in range(rounds):
        means = (measured.withColumn("nearest", _nearest(centres)).groupBy("nearest.prediction")
                 .agg(F.sum(F.col("nearest.apart").cast(EXACT)).alias("apart"), *[F.avg(m).alias(m) for m in MEASURES])
                 .collect())      # one row per segment
        total = float(sum(row.apart for row in means))
        if before is not None and total >= before * 0.9999:
            break
        before = total
        for row in means:
            centres[row.prediction] = [row[m] for m in MEASURES]
    return centres


def customer_segments(customers: DataFrame, folder: str, segments: int = 5, starts: int = 20,
                      seed: int = 1, most_points: int = 20_000) -> DataFrame:
    """Divide customers (one summary row each) into groups of similar usage, spending, age and loyalty.

    k-means is begun from several ``starts`` and the closest fit wins.  With many customers
    the starts are compared on ``most_points`` means of close customers, and the winner is then
    settled on all customers.  Returns phone_number,
    its segment, numbered by mean revenue, highest first, and its distance to the segment's
    mean.  Below ``folder``, ``profiles`` has the size and the mean of every measure of each
    segment, in the customers' own units.
    """
    measured = table_materialize(standard_measures(customers), f"{folder}/measures")
    # equal customers are one weighted point
    distinct = table_materialize(measured.groupBy(*MEASURES).agg(F.count("*").alias("weight")), f"{folder}/distinct")
    groups = min(segments, distinct.count())
    if groups > 1:
        point = array_to_vector(F.array(*[F.col(m).cast("double") for m in MEASURES]))
        # few points, in a fixed order so that reruns agree
        points = (merged_points(distinct, f"{folder}/merged", most_points).repartition(1)
                  .sortWithinPartitions(*MEASURES).select(point.alias("features"), F.col("weight").cast("double").alias("weight")))
        points = table_materialize(points, f"{folder}/points").cache()
        # random starts are distinct points, so few customers still give full groups
        fit = lambda n: KMeans(k=groups, weightCol="weight", initMode="random", seed=seed + n, maxIter=100,
                               tol=1e-6).fit(points)
        # the starts are independent jobs that share the cluster
        with ThreadPoolExecutor(max_workers=8) as pool:
            fits = list(pool.map(inheritable_thread_target(measured.sparkSession)(fit), range(starts)))
        points.unpersist()
        best = min(fits, key=lambda fit: round(fit.summary.trainingCost, 6))
        centres = settled_centres(measured, best.clusterCenters())
        assigned = measured.withColumn("prediction", _nearest(centres)["prediction"])
    else:
        assigned = measured.withColumn("prediction", F.lit(0))
    assigned = table_materialize(assigned, f"{folder}/assigned")
    centres = assigned.groupBy("prediction").agg(
        F.avg("spent").alias("spent"), F.min("phone_number").alias("phone"),
        F.struct(*[F.avg(m).alias(m) for m in MEASURES]).alias("centre"))
    # one row per segment, so ordering them on the driver is safe
    order = [row.prediction for row in centres.orderBy(F.col("spent").desc(), "phone").select("prediction").collect()]
    number = F.array_position(F.array(*[F.lit(p) for p in order]).cast("array<int>"), F.col("prediction")).cast("int").alias("segment")
    result = assigned.join(F.broadcast(centres.select("prediction", "centre")), "prediction").select(
        "phone_number", number, _distance("centre").alias("distance"))
    write_table(customers.join(result, "phone_number").groupBy("segment").agg(
        F.count("*").alias("customers"), *[F.avg(m).alias(m) for m in MEASURES]), f"{folder}/profiles")
    return result
