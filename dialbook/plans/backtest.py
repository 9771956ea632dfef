"""How well churn forecasts would have worked, and what they depend on.

``churn_backtest`` replays past months: every model learns from earlier months only and
ranks the customers of the month by their risk.  ``churn_drivers`` takes one such model and
exchanges the values of one column among all customers at a time; the worse the ranking
gets, the more the model depends on that column.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, functions as F

from dialbook.operators.ranking import numbered
from dialbook.plans import models as M
from dialbook.session import run_folder
from dialbook.sources.sinks import table_materialize

TEST_MONTHS = (dt.date(2021, 2, 1), dt.date(2021, 3, 1), dt.date(2021, 4, 1))
# One customer in this many is contacted.
CONTACT_SHARE = 10
DRIVERS = ("cost_per_month", "total_calls", "plan_id", "nrs", "age", "county", "years_under_contract",
           "made_custserv", "made_roaming", "made_international")


def model_cases(cases: DataFrame) -> DataFrame:
    """Leak-free cases as the models take them, written once; the month's number teaches nothing about the next."""
    return table_materialize(cases.withColumn("month_num", F.lit(None).cast("int")),
                             run_folder(cases.sparkSession, "backtest-cases"))


def ranked(scored: DataFrame, by: list[str]) -> DataFrame:
    """Scored cases with their position in each group ``by``, highest risk first, then by case_id."""
    return numbered(scored, [F.col("churn_probability").desc(), F.col("case_id")], by)


def auc(positions: DataFrame, by: list[str]) -> DataFrame:
    """Share of (churner, non-churner) pairs in which the churner has the higher risk, equal ones counting half.

    The pairs are counted exactly from one row per distinct probability (its cases, its
    churners and the position of its last case), never compared.  NULL without such pairs.
    """
    levels = positions.groupBy(*by, "churn_probability").agg(
        F.count(F.lit(1)).alias("n"), F.sum("churned").alias("c"), F.max("position").alias("last"))
    sums = levels.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("c").alias("c"),
                                   F.sum(F.expr("c * (2 * last - n - 1)")).alias("t"))
    # twice the churners' ranks from below, less those among themselves
    return sums.select(*by, F.expr("try_divide(2 * n * c - t - c * (c + 1), 2 * c * (n - c))").alias("auc"))


def churn_backtest(cases: DataFrame, months=TEST_MONTHS, parallel_fits: int = 3) -> DataFrame:
    """One row per algorithm and test month with cases: how many leavers a tenth of the customers holds, and the AUC.

    ``cases`` are leak-free churn cases.  Without earlier cases, churners_reached and auc are NULL.
    """
    spark, by = cases.sparkSession, ["case_month", "algorithm"]
    cases = model_cases(cases)
    folder, scores = run_folder(spark, "backtest-scores"), []
    for month in months:
        earlier, test = cases.where(F.col("case_month") < F.lit(month)), cases.where(F.col("case_month") == F.lit(month))
        if earlier.isEmpty() or test.isEmpty():
            continue
        placed = M.place(earlier).persist(StorageLevel.MEMORY_AND_DISK)     # shared by the three fits

        def fit_and_score(algorithm: str) -> DataFrame:
            scored = M.score(M.fit(algorithm, placed, placed=True), test, keep=(*by[:1], "churned"))
            return table_materialize(scored.withColumn("algorithm", F.lit(algorithm)), f"{folder}/{month}-{algorithm}")

        try:
            with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
                scores += pool.map(inheritable_thread_target(spark)(fit_and_score), M.ALGORITHMS)
        finally:
            placed.unpersist()

    found = (cases.where(F.col("case_month").isin(*months)).groupBy("case_month")
             .agg(F.count(F.lit(1)).alias("cases"), F.count(F.when(F.col("churned") == 1, 1)).alias("churners"))
             .withColumn("contacted", F.ceil(F.col("cases") / CONTACT_SHARE))
             .withColumn("algorithm", F.explode(F.array(*map(F.lit, M.ALGORITHMS)))))
    if not scores:
        return found.select(*by, "cases", "churners", "contacted", F.lit(None).cast("long").alias("churners_reached"),
                            F.lit(None).cast("double").alias("auc"))
    every = scores[0]
    for more in scores[1:]:
        every = every.unionByName(more)
    positions = table_materialize(ranked(every, by), f"{folder}/positions")
    reached = (positions.join(found, by).where(F.col("position") <= F.col("contacted"))
               .groupBy(*by).agg(F.sum("churned").cast("long").alias("churners_reached")))
    return found.join(reached, by, "left").join(auc(positions, by), by, "left").select(
        *by, "cases", "churners", "contacted", "churners_reached", "auc")


def exchanged(cases: DataFrame, columns, seed: int) -> DataFrame:
    """All ``cases`` once as they are (attribute_name '') and once per column with its values exchanged.

    In a random order of the cases, everyone takes the value of the next one and the last
    that of the first, so every value, NULLs included, is used exactly once.
    """
    in_order = [F.xxhash64(F.lit(seed), F.col("case_id")), F.col("case_id")]
    placed = numbered(cases.withColumn("_all", F.lit(0)), in_order, ["_all"], "_at").drop("_all")
    last = placed.agg(F.max("_at")).scalar()
    donors = placed.select(F.when(F.col("_at") == 1, last).otherwise(F.col("_at") - 1).alias("_at"),
                           F.struct(*columns).alias("_next"))
    every = placed.join(donors, "_at").withColumn("attribute_name", F.explode(F.array(*map(F.lit, ["", *columns]))))
    return every.withColumns({c: F.when(F.col("attribute_name") == c, F.col("_next")[c]).otherwise(F.col(c))
                              for c in columns}).drop("_at", "_next")


def churn_drivers(cases: DataFrame, month: dt.date = TEST_MONTHS[-1], seed: int = 42) -> DataFrame:
    """One row per input column: the AUC of the month's random forest, the AUC after exchanging the column's
    values among all cases, and the difference.  Without an AUC for the month the three are NULL."""
    spark = cases.sparkSession
    cases = model_cases(cases)
    earlier, test = cases.where(F.col("case_month") < F.lit(month)), cases.where(F.col("case_month") == F.lit(month))
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, DRIVERS))).alias("attribute_name"))
    if earlier.isEmpty() or test.isEmpty():
        return names.select("attribute_name", *[F.lit(None).cast("double").alias(c)
                                                for c in ("auc", "shuffled_auc", "importance")])
    model = M.fit("random_forest", earlier)
    scored = M.score(model, exchanged(test, DRIVERS, seed), keep=("attribute_name", "churned"))
    found = table_materialize(auc(ranked(scored, ["attribute_name"]), ["attribute_name"]), run_folder(spark, "drivers"))
    whole = found.where("attribute_name = ''").select("auc")
    return names.join(found.withColumnRenamed("auc", "shuffled_auc"), "attribute_name").select(
        "attribute_name", whole.scalar().alias("auc"), "shuffled_auc",
        (whole.scalar() - F.col("shuffled_auc")).alias("importance"))
