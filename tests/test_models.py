"""Model tests: each trainer learns a planted rule, survives NULLs and unseen
categories, and scores identically after save and load."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from dialbook.plans import models as M


def _cases(spark, n=1200, seed=0):
    # churners: plan 2 with support calls; everyone else stays
    df = spark.range(n).select(
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("case_id"),
        F.lit("01 000 0000").alias("phone_number"),
        (F.col("id") % 4 + 1).cast("int").alias("month_num"),
        (F.col("id") % 97).cast("decimal(28,2)").alias("cost_per_month"),
        (F.col("id") % 31).cast("long").alias("total_calls"),
        (F.col("id") % 3 + 1).cast("int").alias("plan_id"),
        F.element_at(F.array(*[F.lit(x) for x in ["A", "B", "C1", "C2", "D", "E"]]),
                     (F.col("id") % 6 + 1).cast("int")).alias("nrs"),
        (F.col("id") % 60 + 20).cast("int").alias("age"),
        F.element_at(F.array(F.lit("North"), F.lit("South")), (F.col("id") % 2 + 1).cast("int")).alias("county"),
        (F.col("id") % 7).cast("decimal(5,2)").alias("years_under_contract"),
        ((F.col("id") / 3).cast("long") % 2).cast("int").alias("made_custserv"),
        (F.col("id") % 5 == 0).cast("int").alias("made_roaming"),
        (F.col("id") % 11 == 0).cast("int").alias("made_international"),
    )
    return df.withColumn("churned", ((F.col("plan_id") == 2) & (F.col("made_custserv") == 1)).cast("int"))


@pytest.mark.parametrize("algorithm", M.ALGORITHMS)
def test_learns_rule_and_reloads(spark, algorithm):
    train = _cases(spark)
    model = M.fit(algorithm, train)
    # made up for the test: NULL inputs and categories never seen in training
    odd = spark.createDataFrame(
        [("z1", "x", None, None, None, None, None, None, None, None, None, None, None, 0),
         ("z2", "x", 2, 5.0, 3, 9, "Q9", 30, "Atlantis", 1.5, 1, 0, 0, 0)],
        "case_id string, phone_number string, month_num int, cost_per_month double, total_calls long, "
        "plan_id int, nrs string, age int, county string, years_under_contract double, made_custserv int, "
        "made_roaming int, made_international int, churned int")
    odd = odd.select(*[F.col(c).cast(train.schema[c].dataType) for c in train.columns])
    test = _cases(spark, 300).unionByName(odd)
    scored = M.score(model, test)
    rows = {r.case_id: r for r in scored.collect()}
    assert len(rows) == 302
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows.values())
    assert all(r.prediction == (1 if r.churn_probability > 0.5 else 0) for r in rows.values())
    assert all(abs(r.probability - max(r.churn_probability, 1 - r.churn_probability)) < 1e-12
               for r in rows.values())
    truth = dict(test.select("case_id", "churned").collect())
    right = sum(1 for k, r in rows.items() if r.prediction == truth[k])
    assert right / len(rows) > 0.9
    path = tempfile.mkdtemp(prefix="dialbook-model-", dir="/tmp") + "/m"
    M.save(model, path)
    again = M.score(M.load(path), test)
    assert again.exceptAll(scored).count() == 0 and scored.exceptAll(again).count() == 0


def test_same_rows_same_model(spark):
    train = _cases(spark)
    a = M.score(M.fit("random_forest", train), train)
    b = M.score(M.fit("random_forest", train.repartition(3)), train)
    assert a.exceptAll(b).count() == 0


def test_placement_does_not_follow_the_session(spark):
    train, kept = _cases(spark), spark.conf.get("spark.sql.shuffle.partitions")
    scores = []
    try:
        for partitions in ("4", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            scores.append(sorted(map(tuple, M.score(M.fit("random_forest", train), train).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)
    assert scores[0] == scores[1]


@pytest.mark.parametrize("algorithm", M.ALGORITHMS)
def test_fits_any_training_set(spark, algorithm):
    many = _cases(spark, 800).withColumn("county", F.concat(F.lit("county "), (F.col("total_calls") * 7 + F.col("month_num")) % 80))
    no_age = many.withColumn("age", F.lit(None).cast("int"))
    nobody_left = no_age.withColumn("churned", F.lit(0))
    for train in (no_age, nobody_left):
        scored = M.score(M.fit(algorithm, train), many).collect()
        assert len(scored) == 800 and all(0 <= r.churn_probability <= 1 for r in scored)
    assert all(r.churn_probability < 0.5 for r in scored)


def test_best_model_finds_leavers(spark):
    from dialbook.plans import churn as C
    samples = C.Samples("", *[None] * 6, models={("naive_bayes", "full"): "finds none", ("naive_bayes", "balanced"): "finds most"})
    comparison = spark.createDataFrame(
        [("naive_bayes", "full", 0.9, 0, 0, 90, 10), ("naive_bayes", "balanced", 0.85, 8, 13, 77, 2)],
        "algorithm string, training_set string, accuracy double, true_positive long, false_positive long, "
        "true_negative long, false_negative long")
    assert C.best_model(samples, comparison) == "finds most"


def test_open_contract_months(spark):
    from dialbook.plans import features as FE
    cust = spark.createDataFrame(
        [("left in March, called in April", "2021-03-15"), ("silent", None), ("leaves in May", "2021-05-10"),
         ("left on the last day", "2021-04-30")], "phone_number string, contract_end_date string").selectExpr(
        "*", "1 plan_id", "'A' nrs", "'North' county", "date'1980-01-01' dob", "date'2015-01-01' contract_start_date")
    fact = spark.sql("""SELECT * FROM VALUES
        ('left in March, called in April', timestamp_ntz'2021-04-03 10:00:00', 1, 2.00BD),
        ('leaves in May', timestamp_ntz'2021-04-30 23:59:59', 4, 3.00BD),
        ('leaves in May', timestamp_ntz'2021-05-01 00:00:00', 4, 5.00BD) AS t(phone_number, call_time, call_type, total_cost)""")
    cases = FE.open_contract_months(fact, cust, fact.limit(0), [dt.date(2021, 4, 1)]).collect()
    got = {r.phone_number: (r.total_calls, float(r.cost_per_month), r.made_roaming, r.churned) for r in cases}
    assert got == {"silent": (0, 0.0, 0, 0), "leaves in May": (1, 3.0, 1, 1)}


def test_churn_scores_cover_open_contracts(spark, sf0001):
    from dialbook import jobs
    scores = jobs.customer_churn_scores(spark, sf0001).collect()
    customers = jobs.customers_dedup(spark, sf0001).where(
        "(contract_end_date is null or contract_end_date > '2021-04-30') and contract_start_date <= '2021-04-30'")
    assert sorted(r.phone_number for r in scores) == sorted(r.phone_number for r in customers.collect())
    assert all(r.case_month == dt.date(2021, 4, 1) and 0 <= r.churn_probability <= 1 for r in scores)


def test_concurrent_fits_equal_one_at_a_time(spark, sf0001):
    from dialbook.plans import churn as C
    one = C.compare_models(C.prepare(spark, sf0001), parallel_fits=1)[1].collect()
    six = C.compare_models(C.prepare(spark, sf0001), parallel_fits=6)[1].collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, six))
