"""Ranking quality against a comparison of all pairs, and what the replayed months may see."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dialbook.plans import backtest as B

from test_models import _cases

JAN, FEB, MAR = (dt.date(2021, m, 1) for m in (1, 2, 3))


def cases(spark, n=600, months=(JAN, FEB)):
    """Cases dealt to months; who leaves follows from plan and support calls alone."""
    at = F.pmod(F.xxhash64("case_id"), F.lit(len(months))).cast("int") + 1
    # the grade would give the leavers away
    grade = F.when(F.xxhash64("case_id", F.lit(1)) % 2 == 0, "A").otherwise("B")
    return (_cases(spark, n).drop("month_num").withColumn("nrs", grade)
            .withColumn("case_month", F.element_at(F.array(*map(F.lit, months)), at)))


def test_auc_and_positions_equal_all_pairs(spark):
    draw = random.Random(5)
    rows = [(g, f"c{i}", draw.choice([0.0, 0.1, 0.25, 0.5, draw.random()]), int(draw.random() < 0.3))
            for g in ("a", "b") for i in range(150)] + [("one", "c1", 0.5, 1), ("one", "c2", 0.1, 1)]
    df = spark.createDataFrame(rows, "g string, case_id string, churn_probability double, churned int")
    positions = B.ranked(df, ["g"]).collect()
    for g in ("a", "b", "one"):
        expected = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        assert [r.case_id for r in sorted((r for r in positions if r.g == g), key=lambda r: r.position)] == [r[1] for r in expected]
    got = dict(B.auc(B.ranked(df, ["g"]), ["g"]).collect())
    for g in ("a", "b"):
        leave, stay = ([r[2] for r in rows if r[0] == g and r[3] == c] for c in (1, 0))
        assert got[g] == pytest.approx(sum((x > y) + (x == y) / 2 for x in leave for y in stay) / len(leave) / len(stay), abs=1e-12)
    assert got["one"] is None


def test_backtest_learns_from_earlier_months_only(spark):
    got = {(r.case_month, r.algorithm): r for r in B.churn_backtest(cases(spark), [JAN, FEB, MAR]).collect()}
    assert set(m for m, _ in got) == {JAN, FEB} and len(got) == 6       # March has no cases
    for (month, algorithm), r in got.items():
        assert r.contacted == -(-r.cases // 10) and 0 < r.churners < r.cases
        if month == JAN:
            assert r.churners_reached is None and r.auc is None
        else:
            assert r.auc > 0.9 and r.churners_reached > 0.8 * min(r.contacted, r.churners)
    # labels of the test month, turned round, change the verdict but not the ranking
    turned = cases(spark).withColumn("churned", F.when(F.col("case_month") == F.lit(FEB), 1 - F.col("churned")).otherwise(F.col("churned")))
    after = {r.algorithm: r.auc for r in B.churn_backtest(turned, [FEB]).collect()}
    assert after == pytest.approx({a: 1 - r.auc for (m, a), r in got.items() if m == FEB}, abs=1e-12)


def test_earlier_months_without_leavers(spark):
    df = cases(spark, 200).withColumn("churned", F.when(F.col("case_month") == F.lit(JAN), 0).otherwise(F.col("churned")))
    for r in B.churn_backtest(df.withColumn("nrs", F.lit(None).cast("string")), [FEB]).collect():
        assert 0 <= r.auc <= 1 and r.churners_reached is not None


def test_drivers(spark):
    df = cases(spark).withColumn("age", F.lit(40)).withColumn("made_roaming", F.lit(None).cast("int"))
    first, again = ({r.attribute_name: (r.auc, r.shuffled_auc, r.importance) for r in B.churn_drivers(d, FEB).collect()}
                    for d in (df, df.repartition(5)))
    assert first == again and set(first) == set(B.DRIVERS) and len({a for a, _, _ in first.values()}) == 1
    assert first["age"][2] == 0 and first["made_roaming"][2] == 0       # one value throughout
    assert first["made_custserv"][2] > 0.1 > abs(first["nrs"][2])       # nrs is random
    assert all(r[1:] == (None, None, None) for r in B.churn_drivers(df, JAN).collect())


def test_values_are_exchanged_not_changed(spark):
    df = cases(spark, 50).withColumn("nrs", F.when(F.col("nrs") != "A", F.col("nrs")))
    rows = B.exchanged(df, ["nrs", "age"], seed=1).collect()
    plain = {r.case_id: r for r in rows if r.attribute_name == ""}
    other = {r.case_id: r for r in rows if r.attribute_name == "nrs"}
    assert len(plain) == len(other) == 50 and sum(plain[c].nrs != other[c].nrs for c in plain) > 20
    assert Counter(r.nrs for r in plain.values()) == Counter(r.nrs for r in other.values())
    assert all(plain[c].age == other[c].age for c in plain)
