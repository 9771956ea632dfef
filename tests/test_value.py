"""Customer lifetime value against SQL; segments against planted groups and a plain k-means."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import numpy as np
import pytest

from dialbook import jobs
from dialbook.plans import duckdb_sql as S
from dialbook.plans import value as V

from compare import duckdb_rows

SUMMARY = ("phone_number string, total_calls long, support_calls long, roaming_calls long, international_calls long, "
           "revenue decimal(28,2), age int, years_under_contract decimal(5,2)")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lifetime_value_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    names, expected = duckdb_rows(tables, S.CUSTOMER_LIFETIME_VALUE)
    got = jobs.customer_lifetime_value(spark, tables)
    assert got.columns == names
    got, expected = sorted(map(tuple, got.collect())), sorted(expected)
    assert [row[:3] for row in got] == [row[:3] for row in expected]
    for mine, other in zip(got, expected):
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(mine[3:], other[3:]))
        assert 1 <= mine[4] <= 12


def test_months_to_stay_by_hand(spark):
    curve = spark.createDataFrame([(1, 4, 10, 5), (1, 6, 10, 10), (None, 4, 4, 1)],
                                  "plan_id int, tenure_months int, active long, cancelling long")
    got = {(r.plan_id, r.tenure_months): r.expected_months for r in V.expected_months(curve, 3).collect()}
    # in plan 1 half leave at the age of 4 months and all others at 6
    assert got[(1, 3)] == 1 + 0.5 + 0.5 and got[(1, 2)] == 1 + 1 + 0.5 and got[(1, 4)] == 1 + 1 + 0
    assert got[(None, 3)] == 1 + 0.75 + 0.75
    assert all(r.expected_months == 1 for r in V.expected_months(curve, 1).collect())


def least_cost(points: np.ndarray, k: int) -> float:
    """Sum of squared distances of the best of many plain k-means runs."""
    draw, best = np.random.default_rng(3), math.inf
    for _ in range(60):
        centres = points[draw.choice(len(points), k, replace=False)]
        for _ in range(50):
            nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(k)])
        best = min(best, ((points[:, None] - centres) ** 2).sum(2).min(1).sum())
    return best


def test_segments(spark, tmp_path):
    draw = random.Random(4)
    rows = []
    for n in range(240):
        size = draw.choice([1, 20, 400])
        rows.append((f"{n:03}", size + draw.randrange(5), draw.randrange(3), draw.randrange(size), 0,
                     Decimal(size) / 4, None if n % 9 == 0 else draw.randrange(18, 90), Decimal(draw.randrange(900)) / 100))
    rows += [("900", *rows[0][1:]), ("901", *rows[0][1:])]
    customers = spark.createDataFrame(rows, SUMMARY)
    got = {r.phone_number: (r.segment, r.distance) for r in V.customer_segments(customers, str(tmp_path / "a")).collect()}
    assert len(got) == len(rows) and got["000"] == got["900"] == got["901"]
    again = V.customer_segments(customers.repartition(5), str(tmp_path / "b")).collect()
    assert {r.phone_number: (r.segment, r.distance) for r in again} == got

    measured = np.array([[float(r[m]) for m in V.MEASURES] for r in V.standard_measures(customers).collect()])
    assert np.allclose(measured.mean(0), 0, atol=1e-6)
    assert np.allclose(measured.std(0), [m != "international_calls" for m in V.MEASURES], atol=1e-6)
    assert sum(distance ** 2 for _, distance in got.values()) <= 1.05 * least_cost(measured, 5)

    revenue = {r[0]: r[5] for r in rows}
    means = [np.mean([float(revenue[p]) for p, (s, _) in got.items() if s == segment]) for segment in range(1, 6)]
    assert means == sorted(means, reverse=True)
    profiles = spark.read.parquet(str(tmp_path / "a" / "profiles")).collect()
    assert {r.segment: r.customers for r in profiles} == {s: sum(g == s for g, _ in got.values()) for s in range(1, 6)}


def test_segments_of_many_customers_start_from_few_points(spark, tmp_path):
    draw = random.Random(6)
    rows = []
    for n in range(3000):
        size = draw.choice([2, 20, 400])
        rows.append((f"{n:04}", size + draw.randrange(size), draw.randrange(3), draw.randrange(size), draw.randrange(2),
                     Decimal(draw.randrange(size * 50)) / 100, draw.randrange(18, 90), Decimal(draw.randrange(900)) / 100))
    customers = spark.createDataFrame(rows, SUMMARY)
    got = V.customer_segments(customers, str(tmp_path / "many"), starts=8, most_points=300).collect()
    again = V.customer_segments(customers.repartition(5), str(tmp_path / "again"), starts=8, most_points=300).collect()
    assert sorted(got) == sorted(again) and len(got) == len(rows)
    points = spark.read.parquet(str(tmp_path / "many" / "points"))
    assert points.count() <= 300 and points.groupBy().sum("weight").first()[0] == len(rows)
    measured = np.array([[float(r[m]) for m in V.MEASURES] for r in V.standard_measures(customers).collect()])
    assert sum(r.distance ** 2 for r in got) <= 1.05 * least_cost(measured, 5)


def test_segments_of_few_customers(spark, tmp_path):
    rows = [("a", 1, 0, 0, 0, Decimal(1), None, None), ("b", 1, 0, 0, 0, Decimal(1), None, None),
            ("c", 50, 0, 0, 0, Decimal(90), None, None)]
    got = V.customer_segments(spark.createDataFrame(rows, SUMMARY), str(tmp_path / "few")).collect()
    assert {r.phone_number: (r.segment, round(r.distance, 6)) for r in got} == {"a": (2, 0), "b": (2, 0), "c": (1, 0)}
    assert V.customer_segments(spark.createDataFrame([], SUMMARY), str(tmp_path / "none")).collect() == []
