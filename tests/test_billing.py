"""Hand-made cases for corrected bills, plan advice and the lookup that they rest on."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from dialbook import schemas
from dialbook.operators.transforms import lookup_update
from dialbook.plans import billing as B
from dialbook.plans import warehouse as W

JAN, FEB = dt.datetime(2021, 1, 5, 12), dt.datetime(2021, 2, 5, 12)
START = dt.date(2020, 1, 1)


def warehouse(spark, calls, customers, rates, names=((1, "standard"), (2, "off peak"))):
    """calls: (id, phone, time, seconds[, recorded_at]); customers: (phone, plan[, end]); rates: (type, plan, price)."""
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    return W.build(W.RawTables(
        calls=frame([(i, p, t, s, "FALSE", "FALSE", *(r or (JAN,))) for i, p, t, s, *r in calls], schemas.CALLS),
        voicemails=frame([], schemas.TYPED_CONNECTIONS), customer_service=frame([], schemas.TYPED_CONNECTIONS),
        customers=frame([(p, None, plan, None, START, *(end or (None,))) for p, plan, *end in customers], schemas.CUSTOMERS),
        call_rates=frame([(t, p, Decimal(c)) for t, p, c in rates], schemas.CALL_RATES),
        contract_plans=frame(list(names), schemas.GENERIC_LOOKUP)))


def test_corrected_bills(spark):
    calls = [
        ("a", "01 200 0001", JAN, 60, JAN), ("a", "01 200 0001", JAN, 120, FEB),    # re-issued longer: billed twice
        ("b", "012000001", JAN, 60), ("b", "012000001", JAN, 60),                     # mistyped, delivered twice
        ("c", "02-30-00", JAN, 60),                                                    # two customers have these digits
        ("d", "02 3000", FEB, 60), ("e", None, JAN, 60), ("f", "none", JAN, 60),
        ("g", "01 200 0001", None, 60), ("h", "089 1", FEB, 60), ("i", "03 1", FEB, None),
    ]
    customers = [("01 200 0001", 1), ("02 3000", 1), ("023 000", 2), ("--", 1), ("03 1", 1)]
    got = B.bill_corrections(warehouse(spark, calls, customers, [(1, 1, "0.10"), (1, 2, "0.20")])).collect()
    assert sorted((r.phone_number, r.bill_month.month, str(r.billed), str(r.corrected), str(r.adjustment)) for r in got) == [
        ("01 200 0001", 1, "0.30", "0.30", "0.00"), ("02 3000", 2, "0.10", "0.10", "0.00"), ("03 1", 2, "0.00", "0.00", "0.00")]


def test_advised_plans(spark):
    calls = [("a", "1", JAN, 600), ("b", "2", JAN, 600), ("c", "3", JAN, 600), ("d", "3", dt.datetime(2021, 1, 5, 20), 600),
             ("e", "4", JAN, 600), ("f", "5", JAN, None), ("g", "6", JAN, 600), ("h", "7", JAN, 0)]
    customers = [("1", 1), ("2", 2), ("3", 1), ("4", 1, "2021-02-01"), ("5", 1), ("6", 9), ("7", 2), ("8", 1)]
    rates = [(1, 1, "0.20"), (1, 2, "0.10"), (2, 1, "0.05"), (1, 3, "0.10")]
    got = {r.phone_number: (r.plan_id, r.current_cost, r.best_plan_id, r.best_plan_name, r.best_cost, r.saving)
           for r in B.plan_advice(warehouse(spark, calls, customers, rates)).collect()}
    money = Decimal
    assert got == {
        "1": (1, money("2.00"), 2, "off peak", money("1.00"), money("1.00")),    # plan 3 costs the same
        "2": (2, money("1.00"), 2, "off peak", money("1.00"), money("0.00")),
        "3": (1, money("2.50"), 1, "standard", money("2.50"), money("0.00")),    # only plan 1 prices both types
        "6": (9, None, 2, "off peak", money("1.00"), None),                       # own plan without a tariff
        "7": (2, money("0.00"), 2, "off peak", money("0.00"), money("0.00")),    # all plans are free: own one stays
    }
    assert all(r[5] is None or (r[5] >= 0 and (r[5] == 0) == (r[0] == r[2])) for r in got.values())
    assert B.plan_advice(warehouse(spark, calls, customers, [])).collect() == []


def test_lookup_needs_a_single_match(spark):
    df = spark.createDataFrame([(1, "old"), (2, "old"), (None, "old")], "k int, v string")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d"), (3, "e")], "k int, v string")
    assert dict(lookup_update(df, dim, ["k"], ["v"], ambiguous="none").collect()) == {1: "a", 2: "old", None: "old"}
    assert dict(lookup_update(df.where("k = 1"), dim, ["k"], ["v"]).collect()) == {1: "a"}
    with pytest.raises(Exception, match="several rows match on k"):
        lookup_update(df, dim, ["k"], ["v"]).collect()
