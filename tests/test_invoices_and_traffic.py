"""Hand-made cases for monthly invoices and for the load on the switch."""

from __future__ import annotations

import datetime as dt

from dialbook.plans import warehouse as W
from dialbook.plans.invoices import close_months
from dialbook.plans.traffic import network_busy_hours

from test_billing import warehouse

at = lambda month, day=5, hour=12, minute=0: dt.datetime(2021, month, day, hour, minute)
CUSTOMERS, RATES = [("p", 1), ("q", 1)], [(1, 1, "1.00")]


def test_invoices_bill_late_and_corrected_records_once(spark, tmp_path):
    january = [("a", "p", at(1), 60, at(1)), ("b", "p", at(1), 120, at(1)), ("z", "p", at(1), 0, at(1))]
    february = [("c", "p", at(1), 180, at(2)), ("d", "p", at(2), 60, at(2)),    # c arrives late
                ("d", "p", at(2), 120, at(2, 9)),                                # corrected within the month
                ("a", "q", at(1), 60, at(2))]                                    # a was another caller's
    march = [("b", "p", at(1), 60, at(3)), ("b", "p", at(1), 60, at(3))]
    folder = str(tmp_path / "invoices")
    run = lambda calls: {(r.phone_number, r.invoice_month.month): tuple(int(x) for x in r[2:])
                         for r in close_months(warehouse(spark, calls, CUSTOMERS, RATES), folder).collect()}
    first = run(january)
    assert first == {("p", 1): (3, 0, 0, 3)}
    expected = {**first, ("p", 2): (5, 3, -1, 4), ("q", 2): (0, 0, 1, 1), ("p", 3): (0, 0, -1, -1)}
    assert run(january + february + march) == expected
    assert run(january + february + march) == expected
    # a record that turns up for a closed month doesn't change what was sent
    assert run(january + february + march + [("e", "p", at(1), 600, at(1))]) == expected
    assert sum(total for *_, total in expected.values()) == 1 + 1 + 3 + 2       # a, b, c and d as finally valid
    assert close_months(warehouse(spark, [], CUSTOMERS, RATES), str(tmp_path / "none")).collect() == []


def test_open_months_are_priced_in_one_pass(spark, tmp_path, monkeypatch):
    passes, price = [], W.price
    monkeypatch.setattr(W, "price", lambda *given: passes.append(1) or price(*given))
    records = [("a", "p", at(1), 60, at(1)), ("a", "p", at(1), 180, at(3)), ("a", "p", at(1), 120, at(4))]
    wh = warehouse(spark, records, CUSTOMERS, RATES)
    passes.clear()
    got = sorted((r.invoice_month.month, int(r.charges), int(r.corrections))
                 for r in close_months(wh, str(tmp_path / "invoices")).collect())
    assert got == [(1, 1, 0), (3, 0, 2), (4, 0, -1)]      # nothing in February, but March still knows January
    assert len(passes) == 1


def test_busy_hours(spark):
    calls = [("a", "p", at(1, hour=9, minute=30), 1800), ("b", "p", at(1, hour=10), 600),      # b begins as a ends
             ("c", "q", at(1, hour=10, minute=5), 4 * 3600), ("c", "q", at(1, hour=10, minute=5), 4 * 3600),
             ("d", "q", None, 60), ("e", "q", at(1), 0), ("f", "q", at(1), None), ("g", "q", at(1), -1),
             ("h", "q", at(1, hour=20), 3600)]
    got = [tuple(r) for r in network_busy_hours(warehouse(spark, calls, CUSTOMERS, RATES).raw).collect()]
    hour = lambda h, minute=0: at(1, hour=h, minute=minute)
    assert got == [
        (hour(9), 1, hour(9, 30), 0.5), (hour(10), 2, hour(10, 5), (600 + 55 * 60) / 3600),
        (hour(11), 1, hour(11), 1.0), (hour(12), 1, hour(12), 1.0), (hour(13), 1, hour(13), 1.0),
        (hour(14), 1, hour(14), 300 / 3600), (hour(20), 1, hour(20), 1.0)]
    assert network_busy_hours(warehouse(spark, [], CUSTOMERS, RATES).raw).collect() == []
