"""The full report run: every written report equals its DuckDB statement.

Runs on the small table copy with NULLs, repeated rows and repeated keys, so
the written warehouse and every report are checked against raw-table SQL.
"""

from __future__ import annotations

import pytest

from dialbook.plans import duckdb_sql as S
from dialbook.plans.report_suite import write_billing_reports

from compare import assert_same
from test_against_duckdb import CASES


@pytest.fixture(scope="module")
def run(spark, data_root, tmp_path_factory):
    tables = f"{data_root}/odd"
    folder = str(tmp_path_factory.mktemp("billing") / "run")
    index = {r["report"]: (r["rows"], r["path"]) for r in write_billing_reports(spark, tables, folder).collect()}
    return tables, index, folder


def test_index_lists_every_report_once(run):
    _, index, _ = run
    assert "revenue_by_plan_and_type" in index and "customer_360" in index
    assert all(rows >= 0 for rows, _ in index.values())


@pytest.mark.parametrize("name", sorted(CASES))
def test_written_report_matches_sql(spark, run, name):
    tables, index, _ = run
    if name not in index:
        pytest.skip("not part of the report run")
    rows, path = index[name]
    written = spark.read.parquet(path)
    assert written.count() == rows
    assert_same(written, tables, CASES[name])


@pytest.mark.parametrize("table, sql", [
    ("fact", S.WAREHOUSE_FACT),
    ("customers", S.CUSTOMER_ENRICH),
    ("primary_key_violations", S.PRIMARY_KEY_VIOLATIONS),
    ("foreign_key_orphans", S.FOREIGN_KEY_ORPHANS),
    ("merge_counts", S.MERGE_RECONCILIATION),
])
def test_written_warehouse_matches_sql(spark, run, table, sql):
    tables, _, folder = run
    written = spark.read.parquet(f"{folder}/warehouse/{table}")
    if table == "fact":
        written = written.drop("call_month")
    assert_same(written, tables, sql)


def test_summary_by_caller_tells_no_months_apart(spark, run):
    _, _, folder = run
    columns = ["sum(connections)", "sum(priced)", "sum(total_cost)", "max(call_time)"]
    numbers, callers = (spark.read.parquet(f"{folder}/summaries/{name}") for name in ("numbers", "callers"))
    assert callers.selectExpr(*columns).first() == numbers.selectExpr(*columns).first()
    assert callers.count() == callers.select("phone_number", "call_type").distinct().count()
