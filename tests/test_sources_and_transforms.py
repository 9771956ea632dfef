"""Loaders, writers and row-edit operators on small hand-made tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

from dialbook.operators.transforms import (
    delete_matching, drop_columns, fill_default, update_where,
)
from dialbook.sources.sinks import table_materialize, view_define
from dialbook.sources.tables import csv_load, header_normalize, rename_lookup_headers

RATES = StructType([
    StructField("plan_id", IntegerType()),
    StructField("call_type_id", IntegerType()),
    StructField("cost_per_minute", DecimalType(9, 2)),
    StructField("note", StringType()),
])


def test_csv_load_reads_quoted_fields_and_typed_values(spark, tmp_path):
    path = tmp_path / "rates.csv"
    path.write_text('plan_id,call_type_id,cost_per_minute,note\n'
                    '1,4,0.50,"roaming, EU"\n'
                    '2,1,0.10,"said ""hi"""\n'
                    '3,2,,\n')
    rows = sorted(csv_load(spark, str(path), RATES).collect())
    assert [tuple(r) for r in rows][:2] == [(1, 4, Decimal("0.50"), "roaming, EU"),
                                           (2, 1, Decimal("0.10"), 'said "hi"')]
    assert rows[2]["cost_per_minute"] is None and rows[2]["note"] is None


def test_csv_load_fails_on_a_value_that_does_not_fit(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("plan_id,call_type_id,cost_per_minute,note\nx,4,0.50,a\n")
    with pytest.raises(Exception):
        csv_load(spark, str(path), RATES).collect()


def test_headers_lose_dots_and_lookups_get_specific_names(spark):
    df = spark.createDataFrame([(1, "a", 2)], "`id` int, `name` string, `x.y` int")
    assert header_normalize(df).columns == ["id", "name", "x_y"]
    assert rename_lookup_headers("rate_types", df).columns == ["rate_type_id", "rate_name", "x_y"]
    assert rename_lookup_headers("contract_plans", df).columns[:2] == ["contract_id", "contract_name"]
    assert rename_lookup_headers("phone_codes", df).columns == ["id", "name", "x_y"]


def test_materialize_and_view_return_scans_of_the_same_rows(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    written = table_materialize(df, str(tmp_path / "t"))
    assert sorted(written.collect()) == sorted(df.collect())
    assert written.schema == df.schema
    viewed = view_define(written.where(F.col("k") == 2), "dialbook_test_view")
    assert [tuple(r) for r in spark.sql("SELECT * FROM dialbook_test_view").collect()] == [(2, None)]
    assert viewed.count() == 1


def test_update_drop_delete_and_fill(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", 5), (3, None, 7)], "k int, v string, n int")
    updated = update_where(df, "tag", "big", F.col("n") > 6)     # NULL n: condition unknown, no update
    assert {r["k"]: r["tag"] for r in updated.collect()} == {1: None, 2: None, 3: "big"}
    assert drop_columns(df, ["v", "n"]).columns == ["k"]
    other = spark.createDataFrame([(2,), (2,), (9,)], "k int")
    assert sorted(r["k"] for r in delete_matching(df, other, ["k"]).collect()) == [1, 3]
    filled = fill_default(df, {"v": "none", "n": 0})
    assert sorted(tuple(r) for r in filled.collect()) == [(1, "a", 0), (2, "b", 5), (3, "none", 7)]
