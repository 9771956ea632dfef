"""CSV deliveries: what a field may hold, what fails, and the report of a whole delivery."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from dialbook import schemas
from dialbook.sources.tables import SchemaMismatch, csv_load


def load(spark, tmp_path, schema, text):
    path = tmp_path / "t.csv"
    path.write_bytes(text.encode())
    return [tuple(r) for r in csv_load(spark, str(path), schema).collect()]


def test_text_is_kept_and_empty_is_not_null(spark, tmp_path):
    text = ('"prefix","location","county"\n1,"a ""b"", c","x\ny\r\nz"\n2,"",\n,"  spaced ","\\"\n,"NULL","""" \n'.replace('"""" ', '""""'))
    assert load(spark, tmp_path, schemas.PHONE_CODES, text) == [
        (1, 'a "b", c', "x\ny\r\nz"), (2, "", None), (None, "  spaced ", "\\"), (None, "NULL", '"')]


def test_dotted_and_plain_headers(spark, tmp_path):
    for header in ('"call.type.id","plan.id","cost.per.minute"', "call_type_id,plan_id,cost_per_minute"):
        assert load(spark, tmp_path, schemas.CALL_RATES, f"{header}\n1,2,0.09\n,,\n") == [
            (1, 2, Decimal("0.09")), (None, None, None)]
    with pytest.raises(SchemaMismatch):
        load(spark, tmp_path, schemas.CALL_RATES, "plan_id,call_type_id,cost_per_minute\n1,2,0.09\n")


def test_dates_and_times(spark, tmp_path):
    head = '"connection.id","phone.number","call.time","duration","call.type.id","recorded.at"\n'
    row = '"a","b",2021-03-28T02:30:00,7,5,2021-03-28T02:30:00.123456\n'
    assert load(spark, tmp_path, schemas.TYPED_CONNECTIONS, head + row) == [
        ("a", "b", dt.datetime(2021, 3, 28, 2, 30), 7, 5, dt.datetime(2021, 3, 28, 2, 30, 0, 123456))]


@pytest.mark.parametrize("row", ["x,1,0.09", "1.5,1,0.09", "1,1,0.095", "1,1,123456789.00", "1,99999999999,0.09", "1,1"])
def test_a_value_that_does_not_fit_fails(spark, tmp_path, row):
    with pytest.raises(Exception):
        load(spark, tmp_path, schemas.CALL_RATES, f"call.type.id,plan.id,cost.per.minute\n{row}\n")


@pytest.mark.parametrize("date", ["2021-02-30", "2021-2", "31/01/2021"])
def test_a_date_that_does_not_fit_fails(spark, tmp_path, date):
    head = "phone.number,dob,plan.id,nrs,contract.start.date,contract.end.date\n"
    with pytest.raises(Exception):
        load(spark, tmp_path, schemas.CUSTOMERS, f'{head}"1",{date},1,"A",2020-01-01,\n')
