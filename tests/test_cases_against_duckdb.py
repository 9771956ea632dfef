"""Churn cases, samples and the attribute profile against their DuckDB statements."""

from __future__ import annotations

import pytest

from dialbook import jobs
from dialbook.plans import duckdb_sql as S

from compare import assert_same

CASES = {
    "case_table": S.CASE_TABLE,
    "case_table_leak_free": S.CASE_TABLE_LEAK_FREE,
    "case_count": S.CASE_COUNT,
    "train_test_split": S.TRAIN_TEST_SPLIT,
    "undersample_training": S.UNDERSAMPLE_TRAINING,
    "model_attributes": S.MODEL_ATTRIBUTES,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_case_job_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, tables), tables, CASES[name])
