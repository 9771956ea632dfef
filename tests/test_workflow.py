"""The stored steps from raw exports to models: totals, restart, and what each step may read."""

from __future__ import annotations

import pytest

from dialbook import schemas
from dialbook.plans import duckdb_sql as S
from dialbook.plans import models as M
from dialbook.plans import warehouse as W
from dialbook.plans import workflow
from dialbook.sources.sinks import stored_table

from compare import assert_same


def test_a_stopped_run_goes_on_from_its_stored_tables(spark, sf0001, tmp_path, monkeypatch):
    raw, folder = W.RawTables.load(spark, sf0001), str(tmp_path / "run")
    fitted, fit = [], M.fit

    def fails_once(algorithm, *args, **kwargs):
        fitted.append(algorithm)
        if fitted.count("random_forest") == 1 and algorithm == "random_forest":
            raise RuntimeError("stopped")
        return fit(algorithm, *args, **kwargs)

    monkeypatch.setattr(M, "fit", fails_once)
    with pytest.raises(RuntimeError, match="stopped"):
        workflow.warehouse_to_churn_models(raw, folder)
    before = len(fitted)

    # the warehouse is stored, so the rest needs no raw table but customer_service
    tables = workflow.warehouse_to_churn_models(W.RawTables(customer_service=raw.customer_service), folder)
    assert 0 < len(fitted) - before < 6
    assert_same(workflow.table_totals(tables), sf0001, S.CHURN_WORKFLOW_TOTALS)
    matrix = tables["confusion_matrix"].collect()
    assert len(matrix) == 24 and len({r.model for r in matrix}) == 6
    assert M.load(matrix[0].model).stages

    monkeypatch.setattr(M, "fit", None)     # all is finished: nothing is fitted again
    nothing = spark.createDataFrame([], schemas.TYPED_CONNECTIONS)
    again = workflow.warehouse_to_churn_models(W.RawTables(customer_service=nothing), folder)
    assert sorted(map(tuple, again["confusion_matrix"].collect())) == sorted(map(tuple, matrix))


def test_unfinished_tables_are_written_anew(spark, tmp_path):
    half = tmp_path / "t" / "1"
    half.mkdir(parents=True)
    (half / "part-0.parquet").write_bytes(b"cut off")
    assert stored_table(spark, str(tmp_path / "t"), lambda: spark.range(3)).count() == 3
    assert stored_table(spark, str(tmp_path / "t"), lambda: 1 / 0).count() == 3
    assert (half / "part-0.parquet").exists()
