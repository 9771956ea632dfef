"""From raw exports to churn models in stored steps, each of which starts from stored tables.

A step that an earlier run finished is read back instead of repeated, so a run that was
stopped goes on where it ended if it is given the same folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, functions as F

from dialbook import schemas
from dialbook.plans import churn, features as FE, models as M, warehouse as W
from dialbook.session import run_folder
from dialbook.sources.sinks import stored_table

# The money column that each table's revenue sums, where it has one.
REVENUE = {"fact_table": "total_cost", "case_table": "cost_per_month", "test_sample": "cost_per_month",
           "training_sample": "cost_per_month", "balanced_sample": "cost_per_month"}


def store_models(folder: str, samples: dict[str, DataFrame], test: DataFrame, labels: DataFrame,
                 parallel_fits: int = 6) -> DataFrame:
    """Fit, save and reload a model per algorithm and training set; store and return their confusion matrices."""
    spark = test.sparkSession
    placed = {name: M.place(rows).persist(StorageLevel.MEMORY_AND_DISK) for name, rows in samples.items()}

    def matrix(run: tuple[str, str]) -> DataFrame:
        algorithm, training_set = run

        def cells() -> DataFrame:
            path = run_folder(spark, f"models/{algorithm}-{training_set}")
            M.save(M.fit(algorithm, placed[training_set], placed=True), path)
            return M.confusion_cells(M.score(M.load(path), test), labels).select(
                F.lit(algorithm).alias("algorithm"), F.lit(training_set).alias("training_set"), "*",
                F.lit(path).alias("model"))

        return stored_table(spark, f"{folder}/evaluation/{algorithm}-{training_set}", cells)

    try:
        with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
            found = list(pool.map(inheritable_thread_target(spark)(matrix),
                                  [(a, t) for a in M.ALGORITHMS for t in samples]))
    finally:
        for rows in placed.values():
            rows.unpersist()
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every


def warehouse_to_churn_models(raw: W.RawTables, folder: str) -> dict[str, DataFrame]:
    """Store the warehouse, the churn cases, their samples and six evaluated models below ``folder``.

    Returns the stored tables by name.  Once the warehouse is stored, only customer_service is
    still read from ``raw``; a run that finds everything finished reads nothing from it.
    """
    spark = raw.customer_service.sparkSession
    tables: dict[str, DataFrame] = {}

    def store(name: str, build) -> DataFrame:
        tables[name] = stored_table(spark, f"{folder}/{name}", build)
        return tables[name]

    fact = store("fact_table", lambda: W.build(raw).fact)
    customers = store("customer_dimension", lambda: W.customer_enrich(W.customers_dedup(raw.customers), raw.phone_codes))
    store("date_dim", lambda: W.date_dim(fact))

    cases = store("case_table", lambda: FE.case_table(fact, customers, raw.customer_service))
    test = store("test_sample", lambda: FE.split_test(cases))
    train = store("training_sample", lambda: FE.split_train(cases))
    labels = store("test_labels", lambda: FE.target_view(test))
    balanced = store("balanced_sample", lambda: FE.undersample(train))
    store("confusion_matrix", lambda: store_models(folder, dict(zip(churn.TRAINING_SETS, (train, balanced))), test, labels))
    return tables


def table_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count and revenue (NULL for tables without money)."""
    totals = None
    for name, table in tables.items():
        revenue = F.sum(REVENUE[name]) if name in REVENUE else F.lit(None)
        row = table.agg(F.count(F.lit(1)).alias("row_count"), revenue.cast(schemas.MONEY_SUM).alias("revenue")).select(
            F.lit(name).alias("table_name"), "row_count", "revenue")
        totals = row if totals is None else totals.unionByName(row)
    return totals
