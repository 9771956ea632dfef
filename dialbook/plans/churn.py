"""The churn modelling workflow: cases, samples, six models, evaluation.

``prepare`` writes the case table once, partitioned by sample (test or
train), below a run folder and scans it back, so the six fits reuse one
materialised copy instead of recomputing the warehouse, and a lost executor
only re-reads files.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, functions as F

from dialbook.plans import features as FE
from dialbook.plans import models as M
from dialbook.plans import warehouse as W
from dialbook.session import run_folder
from dialbook.sources.sinks import table_materialize, write_table

TRAINING_SETS = ("full", "balanced")
# Months that churn scores learn from, before the month they are for.
HISTORY = 3


@dataclass
class Samples:
    folder: str
    cases: DataFrame
    assigned: DataFrame
    test: DataFrame
    train: DataFrame
    balanced: DataFrame
    targets: DataFrame
    models: dict = field(default_factory=dict)


def build_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = W.build(W.RawTables.load(spark, tables_dir))
    return FE.case_table(wh.fact, wh.customers, wh.raw.customer_service, wh.as_of)


def prepare(spark: SparkSession, tables_dir: str | None = None, seed: str = "0",
            max_bucket: int = FE.TEST_MAX_BUCKET, keep_above: int = FE.KEEP_ABOVE,
            folder: str | None = None, cases: DataFrame | None = None) -> Samples:
    """Keep the case table (``cases``, or built from the raw tables), split it and undersample the training rows."""
    folder = folder or run_folder(spark, "churn")
    # the cases are written once, already split: partitioned by sample
    assigned = FE.assign_samples(build_cases(spark, tables_dir) if cases is None else cases, seed, max_bucket)
    write_table(assigned, f"{folder}/samples", partition_by="sample")
    samples = spark.read.parquet(f"{folder}/samples")
    test = samples.where(F.col("sample") == "test").drop("sample")
    train = samples.where(F.col("sample") == "train").drop("sample")
    balanced = FE.undersample(train, keep_above)
    write_table(FE.target_view(test), f"{folder}/test_labels")
    return Samples(folder=folder, cases=samples.drop("bucket", "sample"),
                   assigned=samples.select("case_id", "churned", "bucket", "sample"),
                   test=test, train=train, balanced=balanced, targets=spark.read.parquet(f"{folder}/test_labels"))


def train_and_save(s: Samples, algorithm: str, training_set: str,
                   placed: DataFrame | None = None) -> M.TrainedModel:
    """Fit, save and reload one model; ``placed`` is the training set already placed and kept."""
    if placed is not None:
        model = M.fit(algorithm, placed, placed=True)
    else:
        model = M.fit(algorithm, s.train if training_set == "full" else s.balanced)
    path = f"{s.folder}/models/{algorithm}_{training_set}"
    M.save(model, path)
    trained = M.TrainedModel(algorithm, training_set, path, M.load(path))
    s.models[(algorithm, training_set)] = trained
    return trained


def score_test(s: Samples, trained: M.TrainedModel) -> DataFrame:
    return M.score(trained.model, s.test)


def compare_models(s: Samples, parallel_fits: int = 6) -> tuple[DataFrame, DataFrame]:
    """Fit all six models; return (confusion matrices, comparison).

    The six fits are independent Spark jobs over the written samples, so up
    to ``parallel_fits`` of them are submitted at once from driver threads
    and the cluster's slots are shared among them; each fit is seeded and
    reads a fixed row placement, so running them together changes no model.
    """
    spark = s.cases.sparkSession
    # each training set is placed and kept once and shared by its three fits
    placed = {"full": M.place(s.train).persist(StorageLevel.MEMORY_AND_DISK),
              "balanced": M.place(s.balanced).persist(StorageLevel.MEMORY_AND_DISK)}

    def fit_and_score(algorithm: str, training_set: str) -> DataFrame:
        trained = train_and_save(s, algorithm, training_set, placed=placed[training_set])
        path = f"{s.folder}/scores/{algorithm}_{training_set}"
        write_table(score_test(s, trained), path)
        cells = M.confusion_cells(spark.read.parquet(path), s.targets)
        return cells.select(F.lit(algorithm).alias("algorithm"),
                            F.lit(training_set).alias("training_set"), "*")

    runs = [(a, t) for a in M.ALGORITHMS for t in TRAINING_SETS]
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
            futures = [pool.submit(inheritable_thread_target(spark)(fit_and_score), a, t) for a, t in runs]
            matrices = [f.result() for f in futures]
    finally:
        for rows in placed.values():
            rows.unpersist()
    union = matrices[0]
    for m in matrices[1:]:
        union = union.unionByName(m)
    write_table(union, f"{s.folder}/confusion_matrices")
    confusion = spark.read.parquet(f"{s.folder}/confusion_matrices")
    comparison = M.accuracy_from_cells(confusion, ["algorithm", "training_set"]).select(
        "algorithm", "training_set", "accuracy", "true_positive", "false_positive",
        "true_negative", "false_negative")
    return confusion, comparison


def best_model(s: Samples, comparison: DataFrame) -> M.TrainedModel:
    """The fitted model with the highest F1 score for leavers on the test sample.

    F1 counts missed leavers and false alarms, so a model that never predicts
    churn comes last.  Ties: accuracy, algorithm, training set.  ``comparison``
    has one row per model, so only those six rows reach the driver.
    """
    f1 = F.try_divide(2 * F.col("true_positive"),
                      2 * F.col("true_positive") + F.col("false_positive") + F.col("false_negative"))
    best = comparison.orderBy(f1.desc_nulls_last(), F.col("accuracy").desc_nulls_last(),
                              "algorithm", "training_set").first()
    return s.models[(best["algorithm"], best["training_set"])]


def months_up_to(newest: dt.date, count: int) -> list[dt.date]:
    """First days of the ``count`` calendar months that end with the one of ``newest``."""
    last = newest.year * 12 + newest.month - 1
    return [dt.date(m // 12, m % 12 + 1, 1) for m in range(last - count + 1, last + 1)]


def churn_scores(fact: DataFrame, cust: DataFrame, customer_service: DataFrame, history: int = HISTORY) -> DataFrame:
    """Probability of leaving next month for every customer whose contract is open at the end of the newest month.

    The newest month is that of the newest call.  Six models learn from the
    ``history`` months before it; the best one scores the newest month's cases,
    of customers without calls too.  Models of the balanced training set see
    more leavers than there are, so their probabilities serve to rank customers.
    """
    spark = fact.sparkSession
    newest = fact.agg(F.max("call_time").alias("t")).first()["t"]
    if newest is None:
        raise ValueError("the fact table has no dated call to learn from")
    months = months_up_to(newest, history + 1)
    cases = table_materialize(FE.open_contract_months(fact, cust, customer_service, months),
                              run_folder(spark, "open-contracts"))
    samples = prepare(spark, cases=cases.where(F.col("case_month") < months[-1]))
    trained = best_model(samples, compare_models(samples)[1])
    scored = M.score(trained.model, cases.where(F.col("case_month") == months[-1]), keep=("phone_number", "case_month"))
    return (scored.select("phone_number", "case_month", F.lit(trained.algorithm).alias("algorithm"),
                          F.lit(trained.training_set).alias("training_set"), "churn_probability", "prediction")
            .orderBy(F.col("churn_probability").desc_nulls_last(), "phone_number"))
