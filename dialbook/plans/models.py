"""Churn classifiers with MLlib.

Every model is a ``PipelineModel`` whose first stages prepare the raw case
columns, learned from the training rows only: numbers are cast to double and
NULLs imputed with training medians, text categories are indexed with an
extra slot for NULL and unseen values.  Trees take the indexed categories
as categorical features; naive Bayes gets every input binned (quantiles
learned on the training rows) and one-hot encoded, so it sees only
non-negative indicator counts.  Scoring never fails on NULLs or new
categories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, NaiveBayes, RandomForestClassifier,
)
from pyspark.ml.feature import (
    Imputer, OneHotEncoder, QuantileDiscretizer, SQLTransformer, StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from dialbook.functions.money import div_round_half_away

TARGET = "churned"
ROWS_PER_PARTITION = 50_000
NUMERIC_INPUTS = ["month_num", "cost_per_month", "total_calls", "plan_id", "age",
                  "years_under_contract", "made_custserv", "made_roaming", "made_international"]
TEXT_INPUTS = ["nrs", "county"]
BINNED_INPUTS = ["month_num", "cost_per_month", "total_calls", "age", "years_under_contract"]
CODED_INPUTS = ["plan_id", "made_custserv", "made_roaming", "made_international"]
SEED = 42
ALGORITHMS = ("decision_tree", "naive_bayes", "random_forest")


@dataclass(frozen=True)
class Inputs:
    """What the training rows hold: number columns with any value, and the most categories of a text column."""

    filled: tuple[str, ...]
    categories: int

    @classmethod
    def of(cls, train: DataFrame) -> "Inputs":
        found = train.agg(*[F.count(c).alias(c) for c in NUMERIC_INPUTS],
                          *[F.count_distinct(c).alias(c) for c in TEXT_INPUTS]).first()
        return cls(tuple(c for c in NUMERIC_INPUTS if found[c]), max(found[c] for c in TEXT_INPUTS))

    def among(self, columns: list[str]) -> list[str]:
        return [c for c in columns if c in self.filled]


def _prepare_stages(inputs: Inputs):
    """Number columns without any value in training teach nothing and are left out."""
    casts = "".join(f"CAST({c} AS DOUBLE) AS _x_{c}, " for c in inputs.filled)
    impute = [Imputer(strategy="median", inputCols=[f"_x_{c}" for c in inputs.filled],
                      outputCols=[f"_f_{c}" for c in inputs.filled])] if inputs.filled else []
    return [
        SQLTransformer(statement=f"SELECT *, {casts}CAST({TARGET} AS DOUBLE) AS _label FROM __THIS__"),
        *impute,
        StringIndexer(inputCols=TEXT_INPUTS, outputCols=[f"_i_{c}" for c in TEXT_INPUTS],
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
    ]


def _tree_stages(classifier, inputs: Inputs):
    columns = [f"_f_{c}" for c in inputs.filled] + [f"_i_{c}" for c in TEXT_INPUTS]
    return _prepare_stages(inputs) + [
        VectorAssembler(inputCols=columns, outputCol="_features", handleInvalid="keep"),
        classifier,
    ]


def _bayes_stages(inputs: Inputs, bins: int = 10):
    measured = inputs.among(BINNED_INPUTS)
    binned = [f"_b_{c}" for c in measured]
    coded = [f"_f_{c}" for c in inputs.among(CODED_INPUTS)] + [f"_i_{c}" for c in TEXT_INPUTS]
    discretize = [QuantileDiscretizer(numBuckets=bins, inputCols=[f"_f_{c}" for c in measured],
                                      outputCols=binned, handleInvalid="keep", relativeError=0.001)] if measured else []
    return _prepare_stages(inputs) + discretize + [
        OneHotEncoder(inputCols=binned + coded, outputCols=[f"_o{i}" for i in range(len(binned + coded))],
                      handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=[f"_o{i}" for i in range(len(binned + coded))], outputCol="_features"),
        NaiveBayes(featuresCol="_features", labelCol="_label", modelType="multinomial", smoothing=1.0),
    ]


def build_pipeline(algorithm: str, inputs: Inputs, **params) -> Pipeline:
    # a tree needs a bin for each category and one for those unseen in training
    bins = params.pop("maxBins", max(64, inputs.categories + 1))
    if algorithm == "decision_tree":
        clf = DecisionTreeClassifier(featuresCol="_features", labelCol="_label", seed=SEED, maxBins=bins, **params)
        return Pipeline(stages=_tree_stages(clf, inputs))
    if algorithm == "random_forest":
        clf = RandomForestClassifier(featuresCol="_features", labelCol="_label",
                                     seed=params.pop("seed", SEED), maxBins=bins, **params)
        return Pipeline(stages=_tree_stages(clf, inputs))
    if algorithm == "naive_bayes":
        return Pipeline(stages=_bayes_stages(inputs, params.pop("bins", 10)))
    raise ValueError(f"unknown algorithm {algorithm!r}")


def place(train: DataFrame) -> DataFrame:
    """Fix the row placement so that a seeded fit depends on the training rows alone.

    The number of partitions follows from the number of rows, not from the session.
    """
    parts = 1 + train.count() // ROWS_PER_PARTITION
    return train.repartition(parts, "case_id").sortWithinPartitions("case_id")


def fit(algorithm: str, train: DataFrame, placed: bool = False, **params) -> PipelineModel:
    """Fit the pipeline on ``train``.

    The placed training rows are kept (memory, spilling to disk) for the
    several passes the preparation stages and the classifier make.  With
    ``placed`` the caller has already placed and kept them (see
    :func:`place`), as when several models are fitted on one training set.
    """
    if placed:
        return build_pipeline(algorithm, Inputs.of(train), **params).fit(train)
    rows = place(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return build_pipeline(algorithm, Inputs.of(rows), **params).fit(rows)
    finally:
        rows.unpersist()


def train_decision_tree(train: DataFrame, **params) -> PipelineModel:
    return fit("decision_tree", train, **params)


def train_naive_bayes(train: DataFrame, **params) -> PipelineModel:
    return fit("naive_bayes", train, **params)


def train_random_forest(train: DataFrame, **params) -> PipelineModel:
    return fit("random_forest", train, **params)


def score(model: PipelineModel, cases: DataFrame, keep=()) -> DataFrame:
    """case_id, the ``keep`` columns of ``cases``, prediction, probability (of the
    predicted class), churn_probability."""
    scored = model.transform(cases)
    # a model that saw no churner knows one class only
    p = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return scored.select(
        "case_id", *keep,
        F.when(p > 0.5, 1).otherwise(0).cast("int").alias("prediction"),
        F.greatest(p, 1 - p).alias("probability"),
        p.alias("churn_probability"))


def confusion_cells(scored: DataFrame, targets: DataFrame) -> DataFrame:
    """actual_target_value, predicted_target_value, value: always four cells."""
    matched = scored.join(targets, "case_id", "inner")
    counts = matched.groupBy(F.col("churned").alias("actual_target_value"),
                             F.col("prediction").alias("predicted_target_value")).agg(
        F.count(F.lit(1)).cast("long").alias("value"))
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)],
                                 "actual_target_value int, predicted_target_value int")
    return (grid.join(counts, ["actual_target_value", "predicted_target_value"], "left")
            .select("actual_target_value", "predicted_target_value",
                    F.coalesce("value", F.lit(0).cast("long")).alias("value")))


def accuracy_from_cells(cells: DataFrame, group=()) -> DataFrame:
    """(true positives + true negatives) / all, half away from zero to 4 places."""
    v = F.col("value")
    agree = F.col("actual_target_value") == F.col("predicted_target_value")
    a, p = F.col("actual_target_value"), F.col("predicted_target_value")
    out = cells.groupBy(*group).agg(
        F.sum(F.when(agree, v).otherwise(0)).alias("_right"), F.sum(v).alias("_all"),
        F.sum(F.when((a == 1) & (p == 1), v).otherwise(0)).cast("long").alias("true_positive"),
        F.sum(F.when((a == 0) & (p == 1), v).otherwise(0)).cast("long").alias("false_positive"),
        F.sum(F.when((a == 0) & (p == 0), v).otherwise(0)).cast("long").alias("true_negative"),
        F.sum(F.when((a == 1) & (p == 0), v).otherwise(0)).cast("long").alias("false_negative"))
    ten_thousandths = div_round_half_away(F.col("_right") * 10000, F.col("_all"))
    return out.withColumn("accuracy", F.when(F.col("_all") > 0, ten_thousandths / 10000.0)) \
        .drop("_right", "_all")


@dataclass
class TrainedModel:
    algorithm: str
    training_set: str
    path: str
    model: PipelineModel


def save(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
