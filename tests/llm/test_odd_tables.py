"""Empty tables, labels of one class, and extra columns named like those that the operators use."""

import corpus_pipeline
import pytest
from dialbook.llm import decontamination, language, mixing, pseudonyms, quality, queries, resharding
from pyspark.sql import functions as F

CLASHING = ["s", "p", "passes", "old", "b", "first_slot", "score", "language", "size", "row", "block", "copy", "document",
            "mix_key", "range", "label", "chunks", "own", "id", "words"]


@pytest.fixture
def widened(spark, sf0001):
    docs = queries.table(spark, sf0001, "documents")
    return docs.withColumns({c: F.concat(F.lit(f"{c} "), F.col("doc_id").cast("string")) for c in CLASHING})


def kept(rows, names):
    return all(r[c] == f"{c} {r.doc_id}" for r in rows for c in names)


def test_extra_columns_keep_their_values(widened, spark, sf0001):
    rows = mixing.mix_sources(widened).collect()
    assert len(rows) == widened.count() and kept(rows, [c for c in CLASHING if c != "size"])
    rows = resharding.reshard(widened, 3).collect()
    assert len(rows) == widened.count() and kept(rows, [c for c in CLASHING if c != "size"])
    rows = language.identify_language(widened, language.learn_profiles(widened)).collect()
    assert kept(rows, [c for c in CLASHING if c != "score"]) and {r.lang_pred for r in rows} >= {"en"}


def folder_with(spark, sf0001, path, documents, labels):
    for name, df in {"documents": documents, "labels": labels, "benchmark": queries.table(spark, sf0001, "benchmark")}.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_with_labels_of_one_class_and_extra_columns(widened, spark, sf0001, tmp_path):
    labels = queries.table(spark, sf0001, "labels").where("quality = 0")
    result = corpus_pipeline.run(spark, folder_with(spark, sf0001, tmp_path / "t", widened, labels))
    rows = result.collect()
    assert result.columns == [*widened.columns, "shard", "slot"] and len(rows) > 50 and kept(rows, CLASHING)


def test_pipeline_without_documents(widened, spark, sf0001, tmp_path):
    folder = folder_with(spark, sf0001, tmp_path / "t", widened.limit(0), queries.table(spark, sf0001, "labels"))
    assert corpus_pipeline.run(spark, folder).collect() == []
    scored = queries.document_quality(spark, folder)
    assert scored.collect() == []


def test_operators_without_documents(documents):
    none = documents([]).limit(0)
    assert language.identify_language(none, language.learn_profiles(none)).collect() == []
    assert pseudonyms.pseudonymise(none, "key").collect() == []
    assert mixing.mix_sources(none).collect() == [] and resharding.reshard(none, 4).collect() == []
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    assert decontamination.find_passages(none, items).collect() == []


def test_quality_without_both_classes_is_undecided(documents):
    docs = documents([(1, "good text"), (2, None), (3, "")])
    for labels in ("1 = 0", "doc_id = 1"):
        network = quality.learn_quality(docs, docs.where(labels).select("doc_id", F.lit(1).alias("quality")))
        assert [r.score for r in quality.score_quality(docs, network).collect()] == [0.5] * 3
