"""From raw documents to training shards.

Documents of low quality go, one document of each group of near duplicates stays,
documents with benchmark passages go, sources are mixed to their target weights,
and the result is laid out in shards of equal size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.llm import decontamination, mixing, near_duplicates, quality, queries, resharding
from dialbook.session import run_folder
from dialbook.sources.sinks import table_materialize


def packed(docs: DataFrame) -> DataFrame:
    """Documents with their whole row in one column, which keeps it from columns that a stage adds."""
    return docs.select(F.struct("*").alias("document"), "doc_id", "text", "source")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model finds more likely good than bad."""
    network = queries.learned_quality(spark, sf_dir)
    return quality.score_quality(packed(docs), network).where("score >= 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_passages(docs, queries.table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or up to three times."""
    mixed = mixing.mix_sources(packed(docs)).where("copies > 0")
    return mixed.select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its shard and its position there, from files written by shard."""
    own = [F.col("document")[c].alias(c) for c in docs.drop("old_shard", "shard", "slot").columns]
    placed = resharding.reshard(packed(docs), queries.SHARDS).select(*own, "old_shard", "shard", "slot")
    return resharding.rewritten_shards(placed, run_folder(spark, "corpus-shards")).drop("old_shard")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again.

    The last stage writes its shards itself.
    """
    docs = queries.table(spark, sf_dir, "documents")
    *earlier, (_, last) = STAGES
    for name, stage in earlier:
        docs = table_materialize(stage(spark, docs, sf_dir), run_folder(spark, f"corpus-{name.replace(' ', '-')}"))
    return last(spark, docs, sf_dir)
