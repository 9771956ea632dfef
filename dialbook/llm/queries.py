"""The operators of this package applied to whole tables.

Each function takes the session and the folder that holds the tables, with
production parameters, and returns the operator's result for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.llm import (decontamination, fingerprints, language, mixing, near_duplicates, pseudonyms, quality,
                          resharding, source_divergence, token_counts, url_rules, vector_search)
from dialbook.session import run_folder
from dialbook.sources.sinks import table_materialize

URL_RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
    AS rules (host, path, verdict)"""
SHARDS = 24
# Names the secret from which pseudonyms are made; the default is for trials only.
PSEUDONYM_KEY_SETTING, TRIAL_KEY = "spark.dialbook.pseudonym.key", "trial key"
VOCABULARY_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int):
    """A document's fold: its id as text, hashed by CRC-32."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors by inner product for every 50th vector, among all others."""
    vectors = (table(spark, folder, "embeddings").where(vector_search.usable(F.col("embedding")))
               .select(F.col("vec_id").alias("id"), vector_search.quantise(F.col("embedding")).alias("vector")))
    return vector_search.top_k(vectors, vectors.where("id % 50 = 0"), k=5)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def learned_quality(spark: SparkSession, folder: str) -> quality.ByteNetwork:
    """A quality model from the labelled documents outside the held-out fold."""
    labels = table(spark, folder, "labels").where(fold(3) != 1)
    return quality.learn_quality(table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, from a model that never saw the held-out fold."""
    scored = quality.score_quality(table(spark, folder, "documents").select("doc_id", "text"),
                                   learned_quality(spark, folder))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, from profiles that never saw the held-out fold."""
    documents = table(spark, folder, "documents")
    profiles = language.learn_profiles(documents.where(fold(4) != 2))
    return language.identify_language(documents.select("doc_id", "text"), profiles).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    mixed = mixing.mix_sources(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens in each document under the public vocabulary in TOKENIZER_DIR."""
    model = token_counts.read_model(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return token_counts.count_tokens(table(spark, folder, "documents"), model)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced by pseudonyms."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY)
    return pseudonyms.pseudonymise(table(spark, folder, "documents").select("doc_id", "text"), key)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its edit distance."""
    return decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates and its number of similar documents."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and position of each document when the table's files become 24 equal shards."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    placed = resharding.reshard(documents, SHARDS)
    return placed.select("doc_id", "size", F.crc32("text").alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source is from the others of its language, and the terms that set it apart."""
    return source_divergence.source_divergence(table(spark, folder, "documents"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, found by equal bands of their fingerprints."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    printed = documents.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"),
                               fingerprints.fingerprint("text").alias("fingerprint"))
    return fingerprints.near_copies(documents, table_materialize(printed, run_folder(spark, "fingerprints")))
