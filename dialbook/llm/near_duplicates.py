"""Similarity join of documents on word n-grams, by MinHash signatures in bands.

Texts with the same words are joined first and represented by one of them.  A
signature of one-byte minima is cut into trees; in each tree, texts that share a
prefix meet.  The prefix has one length for all texts, the longest at which pairs at
the threshold meet with the target recall.  Signatures of texts that
meet are compared, which leaves groups of probably similar texts, and within a
group every pair is verified on its exact n-gram sets.  Large groups are compared
in pairs of blocks, and only sums leave a task, never the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.llm.components import components
from dialbook.session import run_folder
from dialbook.sources.sinks import table_materialize

NGRAM, SIMILARITY = 5, 0.8
TREES, DEPTH, RECALL = 20, 8, 0.995
# Signatures this far below the threshold may still belong to pairs above it:
# four standard errors of an estimate from TREES * DEPTH minima.
MARGIN = 4 * (SIMILARITY * (1 - SIMILARITY) / (TREES * DEPTH)) ** 0.5
BLOCK = 512
REMEMBERED_WORDS = 500_000
_draw = np.random.default_rng(20)
FACTORS = _draw.integers(0, 2 ** 32, (TREES * DEPTH, 1), dtype=np.uint32) | np.uint32(1)
SHIFTS = _draw.integers(0, 2 ** 32, (TREES * DEPTH, 1), dtype=np.uint32)


def prefix_length(similarity: float = SIMILARITY, trees: int = TREES, depth: int = DEPTH,
                  recall: float = RECALL) -> int:
    """Longest prefix at which pairs of this similarity share one in some tree often enough."""
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def ngrams(words: np.ndarray, n: int = NGRAM) -> np.ndarray:
    """Distinct hashes of all runs of n words; a shorter text is one run."""
    n = min(n, len(words))
    if n == 0:
        return words
    runs = words[:len(words) - n + 1].copy()
    for at in range(1, n):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[at:len(words) - n + 1 + at]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(grams: np.ndarray) -> bytes:
    """One byte of the smallest of many hash values, for each hash function."""
    least = np.full(len(FACTORS), 2 ** 32 - 1, np.uint32)
    grams = (grams >> np.uint64(32)).astype(np.uint32)
    # slices that stay in the processor's cache
    for start in range(0, len(grams), 512):
        hashed = FACTORS * grams[start:start + 512]
        hashed += SHIFTS
        np.minimum(least, hashed.min(axis=1), out=least)
    return (least >> np.uint32(8)).astype(np.uint8).tobytes()


def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document a digest of its words and its signature, both null without words."""
    hashes = WordHashes()
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = hashes.of(text)
            rows.append((hashlib.blake2b(words.tobytes(), digest_size=16).digest(), signature(ngrams(words)))
                        if len(words) else (None, None))
        yield pd.DataFrame(rows, columns=["words", "signature"]).assign(id=batch["id"].to_numpy())


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches anew so that no group of equal keys is divided."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        start = int(np.argmax(last)) if last.any() else len(batch)
        if start:
            yield pd.concat([*held, batch.iloc[:start]], ignore_index=True)
            held = []
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node it is connected to by links a - b."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if (root == before).all():
            break
    return root


def in_blocks(members: DataFrame, block: int = BLOCK) -> DataFrame:
    """Copy each member of a group of ``size`` to every pair of blocks (low, high) that includes its own."""
    count = F.ceil(F.col("size") / block).cast("int")
    return (members.withColumn("own", F.pmod(F.xxhash64("id"), count).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
            .drop("other", "size"))


def compare_signatures(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Link each text to the smallest one it is connected to by similar signatures in its group."""
    for rows in whole_groups(batches, ["key"]):
        key = pd.factorize(rows["key"])[0]
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
        order = np.lexsort((rows["id"], key))
        key, signatures, ids = key[order], signatures[order], rows["id"].to_numpy()[order]
        first, second, here = [], [], np.arange(len(key))
        for apart in range(1, len(key)):
            here = here[here + apart < len(key)]
            here = here[key[here] == key[here + apart]]
            if not len(here):
                break
            alike = (signatures[here] == signatures[here + apart]).mean(axis=1) >= least
            first.append(here[alike])
            second.append(here[alike] + apart)
        if first:
            root = roots(len(key), np.concatenate(first), np.concatenate(second))
            linked = root != np.arange(len(key))
            yield pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})


def shared_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common n-grams for every pair of sets."""
    grams, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        present = np.zeros((len(sets), width), np.float32)
        present[row[part], column[part] - start] = 1
        common += present @ present.T
    return common


def verify(batches: Iterator[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    """Compare the n-gram sets of a group's two blocks.

    Returns for each text the number of documents in similar texts, and the smallest
    text it is connected to.
    """
    hashes = WordHashes()
    for rows in whole_groups(batches, ["group", "low", "high"]):
        rows["grams"] = [ngrams(hashes.of(t)) for t in rows["text"]]
        out = []
        for (_, low, high), texts in rows.groupby(["group", "low", "high"], sort=False):
            texts = texts.drop_duplicates("id").sort_values("id")
            if len(texts) < 2:
                continue
            sizes = np.array([len(g) for g in texts["grams"]], np.float64)
            common = shared_ngrams(list(texts["grams"])).astype(np.float64)
            alike = common >= similarity * (sizes[:, None] + sizes[None] - common) - 1e-9
            np.fill_diagonal(alike, False)
            if low != high:
                own = texts["own"].to_numpy()
                alike &= own[:, None] != own[None]
            root = roots(len(texts), *np.nonzero(np.triu(alike)))
            ids = texts["id"].to_numpy()
            out.append(pd.DataFrame({"id": ids, "links": alike @ texts["copies"].to_numpy(), "root": ids[root]}))
        if out:
            yield pd.concat(out)


def probable_groups(met: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Groups (node, root) of texts connected by similar signatures.

    Compared are texts (id, signature) that share a ``prefix`` in ``met`` (id, prefix);
    at least this share of their signatures' bytes must agree.
    """
    crowded = met.groupBy("prefix").agg(F.count("*").alias("size")).where("size > 1")
    blocks = in_blocks(met.join(crowded, "prefix"))
    key = F.concat("prefix", F.encode(F.concat_ws(",", "low", "high"), "UTF-8"))
    compared = (blocks.join(texts.select("id", "signature"), "id").select(key.alias("key"), "id", "signature")
                .repartition("key").sortWithinPartitions("key")
                .mapInPandas(partial(compare_signatures, least=least), "a long, b long"))
    return components(compared)


def compare_groups(documents: DataFrame, texts: DataFrame, probable: DataFrame, similarity: float) -> DataFrame:
    """Compare the n-gram sets of all texts within each probable group.

    ``documents`` has id and text, ``texts`` one row (id, copies) per distinct text.  Adds
    class_id and the number of links to ``texts``; the copies of a text link to each other.
    """
    members = probable.select(F.col("root").alias("group"), F.col("node").alias("id")).unionByName(
        probable.select(F.col("root").alias("group"), F.col("root").alias("id")).distinct())
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    members = members.join(sizes, "group").join(texts.select("id", "copies"), "id")
    with_text = in_blocks(documents.join(members, "id"))
    verified = with_text.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high").mapInPandas(
        partial(verify, similarity=similarity), "id long, links long, root long")
    verified = table_materialize(verified, run_folder(documents.sparkSession, "near-duplicates-links"))
    classes = components(verified.select(F.col("id").alias("a"), F.col("root").alias("b")))

    summed = verified.groupBy("id").agg(F.sum("links").alias("links"))
    return (texts.join(summed, "id", "left").join(classes.withColumnRenamed("node", "id"), "id", "left")
            .withColumns({"class_id": F.coalesce("root", "id"),
                          "links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1}).drop("root"))


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents (doc_id, text) whose word 5-gram sets have a Jaccard similarity of 0.8 or more.

    Returns one row per doc_id: ``class_id``, the smallest doc_id that a chain of
    similar documents leads to; ``copy_of``, the smallest doc_id with the same words;
    and ``links``, the number of other documents that are similar.  Words are split at
    white space and compared without case.  A text of fewer than five words is one
    n-gram.  Documents without words are alone.  Rows without doc_id are left out, and
    rows that share a doc_id count as one document, with the text that sorts first.
    """
    spark = documents.sparkSession
    keep = lambda df, purpose: table_materialize(df, run_folder(spark, f"near-duplicates-{purpose}"))
    documents = documents.select(F.col("doc_id").alias("id"), "text").where("id is not null")

    described = documents.mapInPandas(describe, "words binary, signature binary, id long")
    described = keep(described, "signatures").groupBy("id").agg(F.min(F.struct("words", "signature")).alias("d"))
    described = described.select("id", "d.*")
    texts = keep(described.where("words is not null").groupBy("words").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.min("signature").alias("signature")), "texts")

    # texts that share a prefix in some tree
    length = prefix_length(similarity)
    prefixes = F.array(*[F.concat(F.unhex(F.lit(f"{tree:02X}")), F.substring("signature", tree * DEPTH + 1, length))
                         for tree in range(TREES)])
    met = texts.select("id", F.explode(prefixes).alias("prefix"))
    probable = probable_groups(met, texts, similarity - MARGIN)
    texts = compare_groups(documents, texts.select("words", "id", "copies"), probable, similarity).select(
        "words", F.col("id").alias("copy_of"), "class_id", "links")
    return described.select("id", "words").join(texts, "words", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("copy_of", "id").alias("copy_of"), F.coalesce("links", F.lit(0)).alias("links"))


def without_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep of each group of similar documents the one with the smallest doc_id.

    Rows without doc_id stay.  Rows that share a doc_id stay or go together.
    """
    extra = near_duplicates(documents, similarity).where("class_id <> doc_id").select("doc_id")
    return documents.join(extra, "doc_id", "left_anti")
