"""Text fingerprints by MinHash, and near copies found through them.

A fingerprint holds, for each of many random permutations of the 32-bit numbers, the
smallest value that the hash of any run of five words takes.  Two texts agree in a place
as often as the Jaccard similarity of their sets of runs.  To find near copies, a
fingerprint is cut into bands; texts with an equal band are joined, compared by their
fingerprints, and what is left is verified on the exact sets.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from dialbook.llm.near_duplicates import SIMILARITY, WordHashes, compare_groups, ngrams, probable_groups
from dialbook.session import run_folder
from dialbook.sources.sinks import table_materialize

# At similarity 0.8 two texts share one of 24 bands of 5 places in all but 1 of 10,000 cases.
BANDS, PLACES = 24, 5
PERMUTATIONS = BANDS * PLACES
_draw = np.random.default_rng(13)
# x -> factor * x + shift modulo 2^32 permutes the 32-bit numbers if the factor is odd.
FACTORS = _draw.integers(0, 2 ** 32, (PERMUTATIONS, 1), dtype=np.uint32) | np.uint32(1)
SHIFTS = _draw.integers(0, 2 ** 32, (PERMUTATIONS, 1), dtype=np.uint32)
# A similarity estimated from the fingerprints is off by less than four standard errors.
MARGIN = 4 * (SIMILARITY * (1 - SIMILARITY) / PERMUTATIONS) ** 0.5


def smallest_values(runs: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value of each permutation; all ones for no runs."""
    least = np.full(PERMUTATIONS, 2 ** 32 - 1, np.uint32)
    runs = (runs >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(runs), 512):      # slices that stay in the processor's cache
        values = FACTORS * runs[start:start + 512]
        values += SHIFTS
        np.minimum(least, values.min(axis=1), out=least)
    return (least >> np.uint32(8)).astype("<u2")


def fingerprints_of(texts: pd.Series) -> pd.Series:
    hashes = WordHashes()
    return pd.Series([base64.b64encode(smallest_values(ngrams(hashes.of(t))).tobytes()).decode() for t in texts],
                     dtype=object)


def fingerprint(text: str) -> Column:
    """Fingerprint of a column's whole texts, as base64; null and blank texts share that of no words."""
    return pandas_udf(fingerprints_of, "string")(text)


def likeness_of(one: pd.Series, other: pd.Series) -> pd.Series:
    places = [np.frombuffer(base64.b64decode("".join(s)), "<u2").reshape(-1, PERMUTATIONS) for s in (one, other)]
    return pd.Series((places[0] == places[1]).mean(axis=1), dtype=float)


def likeness(one: str, other: str) -> Column:
    """Share of places, from 0 to 1, in which the fingerprints of two columns agree."""
    return pandas_udf(likeness_of, "double")(one, other)


def near_copies(documents: DataFrame, fingerprints: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents (doc_id, text) that resemble each other, given their fingerprints (doc_id, digest, fingerprint).

    Equal digests stand for equal texts.

    Returns one row per doc_id: class_id, the smallest doc_id that a chain of documents with
    a Jaccard similarity of 0.8 or more leads to, and links, the number of other documents
    that are similar.  Documents without words are alone.  Each doc_id must occur once.
    """
    keep = lambda df, purpose: table_materialize(df, run_folder(documents.sparkSession, f"fingerprint-{purpose}"))
    printed = fingerprints.select(F.col("doc_id").alias("id"), "digest", F.unbase64("fingerprint").alias("signature"))
    # equal texts are represented by one of them
    texts = keep(printed.where(F.col("signature") != F.lit(smallest_values(np.empty(0, np.uint64)).tobytes()))
                 .groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                        F.min("signature").alias("signature")), "texts")
    width = 2 * PLACES
    bands = F.array(*[F.concat(F.unhex(F.lit(f"{band:02X}")), F.substring("signature", band * width + 1, width))
                      for band in range(BANDS)])
    probable = probable_groups(texts.select("id", F.explode(bands).alias("prefix")), texts, similarity - MARGIN)
    texts = compare_groups(documents.select(F.col("doc_id").alias("id"), "text"), texts.select("digest", "id", "copies"),
                           probable, similarity).select("digest", "class_id", "links")
    return printed.join(texts, "digest", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"))
