"""Digests of sets of ids, for comparing large groups without listing their members."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY = hashlib.sha256().hexdigest()
# Ids from one multiple of this to the next are sorted and written together.
SPAN = 1 << 16


def digest_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each group's lists in turn, joined by commas; the input is sorted by group."""
    group, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch["group"], batch["ids"]):
            if name != group:
                if digest:
                    done.append((group, digest.hexdigest()))
                group, digest = name, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        if done:
            yield pd.DataFrame(done, columns=["group", "sha256"])
    if digest:
        yield pd.DataFrame([(group, digest.hexdigest())], columns=["group", "sha256"])


def id_digests(members: DataFrame, group: str, member: str) -> DataFrame:
    """SHA-256 (hex) of each group's ids in decimal, ascending and joined by commas.

    Returns ``group`` and sha256.  Ids are whole numbers, each once per group.  They are
    sorted in spans of their range, and one task only strings the spans of a group together.
    """
    span = F.floor(F.col(member) / F.lit(SPAN)).alias("span")
    lists = (members.groupBy(F.col(group).alias("group"), span)
             .agg(F.array_join(F.sort_array(F.collect_list(F.col(member).cast("long"))).cast("array<string>"), ",").alias("ids")))
    return (lists.repartition("group").sortWithinPartitions("group", "span").select("group", "ids")
            .mapInPandas(digest_lists, "group string, sha256 string").withColumnRenamed("group", group))
