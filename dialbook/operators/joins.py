"""Joins that stay safe at scale.

``hot_keys`` / ``salted_join``
    A single calling number (a switchboard, say) can hold a large share of all
    connections.  Joining such a key to a dimension by hash partitioning would
    put all its rows in one task.  ``hot_keys`` finds the keys that hold more
    than one shuffle partition's even share of the rows, and into how many
    parts each must be split to come down to that share.  There are never more
    such keys than partitions, so the set is broadcast.  ``salted_join`` deals
    the rows of those keys to that many sub-keys and copies only their
    dimension rows.  Other keys join unchanged on salt 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def hot_keys(df: DataFrame, key: str, share: float | None = None) -> DataFrame:
    """Keys that hold more than ``share`` of the rows of ``df``, with the ``salts`` to split each into.

    ``share`` defaults to an even part of the session's shuffle partitions; a
    key's rows divided by its salts never exceed it.  NULL keys are ignored.
    One partial aggregation per key, whose shuffle also feeds the total; the
    result has fewer than ``1 / share`` rows.
    """
    share = share or 1 / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.select(key).where(F.col(key).isNotNull())
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    # the total is summed from the per-key counts, so both read one shuffle
    even = counts.agg(F.sum("_rows")).scalar() * F.lit(share)
    return (counts.where(F.col("_rows") > even)
            .select(key, F.ceil(F.col("_rows") / even).cast("int").alias("salts")))


def salted_join(big: DataFrame, dim: DataFrame, key: str, hot: DataFrame,
                salt_by: list[str | Column], how: str = "left",
                distinct: bool = False) -> DataFrame:
    """Equi-join ``big`` to ``dim`` on ``key`` with each hot key split into its ``salts``.

    ``salt_by`` are columns of ``big`` whose hash picks a row's salt; they
    must be deterministic so a retried task sends rows to the same sub-key.
    ``dim`` must hold at most one row per key for the result to equal a plain
    join; rows of ``big`` whose key is NULL never match, as in a plain join.

    ``distinct=True`` also removes repeated rows of ``big``.  Copies of a
    row share its key and its salt, so the join's hash partitioning on
    ``(key, salt)`` already puts them in one task: the dedup runs inside the
    join's partitions and ``big`` crosses the network once instead of twice
    (once for a separate distinct, once for the join).
    """
    marks = F.broadcast(hot.select(key, F.col("salts").alias("_salts")))
    hashed = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in salt_by])
    # NULL keys match nothing and a column may have many of them, so they are
    # spread over all partitions
    everywhere = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = F.coalesce("_salts", F.when(F.col(key).isNull(), F.lit(everywhere)), F.lit(1))
    big_salted = (big.join(marks, key, "left")
                  .withColumn("_salt", F.pmod(hashed, parts).cast("int")).drop("_salts"))
    dim_salted = (dim.join(marks, key, "left")
                  .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)))
                  .drop("_salts"))
    joined = big_salted.join(dim_salted, [key, "_salt"], how)
    if distinct:
        joined = joined.distinct()
    return joined.drop("_salt")
