"""Allow and block rules for web addresses, applied by a sorted interval sweep.

A rule (host, path) covers its host and all subdomains where the address's path
starts with the rule's.  Written as reversed host labels followed by the path,
every rule is a prefix, and a prefix is an interval of sorted keys.  An address
asks once for each parent domain that has rules.  The sweep sorts interval
starts, ends and addresses together; the running sum of starts minus ends is
the height of the stack of open rules, and the last start at that height is the
innermost open rule.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Text after the first :// up to /, ?, # or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, ADDRESS, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ?, # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def sort_key(labels: Column, path: Column) -> Column:
    """Reversed host and path as bytes; 0xFF, which UTF-8 never uses, ends the host."""
    return F.concat(F.encode(F.array_join(labels, "."), "UTF-8"), F.unhex(F.lit("FF")),
                    F.encode(path, "UTF-8"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               buckets: int | None = None) -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    ``rules`` has host, path and verdict.  The longest fitting rule (host and
    path together) wins, then the longer host; of a rule given twice the
    alphabetically last verdict holds, so block beats allow.  Addresses that no
    rule covers, null addresses and those without :// get a null rule and the
    default verdict.  Input columns named like the four new ones are replaced.

    Distinct addresses are dealt at random over ``buckets`` (default: the
    session's shuffle partitions), each with its own copy of the rules.
    """
    spark = pages.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    every_bucket = F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))

    labels = F.reverse(F.split("host", r"\."))
    known = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select(labels.alias("labels"), "path",
                     F.struct((F.length("host") + F.length("path")).alias("length"),
                              F.length("host").alias("host_length"),
                              F.concat("host", "path").alias("rule"), "verdict").alias("found")))
    most_labels = known.agg(F.max(F.size("labels"))).first()[0] or 0

    pages = pages.drop(*[c for c in ("host", "path", "rule", "verdict") if c != url])
    pages = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    if most_labels == 0:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    parents = F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
        lambda n: F.slice(labels, 1, n)))
    asked = (pages.select("host", "path").distinct()
             .select("host", "path", parents.alias("labels"))
             .join(known.select("labels").distinct(), "labels", "left_semi")
             .select(F.pmod(F.xxhash64("host", "path"), F.lit(buckets)).cast("int").alias("bucket"),
                     sort_key(F.col("labels"), F.col("path")).alias("key"), F.lit(1).alias("turn"),
                     F.lit(0).alias("step"), F.lit(None).cast(known.schema["found"].dataType).alias("found"),
                     "host", "path"))
    nowhere = [F.lit(None).cast("string").alias(c) for c in ("host", "path")]
    copies = known.select(every_bucket.alias("bucket"), "found",
                          sort_key(F.col("labels"), F.col("path")).alias("key"))
    starts = copies.select("bucket", "key", F.lit(0).alias("turn"), F.lit(1).alias("step"), "found", *nowhere)
    ends = copies.select("bucket", F.concat("key", F.unhex(F.lit("FF"))).alias("key"), F.lit(2).alias("turn"),
                         F.lit(-1).alias("step"), F.lit(None).cast(known.schema["found"].dataType).alias("found"),
                         *nowhere)

    def so_far(*keys: str):
        return (Window.partitionBy(*keys).orderBy("key", "turn")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    judged = (asked.unionByName(starts).unionByName(ends)
              .withColumn("height", F.sum("step").over(so_far("bucket")))
              .withColumn("open", F.last("found", ignorenulls=True).over(so_far("bucket", "height")))
              .where((F.col("turn") == 1) & (F.col("height") > 0))
              .groupBy("host", "path").agg(F.max("open").alias("open"))
              .select("host", "path", F.col("open.rule").alias("rule"), F.col("open.verdict").alias("verdict")))
    return pages.join(judged, ["host", "path"], "left").select(
        *[c for c in pages.columns], "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
