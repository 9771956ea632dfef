"""Longest dialling-prefix match.

A phone number is a leading character followed by an area prefix of one to
three digits.  Each candidate length is matched with its own broadcast hash
join against the (fixed-size) prefix table, and the longest match wins, so
the whole lookup is map-side with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F



def longest_prefix_match(df: DataFrame, codes: DataFrame, phone_col: str = "phone_number",
                         lengths=(1, 2, 3), take=("location", "county")) -> DataFrame:
    """Add ``take`` columns from the code whose prefix text is the longest match.

    The prefix, written as digits, is compared as text with the characters
    after the first of the phone number; no match leaves the columns NULL.
    """
    codes_text = codes.select(F.col("prefix").cast("string").alias("_prefix"), *take)
    codes_b = codes_text
    out = df
    for n in lengths:
        renamed = codes_b.select(F.col("_prefix").alias(f"_p{n}"),
                                 *[F.col(t).alias(f"_{t}{n}") for t in take])
        out = out.join(renamed, F.substring(F.col(phone_col), 2, n) == F.col(f"_p{n}"), "left")
    for t in take:
        chosen = None
        for n in sorted(lengths, reverse=True):
            matched = F.col(f"_p{n}").isNotNull()
            chosen = (F.when(matched, F.col(f"_{t}{n}")) if chosen is None
                      else chosen.when(matched, F.col(f"_{t}{n}")))
        out = out.withColumn(t, chosen)
    return out.drop(*[f"_p{n}" for n in lengths], *[f"_{t}{n}" for t in take for n in lengths])
