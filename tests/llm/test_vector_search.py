"""Exact search against a full comparison of all pairs."""

import random

from dialbook.llm.vector_search import quantise, top_k, usable
from pyspark.sql import functions as F


def brute_force(rows, queries, k):
    out = []
    for q, a in queries:
        hits = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in rows if v != q and len(a) == len(b))
        out += [(q, rank + 1, v, -s) for rank, (s, v) in enumerate(hits[:k])]
    return sorted(out)


def test_finds_the_same_as_a_full_comparison_with_ties_copies_and_huge_values(spark):
    draw = random.Random(3)
    rows = [(i, [draw.randint(-3, 3) for _ in range(4)]) for i in range(400)]
    rows += [(i, [2, 2, 2, 2]) for i in range(400, 600)]                       # many equal vectors
    rows += [(600, [1, 2]), (601, [2, 1]), (602, [5]), (603, [2 ** 40, 1, 0, 0])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    asked = [r for r in rows if r[0] % 50 == 0 or r[0] > 599]
    found = top_k(table, table.where("id % 50 = 0 or id > 599"), k=5, shard_rows=100, block_rows=5)
    got = sorted(map(tuple, found.collect()))
    assert got == brute_force(rows, asked, 5)


def test_rows_without_id_or_vector_take_no_part_and_empty_tables_give_no_rows(spark):
    rows = [(1, [1]), (2, None), (None, [9]), (3, []), (4, [2])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    assert sorted(map(tuple, top_k(table, table).collect())) == [(1, 1, 4, 2), (4, 1, 1, 2)]
    assert top_k(table.limit(0), table.limit(0)).count() == 0


def test_quantises_in_doubles_and_refuses_components_that_are_no_numbers(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan")]), (3, [float("inf")]), (4, [None]), (5, None), (6, [])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    kept = table.where(usable(F.col("v"))).select("id", quantise(F.col("v")).alias("q")).collect()
    assert [tuple(r) for r in kept] == [(1, [128, -1])]
