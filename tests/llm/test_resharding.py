"""Even shards, few moved bytes, and rewriting only what changes."""

from collections import Counter

from dialbook.llm.resharding import cheapest_flow, reshard, rewrite_changed, rewritten_shards
from pyspark.sql import functions as F


def test_flow_fills_all_room_and_moves_only_the_surplus():
    supply, room = [50, 10, 30, 30], [24.0] * 5
    flow = cheapest_flow(supply, room)
    for i, size in enumerate(supply):
        assert abs(sum(f for (a, _), f in flow.items() if a == i) - size) < 1e-6
    for j, size in enumerate(room):
        assert abs(sum(f for (_, b), f in flow.items() if b == j) - size) < 1e-6
    assert sum(f for (a, b), f in flow.items() if a != b) == sum(max(0, s - 24) for s in supply)


def test_shards_are_even_and_slots_gapless(documents):
    rows = [(i, "é" * (i % 50), None, f"s{i % 3}") for i in range(3000)] + [(1, None)] * 3 + [(None, "x")]
    got = reshard(documents(rows), 8, F.col("source")).collect()
    assert len(got) == len(rows)
    bytes_of, slots = Counter(), {}
    for r in got:
        assert r.size == len((r.text or "").encode()) + 8
        bytes_of[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 8 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(bytes_of.values()) <= 1.02 * min(bytes_of.values())


def test_rewrites_only_changed_shards(spark, documents, tmp_path):
    rows = [(i, "x" * 92, None, "a" if i < 100 else "b" if i < 200 else "c") for i in range(300)]
    rows += [(i, "x" * 92, None, "c") for i in range(300, 400)]
    placed = reshard(documents(rows), 4, F.col("source"))
    state = {r.shard: r.rewritten for r in rewrite_changed(placed, str(tmp_path / "new")).collect()}
    assert state == {0: False, 1: False, 2: True, 3: True}
    written = spark.read.parquet(str(tmp_path / "new"))
    assert written.count() == 200 and {r.shard for r in written.select("shard").distinct().collect()} == {2, 3}
    everything = rewritten_shards(placed, str(tmp_path / "all"))
    assert everything.columns == placed.columns
    assert sorted(map(str, everything.collect())) == sorted(map(str, placed.collect()))


def test_unchanged_shards_need_no_files(documents, tmp_path):
    placed = reshard(documents([(i, "x", None, "ab"[i % 2]) for i in range(20)]), 2, F.col("source"))
    assert rewritten_shards(placed, str(tmp_path / "none")).count() == 20


def test_no_documents(documents):
    assert reshard(documents([]).limit(0), 4, F.col("source")).count() == 0
