"""All stages in a row on the smallest tables."""

from collections import Counter

import corpus_pipeline
from dialbook.llm import queries
from pyspark.sql import functions as F


def test_every_stage_takes_effect_and_shards_are_complete(spark, sf001):
    before = queries.table(spark, sf001, "documents")
    after = corpus_pipeline.run(spark, sf001)
    assert after.columns == [*before.columns, "shard", "slot"]
    rows = after.select("doc_id", "shard", "slot").collect()
    assert 0 < len({r.doc_id for r in rows}) < before.count()
    sizes = Counter(r.shard for r in rows)
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    # every file belongs to one shard and is in the order of its slots
    files = {}
    for r in after.select(F.input_file_name().alias("file"), "shard", "slot").collect():
        files.setdefault(r.file, []).append((r.shard, r.slot))
    assert all(f"/shard={rows[0][0]}/" in file and len({s for s, _ in rows}) == 1 and rows == sorted(rows)
               for file, rows in files.items())
