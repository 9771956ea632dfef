"""Likeness of fingerprints against exact similarities, and near copies against all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from dialbook.llm.fingerprints import fingerprint, likeness, near_copies
from test_near_duplicates import all_pairs, grams


def printed(df):
    return df.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"), fingerprint("text").alias("fingerprint"))


def test_near_copies_and_likeness(documents):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefg") for _ in range(4))
    rows = []
    for _ in range(25):
        base = [word() for _ in range(draw.choice([3, 60, 400]))]
        for _ in range(draw.randint(1, 4)):
            text = list(base)
            for _ in range(draw.randint(0, 3)):
                text[draw.randrange(len(text))] = word()
            rows.append((len(rows), " ".join(text)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "Same words"), (904, "same  WORDS"), (905, "word " * 100_000)]
    df = documents(rows)
    prints = printed(df).cache()
    got = near_copies(df, prints).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in got} == all_pairs(rows) and len(got) == len(rows)

    texts, one = dict(rows), prints.select(F.col("doc_id").alias("a"), F.col("fingerprint").alias("x"))
    other = prints.select((F.col("doc_id") - 1).alias("a"), F.col("fingerprint").alias("y"))
    for r in one.join(other, "a").select("a", likeness("x", "y").alias("near")).collect():
        a, b = grams(texts[r.a]), grams(texts[r.a + 1])
        exact = len(a & b) / len(a | b) if a | b else 1.0
        assert r.near == pytest.approx(exact, abs=0.2)     # over four standard errors
        assert exact not in (0, 1) or r.near == pytest.approx(exact, abs=0.01)
    prints.unpersist()


def test_no_documents(documents):
    df = documents([]).limit(0)
    assert near_copies(df, printed(df)).collect() == []
