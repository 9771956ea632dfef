"""Passages with known edits, and the distance against a plain table of distances."""

import random

from dialbook.llm.decontamination import edit_distance, find_passages, without_passages

ITEM = "The quick brown fox jumps over the lazy dog while seven wizards mix a potion of jade."


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_plain_one():
    draw = random.Random(4)
    for _ in range(400):
        item = "".join(draw.choice("abc") for _ in range(draw.randint(1, 90)))
        text = "".join(draw.choice("abc") for _ in range(draw.randint(0, 120)))
        assert edit_distance(item, text, 200) == plain_distance(item, text)


def test_finds_edited_passages_anywhere_and_leaves_clean_texts(spark, documents):
    benchmark = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short"), (None, ITEM)], "item_id long, text string")
    edited = ITEM.replace("quick", "quirk").replace("seven", "sevn")
    docs = documents([(1, "x " * 9000 + ITEM.upper()), (2, edited + " and more"), (3, ITEM[:40]), (4, None), (5, ""),
                      (6, "too short"), (2, edited)])
    got = sorted(map(tuple, find_passages(docs, benchmark).collect()))
    assert got == [(1, 7, 0), (2, 7, 2), (2, 7, 2)]
    assert sorted(r.doc_id for r in without_passages(docs, benchmark).collect()) == [3, 4, 5, 6]
    assert find_passages(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_exactly_and_as_whole_words(spark, documents):
    items = [(1, "Who wrote Hamlet?"), (2, "谁写了红楼梦?"), (3, "红楼梦"), (4, "Who wrote Hamlet?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents([(1, "Quiz: who wrote  HAMLET"), (2, "Who wrote hamlets"), (3, "Who wrote Hamlett, who wrote Hamlet."),
                      (4, "Who wrot Hamlet?"), (5, "请问谁写了红楼梦呢"), (6, "我喜欢红楼梦"), (7, "xwho wrote hamlet")])
    got = sorted(map(tuple, find_passages(docs, benchmark).collect()))
    assert got == [(1, 1, 0), (1, 4, 0), (3, 1, 0), (3, 4, 0), (5, 2, 0)]
    assert sorted(r.doc_id for r in without_passages(docs, benchmark).collect()) == [2, 4, 6, 7]
