"""Groups and link counts against a comparison of all pairs."""

import random

from dialbook.llm import near_duplicates as N


def grams(text):
    words = (text or "").lower().split()
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def all_pairs(rows):
    sets = {i: grams(t) for i, t in rows}
    links = {i: {j for j in sets if j != i and sets[i] and len(a & sets[j]) >= 0.8 * len(a | sets[j])}
             for i, a in sets.items()}
    root = {i: i for i in sets}
    for _ in sets:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in sets}
    return {i: (root[i], len(links[i])) for i in sets}


def test_equals_a_comparison_of_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 16)     # several blocks in the large group
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("abcdefg") for _ in range(4))
    rows = []
    for group in range(30):
        base = [word() for _ in range(draw.choice([3, 60, 200]))]
        for _ in range(60 if group == 0 else draw.randint(1, 3)):
            text = list(base)
            for _ in range(draw.randint(0, 2)):
                text[draw.randrange(len(text))] = word()
            rows.append((len(rows), " ".join(text)))
    rows += [(9000, None), (9001, ""), (9002, "  "), (9003, "Same words"), (9004, "same  WORDS")]
    got = N.near_duplicates(documents(rows + rows[:3])).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in got} == all_pairs(rows)
    assert len(got) == len(rows)
    kept = N.without_near_duplicates(documents(rows + [(None, "Same words")])).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted({c for c, _ in all_pairs(rows).values()})
    assert sum(r.doc_id is None for r in kept) == 1


def test_no_documents(documents):
    assert N.near_duplicates(documents([]).limit(0)).count() == 0


def test_prefixes_shorten_until_enough_pairs_meet():
    assert N.prefix_length(0.99) == N.DEPTH
    length = N.prefix_length(0.8)
    assert 1 - (1 - 0.8 ** length) ** N.TREES >= N.RECALL > 1 - (1 - 0.8 ** (length + 1)) ** N.TREES
