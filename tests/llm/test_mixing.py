"""Budgets and the words taken from each source."""

from collections import Counter

from dialbook.llm.mixing import mix_sources


def targets(sizes, weights=(5, 2, 1), most=3):
    """Share out by weight, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    fixed = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        free = sum(w for s, w in weight.items() if s not in fixed)
        share = {s: fixed.get(s, rest * weight[s] / free if free else 0) for s in names}
        over = {s: most * sizes[s] for s in names if s not in fixed and share[s] > most * sizes[s]}
        if not over:
            return share
        fixed |= over


def test_each_source_meets_its_budget_and_reruns_agree(documents):
    rows = [(i, "w " * (i % 7 + 1), None, s) for i, s in enumerate(["a"] * 5 + ["b"] * 300 + ["c"] * 900 + [None] * 60)]
    table = documents(rows + [(5000, None, None, "a"), (5001, " \t\n", None, "d")])
    got = mix_sources(table).collect()
    sizes = Counter()
    for r in got:
        sizes[r.source] += r.size
    wanted = targets(sizes)
    assert len(got) == len(rows) + 2
    for source, target in wanted.items():
        mine = [r for r in got if r.source == source]
        assert all(abs(r.target - target) < 1e-6 and r.source_size == sizes[source] for r in mine)
        assert abs(sum(r.size * r.copies for r in mine) - target) <= 4
        assert all(0 <= r.copies <= 3 for r in mine)
    again = mix_sources(table.repartition(7)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in got}


def test_empty_table_and_texts_without_words(documents):
    assert mix_sources(documents([]).limit(0)).count() == 0
    assert [r["size"] for r in mix_sources(documents([(1, None, None, "a"), (2, "", None, "a")])).collect()] == [0, 0]
