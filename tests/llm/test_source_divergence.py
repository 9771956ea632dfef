"""Divergence of sources against a plain computation over all documents and terms."""

import random
import re
from collections import Counter, defaultdict

from dialbook.llm import source_divergence as S

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, top):
    """Rows (lang, source, part, item, value, rank) for rows (text, lang, source)."""
    documents, result = defaultdict(list), set()
    for text, lang, source in rows:
        documents[lang or ""].append((source or "", Counter(TERM.findall((text or "").translate(LOWER)))))
    for lang, found in documents.items():
        in_documents = Counter(t for _, terms in found for t in terms)
        kept = [t for t, n in in_documents.items() if n >= 3]
        counts = {source: Counter() for source, _ in found}
        for source, terms in found:
            counts[source].update({t: terms[t] for t in kept if terms[t]})

        def shares(count):
            total = sum(count.values()) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}

        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        away = lambda a, b: (a - b) ** 2 // b
        for s in counts:
            pairs = [(-sum(away(p[s][t], p[o][t]) for t in kept), o.encode()) for o in counts if o != s]
            terms = [(-away(p[s][t], q[t]), t.encode()) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, s, part, i.decode(), -v, rank) for rank, (v, i) in enumerate(items, 1)}
    return result


def rows_of(df):
    return [(r.lang, r.source, r.part, r["item"], r.value, r["rank"]) for r in df.collect()]


def test_equals_a_plain_computation(documents, monkeypatch):
    monkeypatch.setattr(S, "HELD_COUNTS", 50)       # counts are passed on many times
    monkeypatch.setattr(S, "PIECE", 7)
    draw = random.Random(4)
    words = [*"abcdefgh", "Écoute", "écoute", "naïve", "ÀB", "x y", "Zoo", "ZOO", "a1b", "..."]
    text = lambda: " ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randint(0, 12)))
    rows = [(text(), draw.choice(["en", "fr", None]), draw.choice(["s1", "s2", "s3", "", None])) for _ in range(120)]
    rows += rows[:30] + [(rows[0][0], "en", "s1")] * 40            # copies, some in many sources
    rows += [(None, "de", "s1"), ("", "de", "s2"), ("only once", "de", None), ("word " * 5000, "en", "s4")]
    rows += [("one two", "es", "alone")] * 4
    got = rows_of(S.source_divergence(documents([(1, *r) for r in rows]).withColumnRenamed("n_chars", "term"), top_terms=5))
    assert len(got) == len(set(got))
    assert set(got) == plain(rows, 5)


def test_no_documents(documents):
    assert rows_of(S.source_divergence(documents([]).limit(0))) == []
