"""Language and quality models on held-out documents, and on texts with nothing in them."""

import os

from dialbook.llm import language, quality, queries


def test_language_of_held_out_documents(spark, sf001):
    known = {r.doc_id: r.lang for r in queries.table(spark, sf001, "documents").select("doc_id", "lang").collect()}
    got = queries.document_languages(spark, sf001).collect()
    held_out = [r for r in got if r.held_out and known[r.doc_id]]
    assert len(got) == len(known) and all(0 <= r.score <= 1 for r in got)
    assert sum(r.lang_pred == known[r.doc_id] for r in held_out) >= 0.97 * len(held_out)


def test_language_of_texts_without_letters(documents):
    table = documents([(1, "the cat and the hat", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "x", None)])
    profiles = language.learn_profiles(table)
    asked = documents([(1, "the hat"), (2, "die und der"), (3, None), (4, ""), (5, "12 !"), (6, "漢字")])
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_language(asked, profiles).collect()}
    assert [got[i][0] for i in range(1, 6)] == ["en", "de", "und", "und", "und"] and got[6][1] == 0


def test_long_texts_count_like_short_ones(monkeypatch):
    text = "Der schnelle Fuchs, and the dog. " * 20
    whole = language.count_grams(text)
    monkeypatch.setattr(language, "PIECE", 50)
    assert all((a == b).all() for a, b in zip(whole, language.count_grams(text)))


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.quality for r in queries.table(spark, folder, "labels").collect()}
    got = [r for r in queries.document_quality(spark, folder).collect() if r.held_out and r.doc_id in labels]
    for label, least in ((1, 0.97), (0, 0.85)):
        mine = [r for r in got if labels[r.doc_id] == label]
        assert sum(r.predicted == label for r in mine) >= least * len(mine)


def test_chunks_cover_the_whole_text_and_odd_texts_have_a_score():
    text = "".join(chr(97 + i % 26) for i in range(1000))
    chunks = quality.chunks_of(text)
    assert b"".join(bytes(c[:quality.STEP]) for c in chunks[:-1]) + bytes(chunks[-1]).rstrip(b"\0") == text.encode()
    scores = quality.ByteNetwork.new(1).score([None, "", "a", text, text * 2000])
    assert len(scores) == 5 and scores[0] == scores[1] and ((scores >= 0) & (scores <= 1)).all()


def test_one_class_teaches_nothing():
    network = quality.fit([quality.chunks_of("a")], quality.np.ones(1))
    assert list(network.score(["a", "b", None])) == [0.5] * 3
