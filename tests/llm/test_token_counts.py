"""Counts against the tokenizer library and against the merge rules of the model's file."""

import os
import random

import pytest
from dialbook.llm.token_counts import TokenCounter, count_tokens, read_model

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR holds no vocabulary")


@pytest.fixture(scope="module")
def tokenizer():
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=MODEL)


def merged(text, tokenizer, ranks):
    """Number of tokens after joining, again and again, the first of the best-ranked neighbours."""
    parts = list("▁" + text.replace(" ", "▁"))
    while True:
        pairs = [(-ranks[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not pairs:
            return sum(1 if p in ranks else len(p.encode()) for p in parts)
        at = min(pairs)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]


def test_counts_follow_the_merge_rules(tokenizer):
    ranks = {tokenizer.id_to_piece(i): tokenizer.get_score(i) for i in range(tokenizer.vocab_size())
             if not (tokenizer.is_byte(i) or tokenizer.is_control(i) or tokenizer.is_unknown(i))}
    counter, draw = TokenCounter(read_model(MODEL)), random.Random(2)
    assert counter.count("The") == 1
    words = ["the", "understands", "éaux", "Straße", "漢字", "🙂", "a\nb", "ꙮꙮ", "x" * 9, "", "12,5", "!!", "<s>"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 12))) for _ in range(300)]
    for text in [*texts, " ", "  two  blanks ", "▁"]:
        if text:
            assert counter.count(text) == merged(text, tokenizer, ranks), text


def test_whole_documents_have_the_tokenizers_counts(spark, sf0001, tokenizer):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    want = sorted((r.doc_id, len(tokenizer.encode(r.text or ""))) for r in documents.select("doc_id", "text").collect())
    assert sorted(map(tuple, count_tokens(documents, read_model(MODEL)).collect())) == want


def test_null_and_empty_texts_have_no_tokens(documents):
    got = count_tokens(documents([(1, None), (2, ""), (3, "a"), (3, "a")]), read_model(MODEL)).collect()
    assert sorted(map(tuple, got)) == [(1, 0), (2, 0), (3, 1), (3, 1)]
