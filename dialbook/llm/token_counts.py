"""Token counts of texts under a SentencePiece model.

The tokenizer itself splits each whole text, by the rules that its file states: the
merges of a BPE model or the probabilities of a unigram model, with the file's own
normalisation and its treatment of characters that have no piece.  Only the counts
leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor


class TokenCounter:
    """Counts tokens under a model given as the content of its file."""

    def __init__(self, model: bytes):
        self.tokenizer = SentencePieceProcessor(model_proto=model)

    def count(self, text: str | None) -> int:
        return len(self.tokenizer.encode(text)) if text else 0


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def count_tokens(documents: DataFrame, model: bytes) -> DataFrame:
    """doc_id and the number of tokens of its whole text, for every row; null and empty texts have 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "tokens": [counter.count(t) for t in batch["text"]]})

    schema = documents.select("doc_id").schema.add("tokens", "long")
    return documents.select("doc_id", "text").mapInPandas(counted, schema)
