"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three characters,
counted over all training texts.  A document is compared to each profile by the
out-of-place distance: how far each of its own most frequent n-grams is from its
rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

PROFILE_SIZE = 300
# Characters handled at once, so that a long text needs no more memory than a short one.
PIECE = 1 << 20
# Code point that stands for everything but letters.
BLANK = 1
_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text as numbers, ascending, and their counts.

    Everything but letters counts as a blank, which n-grams have at their edges only.
    """
    text = f" {text.lower()}  "
    known, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, len(text) - 2, PIECE):
        # two characters of the next piece complete the n-grams that begin in this one
        codes = np.frombuffer(text[start:start + PIECE + 2].encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(letters()[codes], codes, BLANK).astype(np.int64)
        one, two, three = codes[:-2], codes[1:-1], codes[2:]
        grams, times = np.unique(np.concatenate([
            one[one != BLANK], (one | two << 21)[(one != BLANK) | (two != BLANK)],
            (one | two << 21 | three << 42)[two != BLANK]]), return_counts=True)
        if start:
            grams, times = add_up(np.concatenate([known, grams]), np.concatenate([counts, times]))
        known, counts = grams, times
    return known, counts


def add_up(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    known, at = np.unique(grams, return_inverse=True)
    return known, np.bincount(at, counts, len(known)).astype(np.int64)


def learn_profiles(documents: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Profiles of all languages in (text, lang), each an array of n-grams by falling frequency.

    Every text counts in full.  Rows without text or language teach nothing.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                parts = [totals[lang]] if lang in totals else []
                held = 0
                for text in texts:
                    parts.append(count_grams(text))
                    held += len(parts[-1][0])
                    if held > PIECE:
                        parts, held = [add_up(*map(np.concatenate, zip(*parts)))], 0
                totals[lang] = add_up(*map(np.concatenate, zip(*parts)))
        for lang, (grams, counts) in totals.items():
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = (documents.select("text", "lang").where("text is not null and lang is not null")
           .mapInPandas(counted, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", rank).where(F.col("rank") <= size))
    rows = top.toPandas().sort_values(["lang", "rank"])
    return {lang: grams.to_numpy() for lang, grams in rows.groupby("lang")["gram"]}


class LanguageModel:
    def __init__(self, profiles: dict[str, np.ndarray]):
        self.names = sorted(profiles)
        self.size = max(map(len, profiles.values()), default=0)
        self.grams = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
        # rank of each n-gram in each profile; one that is missing counts as far away as can be
        self.ranks = np.full((len(self.names), len(self.grams) + 1), self.size)
        for row, name in enumerate(self.names):
            self.ranks[row, np.searchsorted(self.grams, profiles[name])] = np.arange(len(profiles[name]))

    def predict(self, text: str | None) -> tuple[str, float]:
        grams, counts = count_grams(text or "")
        if not len(grams) or not self.names:
            return "und", 0.0
        own = grams[np.lexsort((grams, -counts))[:self.size]]
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        ranks = self.ranks[:, at]
        away = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(away))
        return self.names[best], 1.0 - float(away[best]) / (self.size * len(own))


def identify_language(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Add lang_pred and score to every row of ``documents``, from its whole text.

    lang_pred is the nearest profile's language, of equally near ones the first by
    name; ``und`` with score 0 where the text is null or has no letter.  The score is
    1 for a text ranked exactly like the profile and 0 for one that shares nothing.
    """
    shared = documents.sparkSession.sparkContext.broadcast(profiles)

    @pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(shared.value)
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    own = F.struct(documents.drop("lang_pred", "score").columns).alias("document")
    return documents.select(own, predicted("text").alias("language")).select("document.*", "language.*")
