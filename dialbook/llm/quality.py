"""Text quality from raw bytes: a small convolutional network in numpy.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it.
Learned filters slide over each chunk and keep their strongest response.  The
strongest and the mean response over all chunks, per filter, are combined into
one probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

WIDTH, STRIDE, POSITIONS = 12, 4, 64      # bytes a filter sees, its step, steps per chunk
STEP = STRIDE * POSITIONS                 # bytes from one chunk's start to the next
CHUNK = STEP + WIDTH - STRIDE             # chunks overlap, so every filter position occurs
EMBEDDING, FILTERS, HIDDEN = 4, 32, 16
# Bound of the training sample.
TRAINING_DOCUMENTS = 4000
# Chunks gathered before scoring, and chunks the filters see at once.
CHUNKS_AT_ONCE, SLICE = 4096, 128


def chunks_of(text: str | None) -> np.ndarray:
    """All chunks of a text, one per row, the last one padded with zeros; at least one."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    rows = max(1, -(-(len(data) - (CHUNK - STEP)) // STEP))
    padded = np.zeros((rows - 1) * STEP + CHUNK, np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


@dataclass
class ByteNetwork:
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, seed: int) -> "ByteNetwork":
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        return cls({"bytes": draw.normal(0, 1, (256, EMBEDDING)).astype(np.float32),
                    "filters": normal(WIDTH * EMBEDDING, FILTERS), "filter_bias": np.zeros(FILTERS, np.float32),
                    "hidden": normal(2 * FILTERS, HIDDEN), "hidden_bias": np.zeros(HIDDEN, np.float32),
                    "out": normal(HIDDEN, 1)[:, 0], "out_bias": np.zeros(1, np.float32)})

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        """What the filters see: (chunk, position, embedded bytes)."""
        embedded = self.weights["bytes"][chunks].reshape(len(chunks), -1)
        return np.lib.stride_tricks.sliding_window_view(
            embedded, WIDTH * EMBEDDING, axis=1)[:, ::STRIDE * EMBEDDING]

    def respond(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response per chunk, and its position."""
        seen = self.windows(chunks).reshape(-1, WIDTH * EMBEDDING) @ self.weights["filters"]
        seen = seen.reshape(len(chunks), POSITIONS, FILTERS)
        at = seen.argmax(axis=1)
        strongest = np.take_along_axis(seen, at[:, None], axis=1)[:, 0]
        return np.maximum(strongest + self.weights["filter_bias"], 0), at

    @classmethod
    def undecided(cls) -> "ByteNetwork":
        """A network that gives every text a probability of one half."""
        network = cls.new(0)
        network.weights["out"][:] = 0
        network.weights["out_bias"][:] = 0
        return network

    def combine(self, strongest: np.ndarray, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities from the per-document responses, with the layers below them."""
        pooled = np.concatenate([strongest, mean], axis=1)
        hidden = np.maximum(pooled @ self.weights["hidden"] + self.weights["hidden_bias"], 0)
        logit = hidden @ self.weights["out"] + self.weights["out_bias"]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30))), hidden, pooled

    def strongest(self, chunks: np.ndarray) -> np.ndarray:
        """Each filter's strongest response per chunk."""
        seen = self.windows(chunks).reshape(-1, WIDTH * EMBEDDING) @ self.weights["filters"]
        seen = seen.reshape(len(chunks), POSITIONS, FILTERS).max(axis=1)
        return np.maximum(seen + self.weights["filter_bias"], 0)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability for each text that it is good, from all of its chunks."""
        scores, waiting, held = [], [], 0
        for text in texts:
            waiting.append(chunks_of(text))
            held += len(waiting[-1])
            if held >= CHUNKS_AT_ONCE:
                scores.append(self.score_chunks(waiting))
                waiting, held = [], 0
        if waiting:
            scores.append(self.score_chunks(waiting))
        return np.concatenate(scores).round(6) if scores else np.empty(0)

    def score_chunks(self, documents: list[np.ndarray]) -> np.ndarray:
        lengths = np.array([len(d) for d in documents])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        chunks = np.concatenate(documents)
        responses = np.concatenate([self.strongest(chunks[start:start + SLICE])
                                    for start in range(0, len(chunks), SLICE)])
        mean = np.add.reduceat(responses, starts) / lengths[:, None].astype(np.float32)
        return self.combine(np.maximum.reduceat(responses, starts), mean)[0].astype(float)

    def gradients(self, documents: list[np.ndarray], good: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over a batch of documents, each an array of chunks."""
        lengths = np.array([len(d) for d in documents])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        owner = np.repeat(np.arange(len(documents)), lengths)
        chunks = np.concatenate(documents)
        # in slices, so that a long text takes little more memory than a short one
        slices = [slice(start, start + SLICE) for start in range(0, len(chunks), SLICE)]
        responses, at = map(np.concatenate, zip(*(self.respond(chunks[part]) for part in slices)))
        strongest = np.maximum.reduceat(responses, starts)
        mean = np.add.reduceat(responses, starts) / lengths[:, None]
        score, hidden, pooled = self.combine(strongest, mean)

        off = ((score - good) / len(documents)).astype(np.float32)
        to_hidden = off[:, None] * self.weights["out"] * (hidden > 0)
        to_pooled = to_hidden @ self.weights["hidden"].T
        is_strongest = responses == strongest[owner]
        to_responses = (to_pooled[owner, :FILTERS] * is_strongest
                        + to_pooled[owner, FILTERS:] / lengths[owner, None]) * (responses > 0)
        # only the strongest position of each filter learns
        to_bytes, to_filters = np.zeros((256, EMBEDDING)), np.zeros_like(self.weights["filters"])
        for part in slices:
            here, rows = chunks[part], np.arange(len(chunks[part]))
            windows = self.windows(here)[rows[:, None], at[part]]
            to_windows = np.einsum("cf,kf->cfk", to_responses[part], self.weights["filters"])
            seen = here[rows[:, None, None], (at[part] * STRIDE)[:, :, None] + np.arange(WIDTH)]
            to_bytes += np.stack([np.bincount(seen.ravel(), to_windows.reshape(-1, EMBEDDING)[:, e], 256)
                                  for e in range(EMBEDDING)], axis=1)
            to_filters += np.einsum("cfk,cf->kf", windows, to_responses[part])
        return {"bytes": to_bytes, "filters": to_filters,
                "filter_bias": to_responses.sum(axis=0), "hidden": pooled.T @ to_hidden,
                "hidden_bias": to_hidden.sum(axis=0), "out": hidden.T @ off, "out_bias": off.sum(keepdims=True)}


def fit(documents: list[np.ndarray], good: np.ndarray, passes: int = 8, batch: int = 64,
        rate: float = 0.004, seed: int = 7) -> ByteNetwork:
    """Train with Adam, both classes weighing the same in every batch.

    Documents of one class only teach nothing; the network is then undecided.
    """
    network, draw = ByteNetwork.new(seed), np.random.default_rng(seed)
    first = {k: np.zeros_like(w) for k, w in network.weights.items()}
    second = {k: np.zeros_like(w) for k, w in network.weights.items()}
    by_class = [np.flatnonzero(good == c) for c in (0, 1)]
    if not all(map(len, by_class)):
        return ByteNetwork.undecided()
    steps = max(60, passes * len(documents) // batch)
    for step in range(1, steps + 1):
        picked = np.concatenate([draw.choice(rows, batch // 2) for rows in by_class])
        slopes = network.gradients([documents[i] for i in picked], good[picked])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, slope in slopes.items():
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.01 * (slope ** 2 - second[name])
            network.weights[name] -= (pace * first[name] / (1 - 0.9 ** step) / (
                np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return network


def learn_quality(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ByteNetwork:
    """Fit the network on (doc_id, text) with labels (doc_id, quality), 1 for good and 0 for bad.

    At most ``most`` labelled documents are used, in full, half of each class if there are
    enough, picked by a hash of their id.  Without documents of both classes the network is
    undecided and scores every text 0.5.
    """
    picked = [labels.where(F.col("quality") == c).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for c in (0, 1)]

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = [rows for rows in batches if len(rows)]
        if not sample:
            return
        sample = pd.concat(sample).sort_values("doc_id")
        network = fit([chunks_of(t) for t in sample["text"]], sample["quality"].to_numpy(np.float32))
        yield pd.DataFrame({"name": list(network.weights), "shape": [w.shape for w in network.weights.values()],
                            "weights": [w.ravel() for w in network.weights.values()]})

    # the sample is bounded, so one task holds it; the shuffle keeps the scan of all documents parallel
    layers = (documents.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
              .repartition(1)
              .mapInPandas(train, "name string, shape array<int>, weights array<float>").collect())
    if not layers:
        return ByteNetwork.undecided()
    return ByteNetwork({r["name"]: np.array(r["weights"], np.float32).reshape(r["shape"]) for r in layers})


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add score, the probability from 0 to 1 that the whole text is good, to every row.

    Null and empty texts are scored as a chunk of padding.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)

    @pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts), dtype=float)

    return documents.withColumn("score", scored("text"))
