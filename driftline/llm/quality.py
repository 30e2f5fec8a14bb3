"""Quality classifier: random-indexing word vectors under a small neural network.

Every token has a sparse random index vector, and its word vector is the sum of the
index vectors of the tokens around it, over the whole corpus. A document is the weighted
mean of its word vectors. A two-layer network learned from labelled documents scores it,
and a temperature fitted on labelled documents that the network has not seen turns the
scores into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from driftline.llm.words import utf8

#: Tokens share this many word vectors by hash, of this many dimensions.
VECTORS, DIMENSIONS = 1 << 14, 32
#: Tokens on each side that count as context.
REACH = 2
#: The network learns from about this many labelled documents at most; one in five of them sets the temperature.
FIT_DOCUMENTS = 20_000
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 40, 256, 3e-3, 1e-4
#: Share of the corpus at which a token's weight in a document is halved.
_COMMON = 1e-3

#: Runs of letters and digits, and runs of other characters, in UTF-8.
_TOKEN = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^\s0-9A-Za-z_\x80-\xff]+")


def tokens(text: bytes | None) -> np.ndarray:
    """The number of the word vector of each token."""
    found = _TOKEN.findall(text or b"")
    return np.fromiter(map(crc32, found), np.int64, len(found)) % VECTORS


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places with their signs for each token: all that is not zero in its index vector."""
    random = np.random.default_rng(0)
    return random.integers(0, DIMENSIONS, (2, VECTORS)), random.choice([-1.0, 1.0], (2, VECTORS))


def learn_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Word vectors from the texts of all documents, scaled by the weight of their tokens.

    Each task adds up its own texts and sends VECTORS rows at most, so the driver
    receives a table of fixed size.
    """
    names = ["n", *[f"v{i}" for i in range(DIMENSIONS)]]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        sums, counts = np.zeros(VECTORS * DIMENSIONS), np.zeros(VECTORS)
        for batch in batches:
            # Gaps keep the contexts of neighbouring documents apart.
            gap = np.full(REACH, -1)
            row = np.concatenate([part for t in utf8(batch.column(0)) for part in (tokens(t), gap)] or [gap])
            counts += np.bincount(row[row >= 0], minlength=VECTORS)
            for away in range(1, REACH + 1):
                for here, there in ((row[:-away], row[away:]), (row[away:], row[:-away])):
                    both = (here >= 0) & (there >= 0)
                    here, there = here[both] * DIMENSIONS, there[both]
                    for place, sign in zip(places, signs):
                        sums += np.bincount(here + place[there], sign[there], VECTORS * DIMENSIONS)
        used = np.flatnonzero(counts)
        table = np.column_stack([counts, sums.reshape(VECTORS, DIMENSIONS)])[used]
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(column) for column in table.T.copy()]], ["token", *names])

    parts = docs.select(text).mapInArrow(summed, "token long, " + ", ".join(f"{n} double" for n in names))
    rows = np.array(parts.groupBy("token").agg(*[F.sum(n) for n in names]).collect(), float).reshape(-1, len(names) + 1)
    vectors = np.zeros((VECTORS, DIMENSIONS))
    if len(rows):
        counts, sums = rows[:, 1], rows[:, 2:]
        sums = sums / counts[:, None] - sums.sum(axis=0) / counts.sum()
        sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        vectors[rows[:, 0].astype(int)] = sums / (1 + counts / (_COMMON * counts.sum()))[:, None]
    return vectors.astype(np.float32)


def pooled(vectors: np.ndarray, text: bytes | None) -> np.ndarray:
    """A document's features: the mean and spread of its word vectors, the mean's length, and the log of its size.

    The mean of varied words is short and that of a few repeated words long.
    """
    own = vectors[tokens(text)] if text else vectors[:0]
    if not len(own):
        return np.zeros(2 * DIMENSIONS + 2, np.float32)
    mean = own.mean(axis=0)
    return np.concatenate([mean, own.std(axis=0), [np.linalg.norm(mean), np.log1p(len(own))]]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Network:
    """A two-layer network over standardised features, with calibrated probabilities."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        first, bias, second, offset = self.layers
        return np.maximum((features - self.centre) / self.scale @ first + bias, 0) @ second + offset

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def train(features: np.ndarray, labels: np.ndarray) -> Network:
    """Fit the network with Adam on four fifths of the rows and its temperature on the rest.

    Without rows of both labels the share of label 1 is the answer for every document.
    """
    random = np.random.default_rng(0)
    share = labels.mean() if len(labels) else 0.5
    network = Network(features.mean(axis=0) if len(labels) else np.zeros(features.shape[1]), features.std(axis=0) + 1e-6 if len(labels) else np.ones(features.shape[1]), [
        random.normal(0, (2 / features.shape[1]) ** 0.5, (features.shape[1], HIDDEN)), np.zeros(HIDDEN),
        np.zeros(HIDDEN), np.array(np.log((share + 1e-3) / (1 - share + 1e-3)))])
    if share in (0, 1) or len(labels) < 10:
        return network
    order = random.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    standard = (features - network.centre) / network.scale
    means, squares, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(EPOCHS):
        for at in np.array_split(random.permutation(used), -(-len(used) // BATCH)):
            first, bias, second, offset = network.layers
            x = standard[at]
            hidden = np.maximum(x @ first + bias, 0)
            error = (_sigmoid(hidden @ second + offset) - labels[at]) / len(at)
            back = np.outer(error, second) * (hidden > 0)
            slopes = [x.T @ back + DECAY * first, back.sum(axis=0), hidden.T @ error + DECAY * second, error.sum()]
            step += 1
            for i, slope in enumerate(slopes):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope ** 2
                network.layers[i] = network.layers[i] - RATE * (means[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)
    logits, truth = network.logits(features[held]), labels[held]

    def loss(temperature: float) -> float:
        p = np.clip(_sigmoid(logits / temperature), 1e-9, 1 - 1e-9)
        return -np.mean(truth * np.log(p) + (1 - truth) * np.log(1 - p))

    network.temperature = min(np.geomspace(0.25, 8, 61), key=loss)
    return network


def learn_network(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality") -> Network:
    """Learn from the documents that ``labels`` marks with 0 or 1; null labels don't count.

    Above FIT_DOCUMENTS labels a sample by a hash of ``doc_id`` is used, small enough to broadcast.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    marked = marked.where(draw * marked.count() < FIT_DOCUMENTS)
    pool = F.arrow_udf(lambda texts: pa.array([pooled(vectors, t) for t in utf8(texts)], pa.list_(pa.float32())), "array<float>")
    rows = docs.join(F.broadcast(marked), docs[doc_id] == marked["id"]).select("label", pool(text)).collect()
    features = np.array([r[1] for r in rows], float).reshape(-1, 2 * DIMENSIONS + 2)
    return train(features, np.array([r[0] for r in rows], float))


def quality(network: Network, vectors: np.ndarray, text: str | Column = "text") -> Column:
    """The probability that a whole text has label 1. Null and empty texts are scored by their empty features."""
    def scored(texts: pa.Array) -> pa.Array:
        features = np.array([pooled(vectors, t) for t in utf8(texts)], float).reshape(-1, 2 * DIMENSIONS + 2)
        return pa.array(network.probabilities(features), pa.float64())

    return F.arrow_udf(scored, "double").asNondeterministic()(text)
