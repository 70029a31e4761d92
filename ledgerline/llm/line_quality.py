"""Document quality from its lines, labelled good or bad in their context.

A conditional random field sees the shape of each line and of its neighbours:
capitals, symbols, digits, repeated words, lengths. The probability that a line
is good, weighted by the line's length, makes the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.chains import Chain, fit, marginals
from ledgerline.operators.sizing import broadcast_if_bounded

# Labelled documents to learn from; chosen by a hash of their id.
SAMPLE_DOCUMENTS = 6000
# Texts whose lines a task holds in memory at a time.
SCORED_TOGETHER = 500

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"
_PLAIN = _LETTERS + _DIGITS + b" \t\r.,"
# Upper limits of the classes into which each measure falls.
_LIMITS = {
    "length": (0, 20, 60, 200, 1000),
    "upper": (0.02, 0.1, 0.3, 0.6),
    "symbols": (0.005, 0.03, 0.08, 0.2),
    "digits": (0.01, 0.1, 0.3),
    "distinct": (0.2, 0.4, 0.6, 0.8),
    "word": (2.5, 4, 7, 12),
    "same": (0.02, 0.1, 0.3),
}
_OFFSETS = np.cumsum([0] + [len(x) + 1 for x in _LIMITS.values()])
N_FEATURES = 3 * int(_OFFSETS[-1]) + 3


def _measures(line: bytes) -> tuple[float, ...]:
    size = len(line) or 1
    words = line.split()
    count = len(words) or 1
    return (len(line), (size - len(line.translate(None, _UPPER))) / size if line else 0,
            len(line.translate(None, _PLAIN)) / size, (size - len(line.translate(None, _DIGITS))) / size if line else 0,
            len(set(words)) / count, len(line) / count, sum(map(bytes.__eq__, words, words[1:])) / count)


def line_features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Active features of every line (a row each), lines per text, and bytes per line."""
    lines = [(text or b"").split(b"\n") for text in texts]
    lengths = np.array([len(x) for x in lines], dtype=np.int64)
    values = np.array([_measures(line) for each in lines for line in each], dtype=float).reshape(-1, len(_LIMITS))
    own = np.column_stack([np.searchsorted(limits, values[:, i], side="left") + _OFFSETS[i]
                           for i, limits in enumerate(_LIMITS.values())])
    width, first = int(_OFFSETS[-1]), np.zeros(len(own), bool)
    first[(np.cumsum(lengths) - lengths)] = True
    last = np.roll(first, -1)
    before = np.where(first[:, None], 3 * width, np.roll(own, 1, axis=0) + width)
    after = np.where(last[:, None], 3 * width + 1, np.roll(own, -1, axis=0) + 2 * width)
    bias = np.full((len(own), 1), 3 * width + 2)
    return np.hstack([own, before, after, bias]), lengths, values[:, 0]


@dataclass(frozen=True)
class QualityModel:
    """The line model, and the slope and offset from the share of good text to a score."""

    chain: Chain
    slope: float
    offset: float

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        features, lengths, sizes = line_features(texts)
        good = _good_share(self.chain, features, lengths, sizes)
        return 1 / (1 + np.exp(-(self.slope * good + self.offset)))


def _good_share(chain: Chain, features: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    likely, _ = marginals(chain.emit[features].sum(axis=1), lengths, chain.step)
    starts = np.cumsum(lengths) - lengths
    return np.add.reduceat(likely[:, 1] * (sizes + 1), starts) / np.add.reduceat(sizes + 1, starts)


def _dense(features: np.ndarray) -> np.ndarray:
    dense = np.zeros((len(features), N_FEATURES), dtype=np.float32)
    np.add.at(dense, (np.arange(len(features))[:, None], features), 1)
    return dense


def fit_quality(texts: list[bytes | None], labels: np.ndarray) -> QualityModel:
    """Learns from whole documents marked good (1) or bad (0).

    Bad documents hold good lines too. Their lines start as bad; a first model
    of single lines then finds those that look like lines of good documents, and the final
    model learns from the corrected labels. With one class, or no documents,
    every text gets the same score.
    """
    if not len(labels) or labels.min() == labels.max():
        chain = Chain(np.zeros((N_FEATURES, 2)), np.zeros((2, 2)))
        return QualityModel(chain, 0.0, 4.0 if not len(labels) or labels[0] else -4.0)
    features, lengths, sizes = line_features(texts)
    dense, whole = _dense(features), np.repeat(labels, lengths)
    alone, own = np.ones(len(whole), dtype=np.int64), dense[:, :_OFFSETS[-1]]
    likely, _ = marginals(own @ fit(own, whole, alone, turns=60).emit, alone, np.zeros((2, 2)))
    chain = fit(dense, np.where(whole == 1, 1, (likely[:, 1] > 0.5).astype(int)), lengths, turns=100)
    share = _good_share(chain, features, lengths, sizes)
    # From the share of good text to a score: logistic regression by Newton's method.
    inputs, weights = np.column_stack([share - 1, np.ones(len(share))]), np.zeros(2)
    for _ in range(50):
        likely = 1 / (1 + np.exp(-(inputs @ weights)))
        bend = (inputs * (likely * (1 - likely))[:, None]).T @ inputs + 0.01 * np.eye(2)
        weights += np.clip(np.linalg.solve(bend, inputs.T @ (labels - likely) - 0.01 * weights), -5, 5)
    slope, offset = float(weights[0]), float(weights[1] - weights[0])
    return QualityModel(chain, slope, offset)


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fits the model on at most ``most`` labelled documents (labels: doc_id, quality)."""
    chosen = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(
        broadcast_if_bounded(chosen, most), "doc_id").orderBy("doc_id").toArrow()
    return fit_quality(rows.column("text").to_pylist(), rows.column("quality").to_numpy().astype(int))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``score``, from 0 to 1, higher for better texts; replaces a column of that name.

    A null or empty text is one empty line and gets a score too.
    """
    rest = docs.drop("score")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SCORED_TOGETHER):
                part = batch.slice(at, SCORED_TOGETHER)
                texts = part.column("text").cast(pa.binary()).to_pylist()
                yield pa.record_batch([*part.columns, pa.array(model.score(texts))], names=[*part.schema.names, "score"])

    return rest.mapInArrow(add, rest.withColumn("score", F.lit(0.0)).schema)


def held_out(doc_id: Column) -> Column:
    """The third of all ids kept for measuring accuracy."""
    return F.crc32(doc_id.cast("string")) % 3 == 1
