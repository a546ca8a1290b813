"""Severity of toxic language by ordinal regression.

A cumulative-link model: the logit of "the severity is above grade k" is the document's
score less the k-th of some ordered thresholds. The weights behind the score are shared by
all thresholds. Features are the distinct words of a text and their beginnings, which
stand for all forms of an inflected word; an L1 penalty leaves a weight to few of them, so
that ordinary words, however many, say nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welfarecast.llm.common import table
from welfarecast.llm.text import Words, slices

# Labelled documents that the model is fitted on, at most; they are chosen by a hash of
# their id. Their features take about 10 KB each on the driver.
TRAINING_ROWS = 6000
# Words that stand in fewer training documents get no weight.
LEAST_DOCUMENTS = 5
# Toxic documents with so many words that mark toxic documents have the highest grade.
SEVERE_WORDS = 4


# Bytes of the word beginnings that are features.
BEGINNINGS = (5, 6, 7)


def _hashes(words: Words) -> list[np.ndarray]:
    """For each kind of feature, the hash of every word; of a word that is too short to have
    a beginning of its own, the whole word again."""
    whole = words.hashes().view(np.int64)
    return [whole, *[np.where(words.ends - words.starts > size, words.beginnings(size).view(np.int64), whole) for size in BEGINNINGS]]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct features of each text, with its label."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part["text"], lower=True, letters=True)
            hashes = np.stack(_hashes(words), axis=1)
            found = [np.unique(hashes[a:b]) for a, b in zip(words.first, words.first[1:], strict=False)]
            yield pa.record_batch([part["toxic"].combine_chunks(), pa.array(found, pa.list_(pa.int64()))], ["toxic", "features"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class SeverityModel:
    """``features`` are sorted word hashes; severity grades run from 0 to len(thresholds)."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, texts: pa.ChunkedArray) -> np.ndarray:
        """Expected grade of each text."""
        words = Words(texts, lower=True, letters=True)
        score = np.zeros(len(words.first) - 1)
        if len(self.features):
            pairs = []
            for hashes in _hashes(words):
                at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
                known = np.flatnonzero(self.features[at] == hashes)
                pairs.append(words.row[known] * len(self.features) + at[known])
            pairs = np.unique(np.concatenate(pairs))
            np.add.at(score, pairs // len(self.features), self.weights[pairs % len(self.features)])
        return _sigmoid(score[:, None] - self.thresholds[None]).sum(axis=1)


def fit_severity(features: list[np.ndarray], grades: np.ndarray, penalty: float = 4.0, steps: int = 1500) -> SeverityModel:
    """Fit by accelerated proximal gradient steps. ``features`` holds sorted distinct word
    hashes of each document; ``grades`` are whole numbers from 0. ``penalty`` counts the
    standard errors by which a word must deviate from chance to get a weight."""
    rows = np.repeat(np.arange(len(features)), [len(x) for x in features])
    names, columns = np.unique(np.concatenate([*features, np.zeros(0, np.int64)]), return_inverse=True)
    # Words of which the frequency in toxic documents is no surprise cannot get a weight.
    toxic, count = grades > 0, max(1, len(grades))
    chance = toxic.mean() if len(grades) else 0
    seen = np.bincount(columns, minlength=len(names))
    surprise = np.abs(np.bincount(columns, toxic[rows], minlength=len(names)) - chance * seen)
    common = (seen >= LEAST_DOCUMENTS) & (surprise > penalty * np.sqrt(seen * chance * (1 - chance)))
    number = np.cumsum(common) - 1
    rows, columns, names, seen = rows[common[columns]], number[columns[common[columns]]], names[common], seen[common]
    top = max(1, int(grades.max(initial=0)))
    # Thresholds start at the logits of the shares of documents above each grade.
    above = np.clip([(grades > k).mean() if len(grades) else 0 for k in range(top)], 1e-4, 1 - 1e-4)
    thresholds = np.log((1 - above) / above)
    weights = ahead = np.zeros(len(names))
    bounds = ahead_bounds = thresholds
    # Each step follows from the number of weights that act on the same documents.
    beside = 1 + np.bincount(rows, minlength=len(grades))
    pace = 2 * count / np.maximum(1, np.bincount(columns, beside[rows], minlength=len(names)))
    bound_pace = 2 * count / max(1, beside.sum())
    # Words that passed are certain enough for a lighter penalty.
    least = penalty / 8 * np.sqrt(seen * chance * (1 - chance)) / count
    momentum = 1.0
    for _ in range(steps):
        score = np.bincount(rows, ahead[columns], minlength=len(grades))
        edges = np.concatenate(([-np.inf], ahead_bounds, [np.inf]))
        low, high = _sigmoid(edges[grades] - score), _sigmoid(edges[grades + 1] - score)
        slope_low, slope_high = low * (1 - low), high * (1 - high)
        inside = np.maximum(high - low, 1e-12)
        push = (slope_high - slope_low) / inside / count
        gradient = np.bincount(columns, push[rows], minlength=len(names))
        bound_gradient = np.array([(slope_low[grades == k + 1] / inside[grades == k + 1]).sum() - (slope_high[grades == k] / inside[grades == k]).sum()
                                   for k in range(top)]) / count
        new = ahead - pace * gradient
        new = np.sign(new) * np.maximum(np.abs(new) - pace * least, 0)
        new_bounds = np.maximum.accumulate(ahead_bounds - bound_pace * bound_gradient)
        if (new - weights) @ ((ahead - new) / pace) + (new_bounds - bounds) @ (ahead_bounds - new_bounds) / bound_pace > 0:
            momentum = 1.0  # the last steps overshot
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        ahead_bounds = np.maximum.accumulate(new_bounds + (momentum - 1) / following * (new_bounds - bounds))
        weights, bounds, momentum = new, new_bounds, following
    kept = weights != 0
    return SeverityModel(names[kept], weights[kept], bounds)


def severity_grades(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades from yes/no labels: 0 is clean; a toxic document has grade 2 if it holds
    ``SEVERE_WORDS`` words that mark toxic documents, else 1. A word marks them if it is
    ten times as frequent there as in clean ones."""
    names, columns = np.unique(np.concatenate([*features, np.zeros(0, np.int64)]), return_inverse=True)
    rows = np.repeat(np.arange(len(features)), [len(x) for x in features])
    bad = np.bincount(columns, toxic[rows], minlength=len(names))
    good = np.bincount(columns, 1 - toxic[rows], minlength=len(names))
    marks = (bad >= LEAST_DOCUMENTS) & (bad / max(1, toxic.sum()) > 10 * good / max(1, (1 - toxic).sum()))
    return toxic * (1 + (np.bincount(rows, marks[columns], minlength=len(toxic)) >= SEVERE_WORDS))


def train_severity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit on at most ``rows`` labelled documents. Labels that are null are left out."""
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int"))
              .mapInArrow(_features, "toxic int, features array<long>").toArrow())
    toxic = np.clip(sample["toxic"].to_numpy(), 0, 1).astype(np.int64)
    features = [np.asarray(x.values) for x in sample["features"]]
    return fit_severity(features, severity_grades(features, toxic))


def score_severity(documents: DataFrame, model: SeverityModel, limit: float = 0.5) -> DataFrame:
    """Return doc_id, severity (the expected grade) and toxic, whether it reaches ``limit``.

    Null and empty texts have no features and so the severity of an ordinary document.
    ``documents`` needs doc_id and text; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                severity = model.severity(part["text"])
                yield pa.record_batch([part["doc_id"].combine_chunks(), pa.array(severity), pa.array(severity >= limit)], ["doc_id", "severity", "toxic"])
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, severity double, toxic boolean")


def without_toxic(documents: DataFrame, model: SeverityModel, limit: float = 0.5) -> DataFrame:
    """The documents of which the severity stays below ``limit``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield from part.filter(pa.array(model.severity(part["text"]) < limit)).to_batches()
    return documents.mapInArrow(run, documents.schema)


def toxicity_table(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, from the labelled ones."""
    documents = table(spark, root, "documents")
    return score_severity(documents, train_severity(documents, table(spark, root, "labels")))
