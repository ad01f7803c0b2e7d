"""Grading how toxic documents are with cumulative-link ordinal regression.

One weight per hashed word serves all grades; ordered thresholds cut the
common score into them: P(grade > k) = sigmoid(score - threshold k).  The
expected grade is the severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.hashed_text import SparseRows, bucketed, descend, sigmoid, word_buckets
from dockwise.llm.text import whole_text

GRADES = 4  # 0 clean, then by the number of different abusive words: one, two, more
TRAINING_DOCS = 12_000
_MIN_DOCS = 3
_MIN_DEVIATIONS = 3.5
_ABUSIVE_ODDS = 8.0


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) of each score, one column for each threshold."""
        return sigmoid(score[:, None] - self.thresholds)


def severity_grades(rows: SparseRows, toxic: np.ndarray) -> np.ndarray:
    """Grades of labelled documents: clean ones 0, toxic ones by how many different words they use that clean ones avoid."""
    bad, good = rows.gather(toxic), rows.gather(1 - toxic)
    odds = (bad + 0.5) / (toxic.sum() + 1) / ((good + 0.5) / ((1 - toxic).sum() + 1))
    abusive = (bad >= _MIN_DOCS) & (odds >= _ABUSIVE_ODDS)
    return np.where(toxic > 0, np.clip(rows.dot(abusive.astype(float)), 1, GRADES - 1), 0).astype(int)


def telling_words(rows: SparseRows, toxic: np.ndarray) -> np.ndarray:
    """Mask of the columns that toxic and clean documents use differently, beyond what chance explains."""
    used, share = rows.gather(np.ones(rows.count)), toxic.mean() if rows.count else 0.0
    spread = np.sqrt(np.maximum(used * share * (1 - share), 1e-12))
    return (used >= _MIN_DOCS) & (np.abs(rows.gather(toxic) - used * share) >= _MIN_DEVIATIONS * spread)


def fit_severity(rows: SparseRows, grades: np.ndarray, steps: int = 250, penalty: float = 1e-4) -> SeverityModel:
    """Maximum-likelihood fit.  Thresholds stay ordered: each is the one before plus a positive gap.

    Without rows the model keeps its starting point, which finds every text clean.
    """
    cuts = GRADES - 1

    def split(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[:-cuts], np.cumsum(np.concatenate([parameters[-cuts : 1 - cuts], np.exp(parameters[1 - cuts :])]))

    def gradient(parameters: np.ndarray) -> np.ndarray:
        weights, thresholds = split(parameters)
        score = rows.dot(weights)
        # P(grade) = F(upper) - F(lower), with F the sigmoid of threshold less score.
        padded = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = sigmoid(padded[grades + 1] - score), sigmoid(padded[grades] - score)
        chance = np.maximum(upper - lower, 1e-12)
        by_upper, by_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = (by_upper - by_lower) / rows.count
        by_cut = np.array([by_lower[grades == k + 1].sum() - by_upper[grades == k].sum() for k in range(cuts)]) / rows.count
        gaps = np.cumsum(by_cut[::-1])[::-1]  # a gap moves its own threshold and all later ones
        gaps[1:] *= np.exp(parameters[1 - cuts :])
        return np.concatenate([rows.gather(by_score) + penalty * weights, gaps])

    start = np.zeros(rows.columns + cuts)
    start[-cuts] = 2.0
    return SeverityModel(*split(descend(start, gradient, steps, 0.1) if rows.count else start))


def train_severity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> SeverityModel:
    """A model from at most ``training_docs`` labelled documents, drawn by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1; null is left out).  Words that
    toxic and clean documents use alike carry no weight.
    """
    drawn = (
        labels.where("toxic is not null and doc_id is not null")
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64(F.lit("training"), "doc_id"), "doc_id", "toxic")
        .limit(training_docs)
    )
    # Bounded by training_docs rows of two numbers.
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    sample = bucketed(labelled, ["toxic"], word_buckets).toArrow()
    rows = SparseRows([np.asarray(x.values) for x in sample.column("buckets")])
    toxic = sample.column("toxic").to_numpy()
    rows.keep(telling_words(rows, toxic))
    return fit_severity(rows, severity_grades(rows, toxic))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Severity of every document: doc_id, severity (expected grade, 0 to 3), grade (most likely) and toxic.

    Whole texts are scored.  Null and empty texts hold no words and get the
    severity of an unremarkable text; repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        for batch in batches:
            scores = np.array([weights[word_buckets(text)].sum() for text in batch.column(1).to_pylist()], float)
            above = SeverityModel(weights, thresholds).above(scores)
            each = -np.diff(above, axis=1, prepend=1.0, append=0.0)
            columns = [above.sum(axis=1), each.argmax(axis=1).astype(np.int32), above[:, 0] > 0.5]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", "severity", "grade", "toxic"])

    return docs.select("doc_id", whole_text().cast("binary").alias("text")).mapInArrow(
        score, "doc_id long, severity double, grade int, toxic boolean"
    )
