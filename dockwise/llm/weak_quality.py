"""A quality classifier that learns from heuristics instead of hand labels.

Several rules of thumb vote good, bad or nothing on every document.  They
overlap and err; expectation-maximisation finds how accurate each one is from
how they agree over the whole corpus.  The resulting odds label a training
sample for a linear scorer on hashed word shapes, which then scores all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.llm.hashed_text import SparseRows, descend, sigmoid
from dockwise.llm.text import whole_text, words

TRAINING_DOCS = 12_000
SHAPES = 1 << 14
_SHAPE_OF = bytes(
    ord("a") if chr(b).islower() or b > 127 else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b
    for b in range(256)
)


def votes(text: Column) -> dict[str, Column]:
    """Each rule's vote on a text: 1 good, 0 bad, -1 none."""
    found = words(text)
    size = F.size(found)
    rule = lambda bad, good: F.when(bad, 0).when(good, 1).otherwise(-1)
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / F.greatest(size, F.lit(1))
    symbols, ends = share(r"[#*$%&|<>{}\\^~]"), share(r"[.!?]")
    separators = share(r"[#*$%&|<>]{2}|\s[|»•]\s")
    letters = F.length(text) / F.greatest(size, F.lit(1))
    lines = F.split(text, "\n", -1)
    new_lines = F.size(F.array_distinct(lines)) / F.size(lines)
    new_words = F.size(F.array_distinct(found)) / F.greatest(size, F.lit(1))
    return {
        "symbols": rule(symbols > 0.2, symbols < 0.02),
        "separators": rule(separators > 0.1, separators < 0.01),
        "sentences": rule((size >= 30) & ((ends < 0.01) | (ends > 0.35)), ends.between(0.02, 0.3)),
        "word_length": rule((size >= 30) & ((letters < 3.5) | (letters > 13)), letters.between(4.5, 10)),
        "new_lines": rule((F.size(lines) >= 4) & (new_lines < 0.7), (F.size(lines) >= 4) & (new_lines > 0.95)),
        "new_words": rule((size >= 30) & (new_words < 0.3), (size >= 30) & (new_words > 0.5)),
    }


def rule_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray, float]:
    """Expectation-maximisation over distinct vote patterns.

    ``patterns`` has a row for each pattern and a column for each rule.
    Returns P(vote good | good), P(vote good | bad) of each rule and the share
    of good documents.  It starts from what rules of thumb are like: good texts
    hardly ever break one, bad texts pass most.
    """
    good, bad, share = np.full(patterns.shape[1], 0.99), np.full(patterns.shape[1], 0.7), 0.8
    voted, yes = patterns >= 0, patterns == 1
    for _ in range(rounds):
        odds = posterior(patterns, good, bad, share)
        for chance, weight in ((good, counts * odds), (bad, counts * (1 - odds))):
            chance[:] = (weight @ yes + 1) / (weight @ voted + 2)
        share = (counts @ odds + 1) / (counts.sum() + 2)
    return good, bad, share


def posterior(patterns: np.ndarray, good: np.ndarray, bad: np.ndarray, share: float) -> np.ndarray:
    """P(good) of each vote pattern."""
    voted, yes = patterns >= 0, patterns == 1
    gain = np.where(yes, np.log(good / bad), np.log((1 - good) / (1 - bad))) * voted
    return sigmoid(gain.sum(axis=1) + np.log(share / (1 - share)))


def shape_shares(text: bytes, known: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of a text's word shapes (Word, -> Aaaa,) and the root of their shares; ``known`` caches buckets."""
    found = Counter(text.translate(_SHAPE_OF).split())
    if len(known) > 100_000:
        known.clear()
    for shape in found.keys() - known.keys():
        known[shape] = crc32(shape) % (SHAPES - 8)
    buckets = np.fromiter(map(known.__getitem__, found), np.int64, len(found))
    shares = np.sqrt(np.fromiter(found.values(), float, len(found)) / max(1, found.total()))
    # The last eight columns tell texts that keep using new words from those that repeat a few.
    new_words = SHAPES - 8 + min(7, 8 * len(set(text.split())) // max(1, found.total()))
    return np.append(buckets, new_words), np.append(shares, 1.0)


def score_quality(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Quality of every document: doc_id, votes (what each rule said), weak_label, score (0 to 1) and good (score >= 0.5).

    The rules' accuracies come from all documents, the scorer from about
    ``training_docs`` of them, drawn by a hash of id and text.  Null and empty texts
    are short texts and score low; repeated rows are scored each; an empty
    table gives an empty result.
    """
    said = votes(F.col("text"))
    voted = docs.select("doc_id", whole_text().alias("text")).select(
        "doc_id", F.array(*[vote.cast("int") for vote in said.values()]).alias("votes"), "text"
    )
    table = voted.groupBy("votes").count().toPandas()  # at most 3 patterns for each rule, multiplied
    if table.empty:
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, votes array<int>, weak_label double, score double, good boolean"
        )
    patterns, counts = np.array(table["votes"].tolist()), table["count"].to_numpy(float)
    accuracies = rule_accuracies(patterns, counts)
    context = docs.sparkSession.sparkContext

    draw = F.pmod(F.xxhash64(F.lit("training"), "doc_id", "text"), F.lit(1_000_000)) < 1_000_000 * training_docs / counts.sum()

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            found = [shape_shares(text, known) for text in batch.column(1).to_pylist()]
            sparse = [pa.array([x[k] for x in found], pa.list_(kind)) for k, kind in enumerate((pa.int64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *sparse], ["votes", "buckets", "shares"])

    sample = (
        voted.where(draw)
        .select("votes", F.col("text").cast("binary").alias("text"))
        .mapInArrow(shapes, "votes array<int>, buckets array<bigint>, shares array<double>")
        .limit(2 * training_docs)  # only very many equal rows get there
        .toArrow()
    )
    weights = np.zeros(SHAPES + 1)
    if sample.num_rows:
        labels = posterior(np.array(sample.column("votes").to_pylist()), *accuracies)
        weights = fit_scorer(
            SparseRows([np.asarray(x.values) for x in sample.column("buckets")], SHAPES),
            np.concatenate([np.asarray(x.values) for x in sample.column("shares")]),
            labels,
        )
    shared = context.broadcast((weights, accuracies))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, accuracies = shared.value
        known: dict[bytes, int] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [shape_shares(text, known) for text in batch.column(2).to_pylist()]
            scores = sigmoid(np.array([weights[buckets] @ shares for buckets, shares in found]) + weights[-1])
            weak = posterior(np.array(batch.column(1).to_pylist()), *accuracies)
            columns = [batch.column(0), batch.column(1), pa.array(weak), pa.array(scores), pa.array(scores >= 0.5)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "votes", "weak_label", "score", "good"])

    return voted.select("doc_id", "votes", F.col("text").cast("binary").alias("text")).mapInArrow(
        score, "doc_id long, votes array<int>, weak_label double, score double, good boolean"
    )


def fit_scorer(rows: SparseRows, shares: np.ndarray, labels: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels; the last weight is the intercept."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        scores = np.bincount(rows.row, weights[rows.column] * shares, rows.count) + weights[-1]
        error = (sigmoid(scores) - labels) / rows.count
        slopes = np.bincount(rows.column, error[rows.row] * shares, rows.columns)
        return np.append(slopes + penalty * weights[:-1], error.sum())

    return descend(np.zeros(rows.columns + 1), gradient, steps, 0.1)
