"""Texts as sparse vectors of hashed words, and what linear models on them need."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.text import whole_text

BUCKETS = 1 << 18


def word_buckets(text: bytes) -> np.ndarray:
    """The hash buckets of a UTF-8 text's distinct words, A-Z in lower case and without the punctuation around them."""
    found = {word.strip(b".,;:!?\"'()[]#*$%&|<>") for word in set(text.lower().split())}
    return np.unique(np.fromiter((crc32(word) % BUCKETS for word in found), np.int64, len(found)))


def bucketed(docs: DataFrame, columns: list[str], buckets: Callable[[bytes], np.ndarray]) -> DataFrame:
    """``columns`` of ``docs`` (all of type double) and the buckets of its text."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sparse = pa.array([buckets(text) for text in batch.column(len(columns)).to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], sparse], [*columns, "buckets"])

    kept = [F.col(c).cast("double").alias(c) for c in columns]
    schema = ", ".join(f"{c} double" for c in columns)
    return docs.select(*kept, whole_text().cast("binary").alias("text")).mapInArrow(convert, f"{schema}, buckets array<bigint>")


class SparseRows:
    """Rows of a 0/1 matrix, each given by its column numbers."""

    def __init__(self, rows: list[np.ndarray], columns: int = BUCKETS):
        lengths = np.array([len(row) for row in rows], np.int64)
        self.columns, self.row = columns, np.repeat(np.arange(len(rows)), lengths)
        self.column = np.concatenate([np.empty(0, np.int64), *rows]).astype(np.int64)
        self.count = len(rows)

    def keep(self, wanted: np.ndarray) -> None:
        """Forget the columns that are not ``wanted`` (a mask)."""
        held = wanted[self.column]
        self.row, self.column = self.row[held], self.column[held]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.count)

    def gather(self, values: np.ndarray) -> np.ndarray:
        """Sum of the rows' ``values`` for each column."""
        return np.bincount(self.column, values[self.row], self.columns)


def descend(parameters: np.ndarray, gradient: Callable[[np.ndarray], np.ndarray], steps: int, rate: float) -> np.ndarray:
    """Adam from ``parameters``; the rate falls to zero over the steps."""
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        slope = gradient(parameters)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        move = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        parameters = parameters - rate * (1 - (step - 1) / steps) * move
    return parameters


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
