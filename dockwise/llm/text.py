"""Column expressions and small helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words stand between the six ASCII white-space characters, as Python's bytes.split() cuts them.
SPACES = r"[\x20\x09-\x0D]+"


def whole_text(column: str | Column = "text") -> Column:
    """The text itself, empty where it is null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def unnamed(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Tells rows without an id apart, by their text; null where there is an id."""
    return F.when(F.col(doc_id).isNull(), F.xxhash64(whole_text(text)))


def same_document(a: str, b: str) -> Column:
    """Whether the rows aliased ``a`` and ``b`` agree in doc_id and :func:`unnamed`."""
    return F.expr(f"{a}.doc_id <=> {b}.doc_id AND {a}.unnamed <=> {b}.unnamed")


def words(text: Column, between: str = SPACES) -> Column:
    """The words of a text, in order; splitting is several times faster than matching each word."""
    return F.array_remove(F.split(text, between), "")


def count_words(text: Column, between: str = SPACES) -> Column:
    return F.size(words(text, between)).cast("long")


def durable(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read from there on.

    The rows survive the loss of an executor.  A local session without a
    checkpoint folder gets one of its own.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="dockwise-checkpoints-"))
    return df.checkpoint()


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with all their first bytes first, then all second ones and so on, so that they compress well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes | pa.Buffer, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def keep_freed_memory() -> None:
    """Let this process reuse freed arrays of up to 30 MB instead of asking the system for new pages each time.

    The C library raises its limits to the size of the largest block that was freed.
    """
    np.empty(30 << 20, np.uint8)
