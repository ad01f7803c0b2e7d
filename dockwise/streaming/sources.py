"""Streaming sources and small helpers shared by the streaming jobs.

Trip rows arrive as Parquet files of raw journey rows (one or more loads per
file) in an inbox folder; journey deliveries arrive as text files.  Every job
keeps its progress in a checkpoint folder, so a stopped query resumes where it
left off, and writes its outputs into per-batch folders (``batch=<id>``),
which a re-run of the same batch replaces whole: output is exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise.schemas import JOURNEY_RAW_SCHEMA


def journey_row_stream(spark: SparkSession, inbox: str, bytes_per_batch: int = 4 << 30) -> DataFrame:
    """Raw journey rows from Parquet files landing in ``inbox``, oldest file first.

    A micro-batch takes files up to ``bytes_per_batch``: every batch also reads
    and writes the job's state, so one per file would take longer than the rows.
    """
    return (
        spark.readStream.schema(JOURNEY_RAW_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("latestFirst", "false")
        .parquet(inbox)
    )


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output; a re-run of the batch replaces it.

    ``partition_by`` lays the batch out in sub-folders by those columns, so a
    later read that filters or joins on them only opens the matching folders.
    """
    if partition_by:
        # One file per folder: the batch's rows of a folder go to one task.
        df.repartition(*partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(batch_path(root, batch_id))
    else:
        df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All per-batch outputs under ``root`` (optionally only batches before ``before``),
    with their batch id in column ``batch``."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    # Partition folders (batch=, and any partition_by columns) are matched by name.
    try:
        df = spark.read.schema(full).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], full)
    return df if before is None else df.where(F.col("batch") < before)


def latest_batch(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The output of the newest batch under ``root`` (before ``before``), or no rows."""
    df = read_batches(spark, root, schema, before)
    newest = df.select(F.max("batch")).scalar()
    return df.where(F.col("batch") == newest).drop("batch")


def run_available(query_writer, checkpoint: str) -> None:
    """Start a streaming write that processes everything available, then stops."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
