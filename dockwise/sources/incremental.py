"""Appending newly delivered journey files to the raw table, each file exactly once.

The target folder holds ``rows/batch_id=<id>/`` (the parsed rows of one load)
and ``_loaded_files/`` (the manifest: one row per file with its batch and load
time).  A batch is committed when its manifest rows are written; the table is
the rows of committed batches only.  So a load stopped at any point leaves
either a committed batch or rows nobody reads, and the next run loads every
unrecorded file again, whole, under a new batch id.  Loaded rows are never
rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise.schemas import JOURNEY_FIELDS
from dockwise.sources.delimited import parse_journey_lines

ROW_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in JOURNEY_FIELDS]
    + [T.StructField("batch_id", T.StringType())]
)
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """The manifest: files recorded as loaded, with batch, row count and load time."""
    return _read_or_empty(spark, f"{target}/_loaded_files", MANIFEST_SCHEMA)


def loaded_rows(spark: SparkSession, target: str) -> DataFrame:
    """The raw journey table: rows of committed batches only."""
    rows = _read_or_empty(spark, f"{target}/rows", ROW_SCHEMA)
    committed = loaded_files(spark, target).select("source_file", "batch_id")
    return rows.join(committed, ["source_file", "batch_id"], "left_semi").select(
        "source_file", "line_no", *JOURNEY_FIELDS
    )


def append_new_files(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Load the files of ``lines`` (file_name, line_no, line) that the manifest
    does not record yet, then return the whole raw table."""
    recorded = loaded_files(spark, target).select(F.col("source_file").alias("file_name"))
    fresh = lines.join(recorded, "file_name", "left_anti")
    if fresh.isEmpty():
        return loaded_rows(spark, target)
    batch_id = uuid.uuid4().hex
    rows = parse_journey_lines(fresh).withColumn("batch_id", F.lit(batch_id))
    batch_path = f"{target}/rows/batch_id={batch_id}"
    rows.drop("batch_id").write.mode("errorifexists").parquet(batch_path)
    written = spark.read.parquet(batch_path)
    per_file = written.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_loaded"))
    files = fresh.select(F.col("file_name").alias("source_file")).distinct()
    # Files whose lines are all header or blank are recorded too, with 0 rows.
    manifest = files.join(per_file, "source_file", "left").select(
        "source_file",
        F.lit(batch_id).alias("batch_id"),
        F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        F.localtimestamp().alias("loaded_at"),
    )
    # One small file per batch: it appears atomically when the write commits.
    manifest.coalesce(1).write.mode("append").parquet(f"{target}/_loaded_files")
    return loaded_rows(spark, target)
