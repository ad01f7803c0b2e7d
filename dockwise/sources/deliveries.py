"""Delivered text files as numbered lines, whatever their size.

A large file is read in blocks by many tasks, which know where their block
begins in bytes but not in lines.  The lines of every block are counted, and
the running total over a file's blocks gives each line its number.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def name_under(root: str) -> Column:
    """Path of the file that a row was read from, relative to folder ``root``, spelled as on disk."""
    written = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))  # decoding takes a plus for a space
    path = F.regexp_replace(F.url_decode(written), _SCHEME, "")
    return F.substring(path, F.lit(len(re.sub(_SCHEME, "", root).rstrip("/")) + 2), F.length(path))


def text_blocks(reader: DataFrameReader | DataStreamReader, path: str, root: str) -> DataFrame:
    """Lines of the text files under ``path``: (file_name, block, line), the name relative to ``root``.

    Only a line feed ends a line.
    """
    text = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(path)
    return text.select(name_under(root).alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def number_lines(blocks: DataFrame) -> DataFrame:
    """(file_name, line_no, line) of :func:`text_blocks`, lines numbered from 1 in each file.

    The lines are written to the checkpoint folder first: both passes must see
    them in the same order, also after an executor is lost.
    """
    lines = blocks.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    counted = lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counted.select(
        "file_name", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift")
    )
    return lines.join(shifts, ["file_name", "block"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def file_names(spark: SparkSession, root: str) -> DataFrame:
    """(file_name) of every file under ``root`` that holds anything; the content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(name_under(root).alias("file_name"))
