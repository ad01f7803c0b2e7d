"""Delimited deliveries: semicolon journey files and comma sheets.

Deliveries arrive either as files in a folder or, already split into lines, as
a table of (file_name, line_no, line).  Both paths bind fields **by position**
to declared text columns and never infer types.  Parsing is per line with
built-in expressions (``split``, ``from_csv``), so it runs inside the scan's
code-generated stage and scales with the number of lines, never gathering a
whole file into one task.

Journey files: ';'-separated, no quoting (a '"' is an ordinary character),
header on line 1, a trailing carriage return is dropped, empty lines carry no
row, missing positions are NULL, surplus fields are dropped, an empty field is
NULL and every other text is kept exactly.

Sheets: ','-separated with optional '"' quoting ('""' inside a quoted field is
one '"'); a quoted empty field is the empty string, an unquoted empty one NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.schemas import JOURNEY_FIELDS, text_schema

# Stand-in for a quoted empty field while parsing, so it is not read as NULL.
_QUOTED_EMPTY = "\u0001"


def _without_trailing_cr(line: Column) -> Column:
    """The line's text less one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def without_blank_lines(lines: DataFrame) -> DataFrame:
    """``lines`` less one trailing carriage return each, and less the lines that are then empty."""
    return lines.withColumn("line", _without_trailing_cr(F.col("line"))).where(F.col("line") != "")


def split_fields(text: Column, sep: str, fields: list[str]) -> list[Column]:
    """Fields of ``text`` bound by position; missing positions and empty fields NULL."""
    parts = F.split(text, "\\" + sep if sep in ".[]{}()*+?^$|\\" else sep, -1)
    return [F.nullif(F.get(parts, i), F.lit("")).alias(name) for i, name in enumerate(fields)]


def parse_journey_lines(lines: DataFrame, fields: list[str] = JOURNEY_FIELDS) -> DataFrame:
    """Journey rows from a table of file lines: (source_file, line_no, 15 text fields).

    Line 1 of each file is the header and yields no row (a byte-order mark in
    it is therefore irrelevant); lines empty after the carriage return is
    dropped yield no row.
    """
    data = without_blank_lines(lines.where(F.col("line_no") != 1))
    return data.select(F.col("file_name").alias("source_file"), "line_no", *split_fields(F.col("line"), ";", fields))


def parse_quoted_lines(lines: DataFrame, file_name: str, fields: list[str]) -> DataFrame:
    """Rows of one comma sheet from a table of file lines: (line_no, fields...)."""
    return parse_sheet_lines(lines.where(F.col("file_name") == F.lit(file_name)), fields).drop("source_file")


def parse_sheet_lines(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Rows of comma sheets from a table of file lines: (source_file, line_no, fields...).

    Line 1 of each file is the header.  Short rows get NULLs, long rows lose their surplus
    fields.  Quoted fields may hold commas and doubled quotes.
    """
    options = {
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
        "emptyValue": _QUOTED_EMPTY,
    }
    parsed = lines.where(F.col("line_no") != 1).select(
        F.col("file_name").alias("source_file"), "line_no", F.from_csv(F.col("line"), text_schema(fields).simpleString(), options).alias("__p")
    )
    return parsed.select(
        "source_file",
        "line_no",
        *[F.when(F.col(f"__p.{f}") == F.lit(_QUOTED_EMPTY), F.lit("")).otherwise(F.col(f"__p.{f}")).alias(f) for f in fields],
    )


def peek_positions(lines: DataFrame, file_name: str, n: int = 7, sep: str = ",") -> DataFrame:
    """The first ``n`` ``sep``-separated positions of every line of a file, header
    included, before any format is defined: no quote handling, empty fields stay
    empty strings, missing positions are NULL."""
    parts = F.split(F.col("line"), sep, -1)
    return lines.where(F.col("file_name") == F.lit(file_name)).select(
        "line_no", *[F.get(parts, i).alias(f"c{i + 1}") for i in range(n)]
    )


def read_delimited_files(
    spark: SparkSession,
    path: str,
    fields: list[str],
    sep: str = ";",
    quoted: bool = False,
) -> DataFrame:
    """Read delivered files from ``path`` (a file, folder or glob) into text columns.

    The header line of every file is skipped, ragged rows are kept (missing
    positions NULL, surplus dropped) and the source file is carried along.
    With ``quoted`` fields may be '"'-quoted with '""' escapes; otherwise a '"'
    is ordinary text.
    """
    reader = (
        spark.read.schema(text_schema(fields))
        .option("header", "true")
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "true")
    )
    if quoted:
        reader = reader.option("quote", '"').option("escape", '"').option("emptyValue", _QUOTED_EMPTY)
    else:
        reader = reader.option("quote", "\u0000")
    df = reader.csv(path)
    values = [
        F.when(F.col(f) == F.lit(_QUOTED_EMPTY), F.lit("")).otherwise(F.col(f)).alias(f) if quoted else F.col(f)
        for f in fields
    ]
    return df.select(*values, F.col("_metadata.file_path").alias("source_file"))


def peek_file_positions(spark: SparkSession, path: str, n: int = 7, sep: str = ",") -> DataFrame:
    """The first ``n`` ``sep``-separated positions of every line of delivered
    files (header included, no quote handling), with the source file, to look
    at a delivery before a format is defined."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))
    parts = F.split(F.col("line"), "\\" + sep if sep in ".[]{}()*+?^$|\\" else sep, -1)
    return lines.select("source_file", *[F.get(parts, i).alias(f"c{i + 1}") for i in range(n)])
