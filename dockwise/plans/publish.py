"""Publishing results: tables in a layer of the catalog, and named views.

A new version of a table is written beside the old one, and the catalog is
pointed at it once it is complete.  A job that stops inside a write leaves the
old table as it was, and running queries keep reading the version they began
with.  Old versions stay in the table's folder until someone clears them.
"""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_table(
    df: DataFrame,
    layer: str,
    name: str,
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace table ``layer.name`` with ``df`` and return the table as written."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    full = f"{layer}.{name}"
    version = "/".join([spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), f"{layer}.db", name, uuid4().hex])
    # Column comments travel in the schema, so they are written with the data.
    for column, text in (column_comments or {}).items():
        df = df.withMetadata(column, {"comment": text})
    df.write.parquet(version)
    schema = spark.read.parquet(version).schema
    if spark.catalog.tableExists(full):
        if spark.catalog.getTable(full).tableType != "EXTERNAL":
            raise ValueError(f"{full} was not published here")
        if spark.table(full).schema == schema:
            spark.sql(f"ALTER TABLE {full} SET LOCATION {_quote(version)}")
            spark.catalog.refreshTable(full)
        else:
            spark.sql(f"DROP TABLE {full}")  # of an external table only the catalog entry goes
    if not spark.catalog.tableExists(full):
        spark.catalog.createTable(full, path=version, source="parquet", schema=schema)
    if comment:
        spark.sql(f"COMMENT ON TABLE {full} IS {_quote(comment)}")
    return spark.table(full)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` for SQL for the rest of the session."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
