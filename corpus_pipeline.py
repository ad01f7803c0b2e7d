"""From raw documents to encoded training text, in stages that each start from the last one's written output."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm import line_templates, mixing, pieces, quality_rules, simhash
from dockwise.llm.jobs import tokenizer_path
from dockwise.session import shared_dir
from dockwise.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that break the rules or lose too much."""
    return quality_rules.clean_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each recurring line in its first document only."""
    return line_templates.drop_recurring_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle=4, radius=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their weights, in training order."""
    return mixing.mixed_documents(docs)


def written_position() -> Column:
    """A number that grows with the place at which Spark wrote a row: by part, file of the part, and row of the file.

    Reading packs files by size, so the rows themselves come in another order.
    """
    name = F.col("_metadata.file_name")
    part = F.regexp_extract(name, r"^part-(\d+)", 1).cast("long")
    file = F.regexp_extract(name, r"-c(\d+)\.", 1).cast("long")
    return F.shiftleft(part, 44) + F.shiftleft(file, 32) + F.col("_metadata.row_index")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document of the mix into SentencePiece pieces; ``position`` is the order in which training reads them."""
    in_order = docs.select("doc_id", "text", written_position().alias("position")).orderBy("position")
    return pieces.encode(in_order, tokenizer_path(), keep=("position",))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicates", near_duplicates),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each writes Parquet under the shared checkpoint folder."""
    folder = shared_dir(spark, f"corpus-{uuid4().hex}")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
