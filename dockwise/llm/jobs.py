"""Named corpus jobs: each takes (spark, folder) and works on the whole of that folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm import language_model, licenses, line_templates, mixing, pieces, quality_rules, simhash, token_counts, toxicity, vector_search, weak_quality
from dockwise.sources.tables import table_path

TOKENIZER = "piece_bpe_32k.model"


def tokenizer_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which ones exceed a context of 4,096."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_path())


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices found in every document."""
    return licenses.license_report(_table(spark, folder, "documents"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each recurring line left in its first document only."""
    return line_templates.drop_recurring_lines(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    return quality_rules.judge_documents(_table(spark, folder, "documents")).drop("cleaned_text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document, and when."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of abusive language in every document, learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    return toxicity.score_severity(docs, toxicity.train_severity(docs, _table(spark, folder, "labels")))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from heuristics that vote."""
    return weak_quality.score_quality(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The two best segmentations of every document into SentencePiece pieces."""
    return pieces.encode(_table(spark, folder, "documents"), tokenizer_path(), n_best=2)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return vector_search.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh of them, by a hash of the id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(_table(spark, folder, "documents"), held_out)
