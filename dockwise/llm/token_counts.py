"""Exact token counts of whole texts without moving a single word between machines.

A SentencePiece model whose pieces never run across the start of a word gives
every word the same tokens wherever it stands, so a text's count is the sum
over its words.  Each task looks words up in two tiers: a broadcast table of
frequent words, taken from a small sample, then a cache that the worker fills by encoding
each new word once.  Models without that property encode whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from dockwise.llm.text import whole_text

SPACE = "▁"  # SentencePiece writes spaces as this character
_PARTS = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*")
_LONGEST_CACHED = 64
_CACHE_ROOM = 400_000
SAMPLE_DOCS = 2_000  # documents that fill the broadcast table


def word_parts(text: str) -> list[str]:
    """The text cut where no piece can run across: before each run of spaces and each line break."""
    return _PARTS.findall(SPACE + text.replace(" ", SPACE)) if text else []


def counts_by_part(model: bytes) -> bool:
    """Whether the tokens of a text are those of its parts, one after the other."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules, trained = proto.normalizer_spec, proto.trainer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        return False
    if trained.treat_whitespace_as_suffix or not trained.byte_fallback:
        return False
    return not any(SPACE in p.piece.lstrip(SPACE) or "\n" in p.piece for p in proto.pieces)


class PartLengths(dict):
    """Token count of each part; a part outside the dictionary is encoded once and kept while there is room."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, part: str) -> int:
        if part == SPACE:
            count = len(self.encode("a ")) - len(self.encode("a"))
        elif part[0] == SPACE:
            count = len(self.encode(part[1:]))  # the model puts a space in front by itself
        else:
            count = len(self.encode(part)) - len(self.encode("a ")) + len(self.encode("a"))
        if len(part) <= _LONGEST_CACHED:
            if len(self) >= _CACHE_ROOM + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[part] = count
        return count


def frequent_parts(docs: DataFrame, most: int, text: str = "text") -> list[str]:
    """The ``most`` frequent parts of the first ``SAMPLE_DOCS`` texts that Spark reads."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(part for batch in batches for value in batch.column(0).to_pylist() for part in word_parts(value))
        found = [part for part, _ in seen.most_common(most) if len(part) <= _LONGEST_CACHED]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["part"])

    # The limit leaves one partition, so this is one count.
    found = docs.select(whole_text(text).alias("text")).limit(SAMPLE_DOCS).mapInArrow(count, "part string")
    return [row.part for row in found.collect()]


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, text: str = "text", frequent_words: int = 10_000) -> DataFrame:
    """Tokens of every whole text: (doc_id, n_bytes, n_tokens, over_limit).

    Counts are those of the SentencePiece library without begin or end tokens.
    A null text counts as empty and has 0 tokens; repeated rows are counted one
    by one; only the id and text columns are read, so other columns cannot
    clash; an empty table gives an empty result.  ``frequent_words`` of a small
    sample are looked up in the broadcast table; this never changes the result.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    context = docs.sparkSession.sparkContext
    by_part = counts_by_part(model)
    frequent: dict[str, int] = {}
    if by_part:
        lengths = PartLengths(model, {})
        frequent = {part: lengths[part] for part in frequent_parts(docs, frequent_words, text)}
    shared = context.broadcast({"model": model, "frequent": frequent})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = shared.value  # one per Python worker, so its cache serves all of the worker's tasks
        if "lengths" not in worker:
            worker["lengths"] = PartLengths(worker["model"], worker["frequent"])
        known = worker["lengths"]
        if by_part:
            size = lambda value: sum(map(known.__getitem__, word_parts(value)))
        else:
            size = lambda value: len(known.encode(value))
        for batch in batches:
            tokens = pa.array([size(value) for value in batch.column(2).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens], ["doc_id", "n_bytes", "n_tokens"])

    value = whole_text(text)
    return (
        docs.select("doc_id", F.octet_length(value).cast("long").alias("n_bytes"), value.alias("text"))
        .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
