"""Finding license notices in documents by diagonal voting.

Every run of three words in a document, known by its rolling hash, votes for
the notices that hold the same run.  A vote's offset (its place in the document less its place in the
notice) is its diagonal: an unchanged notice puts all its votes on one, a
notice with words added or removed on a few neighbouring ones.  Neighbouring
diagonals are merged and the span is accepted when enough of the notice's
words are found in it, among them unchanged those that tell it from the
notices of related licenses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.llm.text import count_words, durable, same_document, unnamed, whole_text

# Words are made of ASCII letters and digits and of everything beyond ASCII.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

# Phrases that name a license; only their exact words in a row count.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Opening sentences of widely used license notices; small changes are accepted.
NOTICES = [
    ("agpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc-nd", "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license"),
    ("cc-by-nc-sa", "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license"),
    ("cc-by-nd", "this work is licensed under a creative commons attribution noderivatives 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

# Words in a row that tell related licenses apart: a notice that holds them is found only where they stand unchanged.
DISTINCTIVE = {
    "gnu affero general",
    "gnu general public",
    "license version 3",
    "license v 2",
    "attribution 4 0",
    "attribution noderivatives 4",
    "attribution noncommercial 4",
    "attribution sharealike 4",
    "noncommercial noderivatives 4",
    "noncommercial sharealike 4",
}

GRAM = 3
MAX_DRIFT = 4
MIN_COVERED = 0.75


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def run_hashes(text: bytes, known: dict[bytes, int]) -> np.ndarray:
    """Rolling hashes of every run of three words of a UTF-8 text, A-Z in lower case; ``known`` caches word hashes."""
    found = text.lower().translate(_LETTERS).split()
    each = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
    runs = np.zeros(max(0, len(each) - GRAM + 1), np.uint64)
    for k in range(GRAM):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + each[k : k + len(runs)]
    return runs.view(np.int64)


def _positions(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """One row per three-word run of every phrase and notice: its hash and place, and the places of its distinctive runs."""
    rows = []
    for exact, group in ((True, phrases), (False, notices)):
        for label, sentence in group:
            found = sentence.split()
            size = len(found)
            needed = [at for at in range(size - GRAM + 1) if " ".join(found[at : at + GRAM]) in DISTINCTIVE]
            if size < GRAM:
                raise ValueError(f"'{sentence}' has fewer than {GRAM} words")
            template = len(rows)
            rows += [(template, label, exact, size, needed, at, int(run)) for at, run in enumerate(run_hashes(sentence.encode(), _WordHashes()))]
    return spark.createDataFrame(rows, "template int, label string, exact boolean, template_words int, needed array<int>, at int, run long")


def document_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, unnamed, pos, run) for every run of three words of every whole text."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            for part in range(0, batch.num_rows, 200):  # a few texts at a time: each word becomes a row
                rows = batch.slice(part, 200)
                found = [run_hashes(text, known) for text in rows.column(2).to_pylist()]
                lengths = [len(x) for x in found]
                places = np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])
                of = pa.array(np.repeat(np.arange(len(lengths)), lengths))
                columns = [rows.column(0).take(of), rows.column(1).take(of), pa.array(places), pa.array(np.concatenate(found))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "unnamed", "pos", "run"])

    texts = docs.select("doc_id", unnamed().alias("unnamed"), whole_text().cast("binary").alias("text"))
    return texts.mapInArrow(runs, "doc_id long, unnamed long, pos int, run long")


def scan_licenses(
    docs: DataFrame,
    phrases: list[tuple[str, str]] | None = None,
    notices: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """License spans in ``docs`` (doc_id, text): doc_id, unnamed, label, exact, first_word, last_word, covered.

    ``exact`` spans are the places where a phrase's words stand one after the
    other; other spans hold at least three quarters of a notice's words and all
    of its distinctive ones.
    Words count from 0.  Null, empty and shorter texts have no spans; rows
    that share an id are taken as one document, and a row repeated in full
    adds nothing.  Rows without an id are told apart by ``unnamed``, a hash of
    their text that is null for all others.  Other columns are not read.
    """
    positions = _positions(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    # The table of notices is a constant of the library: broadcasting it moves no document.
    votes = document_runs(docs).join(F.broadcast(positions), "run")
    diagonals = votes.groupBy(
        "doc_id", "unnamed", "template", "label", "exact", "template_words", "needed", (F.col("pos") - F.col("at")).alias("diagonal")
    ).agg(F.collect_set("at").alias("places"), F.min("pos").alias("first"), F.max("pos").alias("last"))
    diagonals = durable(diagonals)  # few rows, read twice below

    phrase = diagonals.where(F.col("exact") & (F.size("places") == F.col("template_words") - GRAM + 1))
    along = Window.partitionBy("doc_id", "unnamed", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > MAX_DRIFT
    notice = (
        diagonals.where(~F.col("exact"))
        .withColumn("span", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(along))
        .groupBy("doc_id", "unnamed", "template", "label", "template_words", "needed", "span")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .withColumn(
            "found",
            F.size(F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(at, at + GRAM - 1))))),
        )
        .withColumn("covered", F.col("found") / F.col("template_words"))
        .where((F.col("covered") >= MIN_COVERED) & (F.size(F.array_except("needed", "places")) == 0))
    )
    last_word = (F.col("last") + GRAM - 1).alias("last_word")
    return phrase.select(
        "doc_id", "unnamed", "label", F.lit(True).alias("exact"), F.col("first").alias("first_word"), last_word, F.lit(1.0).alias("covered")
    ).unionByName(
        notice.select("doc_id", "unnamed", "label", F.lit(False).alias("exact"), F.col("first").alias("first_word"), last_word, "covered")
    )


def license_report(docs: DataFrame) -> DataFrame:
    """What every document says about its license, one row per document.

    n_words, n_base (places of naming phrases), first_word and last_word (their
    smallest and largest start, else null), base_labels, labels (with those of
    notices) and score, the best-covered span's share of its notice.  Rows
    without an id are reported too, each by its own text.
    """
    by_document = (
        scan_licenses(docs)
        .groupBy("doc_id", "unnamed")
        .agg(
            F.count(F.when(F.col("exact"), 1)).alias("n_base"),
            F.min(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("first_word"),
            F.max(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("last_word"),
            F.array_join(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
            F.max("covered").alias("score"),
        )
    )
    sizes = docs.select("doc_id", unnamed().alias("unnamed"), count_words(whole_text(), NO_WORD).alias("n_words"))
    return sizes.alias("d").join(by_document.alias("f"), same_document("d", "f"), "left").select(
        "d.doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
