"""Corpus operators that judge or count each text, against plain Python on small made-up rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

import corpus_pipeline
from dockwise.llm import licenses, pieces, quality_rules, token_counts

SCHEMA = "doc_id long, text string, source string, n_chars long, kept string, n_words string"
SENTENCE = "the quick brown fox jumps over the lazy dog and runs home to sleep well. "
# Made up for the tests: odd spacing, repeats, nulls, other scripts and a very long text.
TEXTS = [
    None,
    "",
    " ",
    "\n\n  \t",
    "one",
    "Permission under the MIT License, and Apache License, Version 2.0",
    "cc-by-nc cc by NC, under the mit license under the MIT license",
    "  two  spaces   and\ttabs \r\nnew line ▁ mark <s> </s>   naïve 日本語 🙂 \x00 end ",
    "a b c a b c a b c\n\na b c\na b c",
    "menu | home | about | contact | help\n" + "\n".join(f"{k} {SENTENCE}" for k in range(9)),
    " ".join(f"{SENTENCE}{k}" for k in range(3000)),
    "x" * 5000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, None, None, "clash", "clash") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[-4:-2], SCHEMA)  # two rows are repeated


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts_are_those_of_the_library(docs, empty):
    encode = sentencepiece.SentencePieceProcessor(model_file=model_path()).encode
    rows = token_counts.count_tokens(docs, model_path(), limit=100).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(encode(text)))
        assert row.over_limit == (row.n_tokens > 100)
    assert token_counts.count_tokens(empty, model_path()).count() == 0


def test_quality_measures(docs, empty):
    def measures(text: str) -> tuple:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)

    rows = quality_rules.judge_documents(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert tuple(row[1:6]) == measures(TEXTS[row.doc_id] or "")
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert not (row.kept and row.base_failed)
    assert quality_rules.judge_documents(empty).count() == 0


def test_cleaning_drops_menus_and_keeps_other_columns(spark):
    lines = [f"{word} stands here among quite different words, number {k}." for k, word in enumerate("abcdefghij")]
    body = "\n".join(line.replace("words", "words " + line[0] * 3) for line in lines)
    table = spark.createDataFrame(
        [(1, f"home | news | sport | shop\n{body}", "clash"), (2, "no end\n" * 80, "clash"), (3, body, None)],
        "doc_id long, text string, kept string",
    )
    cleaned = {row.doc_id: row for row in quality_rules.clean_documents(table).collect()}
    judged = {row.doc_id: row for row in quality_rules.judge_documents(table).collect()}
    assert not judged[2].kept and 2 not in cleaned
    for doc in (1, 3):
        if judged[doc].kept:
            assert cleaned[doc].text == body
    assert judged[3].lost_share == 0
    assert set(judged[1].cleaned_text.split("\n")) == set(body.split("\n"))


def test_license_phrases_and_changed_notices(spark, docs, empty):
    rows = {row.doc_id: row for row in licenses.license_report(docs).collect()}
    assert rows[0].n_words == 0 and rows[0].labels == "" and rows[0].first_word is None
    assert (rows[5].n_base, rows[5].base_labels) == (2, "apache-2,mit")
    assert (rows[6].n_base, rows[6].first_word, rows[6].last_word) == (4, 0, 10)
    notice = dict(licenses.NOTICES)["unlicense"].split()
    changed = " ".join(["before", *notice[:5], "added", *notice[5:], "after"])
    table = spark.createDataFrame([(1, changed), (2, " ".join(notice[:4]))], "doc_id long, text string")
    spans = licenses.scan_licenses(table).collect()
    assert [(row.doc_id, row.label, row.exact) for row in spans] == [(1, "unlicense", False)]
    assert (spans[0].first_word, spans[0].last_word) == (1, len(notice) + 1)
    assert licenses.license_report(empty).count() == 0


def test_related_licenses_are_told_apart(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation, either version 3"
    commons = "This work is licensed under a Creative Commons {} International License."
    texts = {
        "gpl": gnu.format("General Public"),
        "agpl-3": gnu.format("Affero General Public"),
        "": gnu.format("Lesser General Public"),
        "cc-by": commons.format("Attribution 4.0"),
        "cc-by-sa": commons.format("Attribution-ShareAlike 4.0"),
        "cc-by-nc": commons.format("Attribution-NonCommercial 4.0"),
        "cc-by-nc-sa": commons.format("Attribution-NonCommercial-ShareAlike 4.0"),
        "cc-by-nd": commons.format("Attribution-NoDerivatives 4.0"),
    }
    table = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = {row.doc_id: row.labels for row in licenses.license_report(table).collect()}
    assert found == dict(enumerate(texts))


def test_licenses_of_documents_without_an_id(spark):
    texts = ["under the MIT License", "no license here", "apache license version 2"]
    table = spark.createDataFrame([(None, text) for text in texts], "doc_id long, text string")
    found = licenses.license_report(table).collect()
    assert sorted((row.n_words, row.labels, row.n_base) for row in found) == [(3, "", 0), (4, "apache-2", 1), (4, "mit", 1)]


def test_pieces_spell_every_text(spark, docs, empty):
    encoded = pieces.encode(docs, model_path(), n_best=3)
    rows = encoded.collect()
    assert {row.doc_id for row in rows} == set(range(len(TEXTS))) and all(row.exact for row in rows)
    decoded = pieces.decode(encoded, model_path()).collect()
    assert all(row.text == (TEXTS[row.doc_id] or "") for row in decoded)
    assert pieces.encode(empty, model_path()).count() == 0


def test_encoding_keeps_the_order_of_the_mix(spark, scratch_dir):
    # Later files are larger, so that reading them again starts with the last one; ids fall and repeat.
    rows = [(k, 9 - k // 2 % 10, SENTENCE * (1 + k)) for k in range(40)]
    mix = spark.createDataFrame(rows, "place long, doc_id long, text string").repartitionByRange(4, "place").sortWithinPartitions("place")
    path = os.path.join(scratch_dir, "mix")
    mix.select("doc_id", "text").write.option("maxRecordsPerFile", 4).parquet(path)
    found = corpus_pipeline.encode(spark, spark.read.parquet(path), "")
    encoded = os.path.join(scratch_dir, "encoded")
    found.write.parquet(encoded)
    ordered = spark.read.parquet(encoded).orderBy("position").collect()
    assert [row.doc_id for row in ordered] == [doc for _, doc, _ in rows]
    assert [row.n_pieces for row in ordered] == sorted(row.n_pieces for row in ordered)


def test_best_segmentations_are_those_of_a_unigram_model():
    with open(model_path(), "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    lattice = pieces.PieceLattice(proto.SerializeToString())
    # The same pieces and weights as a unigram model, which the library can search itself.
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        if piece.type == 1:
            piece.score = lattice.pieces[piece.piece.replace("▁", " ")][1]
    model = proto.SerializeToString()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    own = pieces.TextSegmenter(pieces.PieceLattice(model), 4)
    for text in ("hello", "unbelievable stories", "the cat, sat on mats.", "Donaudampfschifffahrt 1234"):
        assert [ids.tolist() for _, ids in own(text)] == library.nbest_encode(text, nbest_size=4)


def test_judged_documents_can_be_filtered(spark):
    table = spark.createDataFrame([(k, f"{k} {SENTENCE}" * 20 if k % 2 else " ".join(f"word{j}" for j in range(80)) + ".") for k in range(200)], "doc_id long, text string")
    judged = quality_rules.judge_documents(table)
    kept = judged.where("kept AND n_words > 60")
    # The condition is not repeated at the scan.
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Filter") < plan.index("Generate")
    assert {row.doc_id for row in kept.collect()} == {row.doc_id for row in judged.collect() if row.kept and row.n_words > 60}
