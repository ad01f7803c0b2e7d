"""Corpus operators that compare or weigh documents with each other, against brute force on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dockwise.llm import components, line_templates, mixing, simhash, toxicity, vector_search, weak_quality

SCHEMA = "doc_id long, text string, source string, n_chars long, size string, component_id string"


def text_of(seed: int, words: int = 120) -> str:
    choice = random.Random(seed)
    return " ".join("".join(choice.choices("abcdefghij", k=choice.randint(2, 8))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(k, text, source, None, "clash", "clash") for k, text, source in rows], SCHEMA)


def test_near_duplicates_match_all_pairs(spark):
    rows = [(0, None, "a"), (1, "", None), (2, "one two", "a"), (3, "One  Two", "a"), (3, "One  Two", "a")]
    for k in range(40):
        base = text_of(k)
        rows += [(10 * k + 10, base, "a"), (10 * k + 11, base.upper(), "a"), (10 * k + 12, f"{base} end", "a"), (10 * k + 13, text_of(k, 60), "a")]

    def code(text: str) -> int:
        words = text.encode().lower().split()
        runs = [b" ".join(words[k : k + 4]) for k in range(len(words) - 3)] or [b" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    codes = {k: code(text or "") for k, text, _ in rows}
    group = {k: k for k in codes}
    for _ in codes:
        group = {a: min(group[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 4) for a in codes}
    found = simhash.near_duplicates(table(spark, rows)).collect()
    assert sorted(row.doc_id for row in found) == sorted(k for k, _, _ in rows)
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in found} == {k: (f"{codes[k]:016x}", group[k]) for k in codes}
    kept = simhash.keep_one_of_each(table(spark, rows))
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(group.values())) and kept.columns == table(spark, rows).columns
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_crowded_shards_are_searched_tree_by_tree(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 8)
    choice = np.random.default_rng(1)
    codes = sorted({int(np.bitwise_xor.reduce(np.left_shift(np.uint64(1), choice.integers(0, 64, 3, dtype=np.uint64)))) for _ in range(120)})
    rows = [(k, int(np.uint64(code).view(np.int64))) for k, code in enumerate(codes)]
    links = simhash.similar_links(spark.createDataFrame(rows, "doc long, code long"), 3)
    found = {row.node: row.component for row in components.smallest_reachable(links).collect()}
    group = {k: k for k in range(len(codes))}
    for _ in range(10):
        group = {a: min(group[b] for b in group if (codes[a] ^ codes[b]).bit_count() <= 3) for a in group}
    assert {k: found.get(k, k) for k in group} == group


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20, 60)] + [(5, k) for k in range(100, 150)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    found = components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {k: 20 for k in range(20, 61)} | {k: 5 for k in (5, *range(100, 150))} | {8: 8, 9: 8}
    assert len(found) == len(expected) and {row.node: row.component for row in found} == expected


def test_recurring_lines_stay_in_their_first_document(spark):
    long_line = text_of(1, 40)
    changed = " ".join([*long_line.split()[:-1], "other"])
    rows = [
        (1, f"job 17 ended after 3 seconds\nonly here once today\n{long_line}", "a"),
        (2, f"job 99 ended after 45 seconds\nshort line\n{changed}\nsomething new to read", "a"),
        (3, "short line\nsomething else to read\nsomething else to read", None),
        (4, None, "a"),
        (None, "job 17 ended after 3 seconds", "a"),
    ]
    result = line_templates.drop_recurring_lines(table(spark, rows))
    found = {row.doc_id: row.text for row in result.collect()}
    expected = {k: text for k, text, _ in rows} | {2: "short line\nsomething new to read"}
    assert found == expected and result.columns == table(spark, rows).columns
    assert line_templates.drop_recurring_lines(table(spark, [])).count() == 0


def test_lines_share_a_template_when_half_of_their_words_do(spark):
    # Made-up log lines and prose.
    long_line = text_of(2, 60).split()
    changed = [f"x{word}" if k % 5 == 3 else word for k, word in enumerate(long_line)]
    rows = [
        (1, "user anna logged in from berlin\nthe old bridge was closed for repairs in early spring\n" + " ".join(long_line), "a"),
        (2, "user ben logged in from rome\nthe old bridge was closed for paintwork in early spring\nthe new road goes on", "a"),
        (3, " ".join(changed) + "\nuser groups meet here every week", "a"),
    ]
    found = {row.doc_id: row.text for row in line_templates.drop_recurring_lines(table(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "the new road goes on", 3: "user groups meet here every week"}


def test_short_lines_recur_if_enough_documents_share_them(spark):
    rows = [(k, f"All rights reserved.\nComments ({k})\n{k % 2}\n\n{text_of(k, 9)}", "a") for k in range(4)]
    rows += [(4, "Read on\n17", "a"), (5, "Read on\n18", "a")]
    found = {row.doc_id: row.text for row in line_templates.drop_recurring_lines(table(spark, rows)).collect()}
    expected = {k: text for k, text, _ in rows} | {k: f"{k % 2}\n\n{text_of(k, 9)}" for k in range(1, 4)}
    assert found == expected


def test_mix_reaches_its_targets(spark):
    sizes = {"a": 5000, "b": 40000, "c": 40000, None: 3000}
    rows = [(len(str(source)) * 1000 + k + 10_000 * j, "w " * (size // 50), source) for j, (source, size) in enumerate(sizes.items()) for k in range(50)]
    rows += [(1, None, "a"), (2, "", "b")]
    found = mixing.mix_sources(table(spark, rows)).collect()
    source_of = {k: source for k, _, source in rows}
    targets = {source_of[row.doc_id]: row.target for row in found}
    # a and the null source weigh 5 and give all they may; b and c share the rest two to one, b up to its own limit.
    assert targets == pytest.approx({"a": 10000, None: 6000, "b": 77333.33, "c": 38666.67}, abs=0.01)
    for source, target in targets.items():
        taken = sum(row.taken for row in found if source_of[row.doc_id] == source)
        assert taken == int(target)
    assert all(0 <= row.taken <= 2 * row.size for row in found) and len(found) == len(rows)
    moments = [row.first_read for row in found if row.first_read is not None]
    assert moments == sorted(moments) and 0 <= moments[0] and moments[-1] <= 1
    assert mixing.mix_sources(table(spark, [])).count() == 0


def test_mix_keeps_documents_without_an_id(spark):
    rows = [(None if k % 2 else k, text_of(k, 20), "a") for k in range(40)]
    found = [row.text for row in mixing.mixed_documents(table(spark, rows)).collect()]
    assert len(found) == 60 and set(found) == {text for _, text, _ in rows}


def test_vector_search_recall_and_odd_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(1500, 16)).astype(np.float32)
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None, *[1.0] * 15]), (9005, [1.0])]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(data, F.col("vec_id") % 50 == 0, 10).collect()
    hits = 0
    for query in range(0, 1500, 50):
        away = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        own = sorted((row for row in found if row.query_id == query), key=lambda row: row.rank)
        assert [row.rank for row in own] == list(range(1, 11))
        assert [row.score for row in own] == pytest.approx([away[row.vec_id] for row in own])
        hits += len({row.vec_id for row in own} & set(np.argsort(away)[:10].tolist()))
    assert hits >= 0.9 * 10 * 30
    few = vector_search.nearest_vectors(data.where("vec_id < 4 or vec_id > 9000"), F.col("vec_id") == 0).collect()
    assert len(few) == 3
    assert vector_search.nearest_vectors(data.where("vec_id > 9000000"), F.lit(True)).count() == 0


def test_severity_on_held_out_documents(spark):
    # Made-up insults stand in for abusive words.
    abuse = ["zuk", "vorp", "blarg", "snee"]
    choice = random.Random(3)
    rows = [(k, text_of(k) + (" " + " ".join(choice.sample(abuse, choice.randint(1, 4))) if k % 4 == 0 else ""), "a") for k in range(600)]
    docs = table(spark, [*rows, (9000, None, None)])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = {row.doc_id: row for row in toxicity.score_severity(docs, toxicity.train_severity(docs, labels)).collect()}
    right = [found[k].toxic == (k % 4 == 0) for k in range(400, 600)]
    assert sum(right) >= 0.95 * len(right) and not found[9000].toxic and len(found) == 601


def test_quality_scores_without_labels(spark):
    good = lambda k: "\n".join(text_of(k * 10 + j, 15).capitalize() + "." for j in range(8))
    junk = lambda k: " ".join(word + "$$$ |" for word in text_of(k, 25).split())
    rows = [(k, junk(k) if k % 5 == 0 else good(k), "a") for k in range(300)] + [(900, None, None), (901, "", "a")]
    found = {row.doc_id: row.good for row in weak_quality.score_quality(table(spark, rows)).collect()}
    right = [found[k] == (k % 5 != 0) for k in range(300)]
    assert sum(right) >= 0.95 * len(right) and len(found) == 302
    assert weak_quality.score_quality(table(spark, [])).count() == 0


def test_every_line_like_an_earlier_one_is_found(spark, monkeypatch):
    monkeypatch.setattr(line_templates, "BLOCK_BYTES", 3_000)  # several blocks
    choice = random.Random(8)
    known = [choice.choices("abcdefghijklmnopqrst", k=choice.choice([1, 2, 3, 4, 5, 6, 9, 14, 40])) for _ in range(60)]
    rows = []
    for doc in range(90):
        lines = []
        for _ in range(choice.randint(0, 6)):
            words = list(choice.choice(known))
            for k in choice.sample(range(len(words)), choice.randint(0, len(words) // 2)):
                words[k] = choice.choice(["x", "yy", "*", "17", str(doc)])
            lines.append(" | ".join(words))
        rows.append((doc, "\n".join(lines), "a"))

    def words_of(line: str) -> list[str]:
        figures = len(line.split()) < 4 and not re.search("[a-z]", line)
        masked = line if figures else re.sub("[0-9]+", "0", line)
        return [word for word in masked.split() if re.search("[0-9a-z]", word)]

    def alike(a: list[str], b: list[str]) -> bool:
        equal = sum(x == y for x, y in zip(a, b))
        return len(a) == len(b) and a[0] == b[0] and equal >= 4 and 3 * equal >= 2 * len(a)

    lines = [(doc, line, words_of(line)) for doc, text, _ in rows for line in text.split("\n") if words_of(line)]
    expected = {}
    for doc, text, _ in rows:
        kept = []
        for line in text.split("\n"):
            words = words_of(line)
            same = {other for other, _, own in lines if own == words}
            gone = words and (any(other < doc and alike(own, words) for other, _, own in lines) if len(words) > 3 else len(same) >= 3 and doc > min(same))
            kept += [] if gone else [line]
        expected[doc] = "\n".join(kept)
    found = {row.doc_id: row.text for row in line_templates.drop_recurring_lines(table(spark, rows)).collect()}
    assert found == expected and any(expected[doc] != text for doc, text, _ in rows)


def test_menus_that_share_only_separators_stay(spark):
    rows = [(1, "Home | News | Sport | Travel | Weather", "a"), (2, "Home | Shop | Cart | Account | Help", "a"), (3, "-----", "a"), (4, "-----", "a"), (5, "-----", "a")]
    found = {row.doc_id: row.text for row in line_templates.drop_recurring_lines(table(spark, rows)).collect()}
    assert found == {doc: text for doc, text, _ in rows}


def test_repeated_vectors_count_once(spark):
    vectors = np.random.default_rng(2).normal(size=(60, 8)).round(3)
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)]
    data = spark.createDataFrame(rows + rows[:30] + [(5, [9.0] * 8)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(data, F.col("vec_id") % 20 == 0, 10).collect()
    assert len(found) == 30 and len({(row.query_id, row.vec_id) for row in found}) == 30
    assert sorted({(row.query_id, row.rank) for row in found}) == [(query, rank) for query in (0, 20, 40) for rank in range(1, 11)]


def test_severity_without_labels_or_documents(spark):
    docs = table(spark, [(1, "some text", "a"), (2, None, "a")])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    found = toxicity.score_severity(docs, toxicity.train_severity(docs, none)).collect()
    assert len(found) == 2 and not any(row.toxic or row.grade for row in found)
    empty = table(spark, [])
    assert toxicity.score_severity(empty, toxicity.train_severity(empty, spark.createDataFrame([(1, 1)], none.schema))).count() == 0


def test_quality_of_documents_without_an_id(spark):
    junk = lambda k: " ".join(word + "$$$ |" for word in text_of(k, 25).split())
    rows = [(None, junk(k) if k % 3 == 0 else "\n".join(text_of(k * 10 + j, 15).capitalize() + "." for j in range(8)), "a") for k in range(300)]
    found = weak_quality.score_quality(table(spark, rows), training_docs=100).collect()
    assert len({row.score for row in found}) > 100 and 150 <= sum(row.good for row in found) <= 250


def test_the_fitting_sample_reaches_the_driver_as_one_row(spark):
    # Made-up vectors in many partitions.
    vectors = spark.range(0, 9_000, 1, 6).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("float")).alias("embedding"))
    sample = vector_search.fitting_sample(vectors)
    (row,) = sample.collect()
    wanted = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(vector_search.FIT_VECTORS).collect()
    assert row["vectors"] == [r["embedding"] for r in wanted]
