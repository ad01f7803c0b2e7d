"""Language model, manifest and run search, against brute force on small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockwise.llm import language_model, manifest, repeats
from dockwise.llm.elias_fano import RisingNumbers

SCHEMA = "doc_id long, text string, lang string, leaf string, runs string, held_out string"


def table(spark, rows):
    return spark.createDataFrame([(k, text, lang, "clash", "clash", "clash") for k, text, lang in rows], SCHEMA)


@pytest.mark.parametrize("count, most", [(1, 0), (5, 3), (100, 50), (1000, 10**6), (3000, 10**11), (64, 64)])
def test_rising_numbers(count, most):
    choice = np.random.default_rng(count)
    values = np.sort(choice.integers(0, most + 1, count))
    coded = RisingNumbers(values)
    assert (coded[np.arange(count)] == values).all()
    asked = np.concatenate([values, values + 1, choice.integers(0, most + 2, 200), [3 * most + 5]])
    assert (coded.next_from(asked) == np.searchsorted(values, asked)).all()


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_counting(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2_000)  # several blocks and shards
    choice = random.Random(order)
    rows = [(k, " ".join(choice.choices(["the", "The", "a", "cat", "sat", f"w{k}"], k=choice.randint(1, 60))), None) for k in range(80)]
    rows += [(100, None, None), (101, "", None), (102, "the cat " * 400, None), (1, rows[1][1], None), (None, "a cat", None)]
    found = language_model.score_texts(table(spark, rows), F.col("doc_id") % 5 == 0, order).collect()
    texts = [(k, [*(text or "").lower().split(), None]) for k, text, _ in rows]
    counts = Counter(tuple(words[at - k : at + 1]) for doc, words in texts if doc is None or doc % 5 for k in range(order) for at in range(k, len(words)))
    tokens = sum(n for gram, n in counts.items() if len(gram) == 1)
    most = tokens + sum(len(gram) == 1 for gram in counts) + 1

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / most
        return (counts[gram] + language_model.PRIOR * chance(gram[1:])) / (counts[gram[:-1]] + language_model.PRIOR)

    expected = []
    for doc, words in texts:
        base = sum(math.log10((counts[(word,)] + 1) / most) for word in words)
        score = sum(math.log10(chance(tuple(words[max(0, at - order + 1) : at + 1]))) for at in range(len(words)))
        expected.append((-1 if doc is None else doc, len(words), sum(counts[(word,)] > 0 for word in words), tokens, base, score))
    got = sorted((-1 if row.doc_id is None else row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) for row in found)
    for own, right in zip(got, sorted(expected), strict=True):
        assert own[:4] == right[:4] and own[4] == pytest.approx(right[4]) and abs(own[5] - right[5]) <= 0.0005 * own[1]


def test_scores_of_an_empty_table(spark):
    assert language_model.score_texts(table(spark, []), F.lit(False)).count() == 0


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def root_and_siblings(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the bottom up, by building the tree level by level."""
    nodes, below, siblings = leaves, [[k] for k in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        pairs = [range(k, min(k + 2, len(nodes))) for k in range(0, len(nodes), 2)]
        for pair in pairs:
            for node in pair:
                for leaf in below[node]:
                    siblings[leaf] += [nodes[other] for other in pair if other != node]
        nodes, below = [digest(*(nodes[k] for k in pair)) for pair in pairs], [sum((below[k] for k in pair), []) for pair in pairs]
    return nodes[0], siblings


def test_witnesses_grow_with_the_tree():
    for count in range(1, 40):
        tree, leaves = manifest.WitnessedTree(), [digest(str(k)) for k in range(count)]
        for leaf in leaves:
            tree.append(leaf)
        root, witnesses = tree.close()
        assert (root, [[entry[1:] for entry in own if entry] for own in witnesses]) == root_and_siblings(leaves)


def test_manifest_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "HEIGHT", 2)
    rows = [(k, None if k % 11 == 0 else f"text {k} é", [None, "de", "en", "en", "en", "ß"][k % 6] if k < 60 else "en") for k in range(75)] + [(None, "x", "lone"), (7, "again", "de")]
    docs = table(spark, rows)
    columns = ["doc_id", "lang", "text"]
    copy = manifest.leaf_digest(["doc_id", "lang", F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))])
    found = manifest.audit(docs.withColumn("copy", copy), manifest.leaf_digest(columns), "lang", "doc_id", "copy").collect()

    leaf = lambda k, text, lang: digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (k, lang, text)))
    groups: dict = {}
    for k, text, lang in rows:
        groups.setdefault(lang, []).append((-1 if k is None else k, leaf(k, text, lang), text))
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: root_and_siblings([own for _, own, _ in sorted(groups[lang])]) for lang in names}
    root, tops = root_and_siblings([trees[lang][0] for lang in names])
    expected = [
        (k, own, trees[lang][0], root, digest(*siblings, *above), k % 3 != 0 or text is None or k < 0)
        for lang, above in zip(names, tops)
        for (k, own, text), siblings in zip(sorted(groups[lang]), trees[lang][1])
    ]
    got = [(-1 if row.doc_id is None else row.doc_id, row.leaf, row.subroot, row.root, row.proof_sha256, row.verified) for row in found]
    assert sorted(got) == sorted(expected)
    assert manifest.audit(docs.limit(0).withColumn("copy", copy), manifest.leaf_digest(columns), "lang", "doc_id", "copy").count() == 0


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by comparing the words of every distance."""
    found: dict = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(6, 4 * period):
                found.setdefault((start, at - start + period), period)
            at += at == start
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BATCH_WORDS", 500)
    monkeypatch.setattr(repeats, "BATCH_PLACES", 300)
    choice = random.Random(5)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "one two " * 900]
    for _ in range(150):
        words = choice.choices("abcdefghijklmnop"[: choice.choice([1, 2, 3, 16])], k=choice.choice([3, 8, 30, 90]))
        if choice.random() < 0.6:
            start, period = choice.randrange(len(words)), choice.randint(1, 9)
            words = [word if at < start else words[start + (at - start) % period] for at, word in enumerate(words) if start + period <= len(words)] or words
        texts.append("  ".join(words))
    rows = [(k, text, None) for k, text in enumerate(texts)] + [(None, "b b b b b b b", None), (4, texts[4], None)]
    found = repeats.periodic_runs(table(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = ("b b b b b b b" if row.doc_id is None else texts[row.doc_id] or "").split()
        runs = runs_of(words)
        assert [tuple(run) for run in row.runs] == runs
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert row.collapsed_text == " ".join(word for at, word in enumerate(words) if at not in dropped)
    report = {row.doc_id: row for row in repeats.run_report(table(spark, rows[:6])).collect()}
    assert report[3][1:6] == (0, None, None, None, None) and report[5][1:6] == (1, 0, 1800, 2, 900_000)
    assert report[5].runs_sha256 == digest("0,1800,2\n") and report[5].collapsed_sha256 == digest("one two") and report[0].collapsed_sha256 == digest()
    assert repeats.periodic_runs(table(spark, [])).count() == 0
