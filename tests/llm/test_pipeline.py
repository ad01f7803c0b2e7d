"""The corpus pipeline from end to end, on small made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int) -> str:
    choice = random.Random(seed)
    sentence = lambda: " ".join("".join(choice.choices("abcdefghijklmnop", k=choice.randint(3, 9))) for _ in range(14)).capitalize() + "."
    return "\n".join(sentence() for _ in range(8))


def run(spark, folder, rows):
    spark.createDataFrame([(k, text, "en", source, None if text is None else len(text)) for k, text, source in rows], SCHEMA).write.parquet(
        os.path.join(folder, "documents.parquet")
    )
    return corpus_pipeline.run(spark, folder)


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rows = [(k, prose(k), "ab"[k % 2]) for k in range(40)]
    rows += [(100 + k, prose(k), "a") for k in range(10)] + [(200, None, "a"), (201, "", None), (202, "too short", "b")]
    found = run(spark, str(tmp_path / "full"), rows).collect()
    assert {row.doc_id for row in found} <= set(range(40)) and len({row.doc_id for row in found}) >= 30
    assert len({row.position for row in found}) == len(found)
    assert run(spark, str(tmp_path / "empty"), []).count() == 0
