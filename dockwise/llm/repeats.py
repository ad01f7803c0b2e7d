"""Periodic runs: stretches of words that repeat themselves four times or more, as stuck generators and broken pages write.

A run of period q matches the words q places on over at least 3 q places, so
it covers a multiple of 3 q: trying those places for every q (about n log n
for a text of n words) finds every run.  A grammar of the texts
(:mod:`dockwise.llm.word_grammar`) then tells how far the match extends to both
sides.  Texts are searched where Spark reads them; nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.text import keep_freed_memory, whole_text
from dockwise.llm.word_grammar import WordGrammar

MIN_WORDS = 6
MIN_REPEATS = 4
# Words searched at once, and places tried at once; a longer text is searched on its own.
BATCH_WORDS = 200_000
BATCH_PLACES = 1_000_000


def _matching_places(words: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where a run may lie: at least five words in a row match those a period later."""
    periods = size // MIN_REPEATS
    text = np.repeat(np.arange(len(size)), periods)
    period = 1 + np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods)
    grid = (MIN_REPEATS - 1) * period
    tried = -(-(size[text] - period) // grid)
    ends = np.cumsum(tried)
    found = []
    for first in np.split(np.arange(len(text)), np.unique(np.searchsorted(ends, np.arange(BATCH_PLACES, ends[-1] if len(ends) else 0, BATCH_PLACES)))):
        each = np.repeat(first, tried[first])
        turn = np.arange(len(each)) - np.repeat(np.cumsum(tried[first]) - tried[first], tried[first])
        place, gap = start[text[each]] + turn * grid[each], period[each]
        held = words[place] == words[place + gap]
        place, gap = place[held], gap[held]
        # Of five matches in a row, two stand on one side of any of them.  Separators end every text, so no index leaves the array.
        match = lambda k: words[np.maximum(place + k, 0)] == words[np.minimum(place + gap + k, len(words) - 1)]
        held = (match(-1) & match(-2)) | (match(1) & match(2))
        found.append((place[held], gap[held]))
    return tuple(np.concatenate(x) for x in zip(*found))


def word_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``texts`` (word numbers): text, start, length and smallest period, by text, start and period."""
    size = np.array([len(words) for words in texts], np.int64)
    start = 1 + np.cumsum(size + 1) - (size + 1)
    # A number of its own stands before, between and after the texts.
    most = max((int(words.max()) for words in texts if len(words)), default=0) + 1
    words = np.full(size.sum() + len(size) + 1, -1, np.int64)
    for at, own in zip(start, texts):
        words[at : at + len(own)] = own
    between = np.flatnonzero(words < 0)
    words[between] = most + np.arange(len(between))
    place, period = _matching_places(words, start, size)
    if not len(place):
        return (np.empty(0, np.int64),) * 4
    # Only texts with such a place need a grammar.
    held = np.unique(np.searchsorted(start, place, "right") - 1)
    parts = [words[start[k] - 1 : start[k] + size[k]] for k in held]
    moved = np.cumsum([0] + [len(part) for part in parts])[:-1] - (start[held] - 1)
    joined = np.unique(np.concatenate([*parts, [words.max() + 1]]), return_inverse=True)[1]
    at = place + moved[np.searchsorted(start[held], place, "right") - 1]
    after = WordGrammar(joined).common_words(at, at + period)
    mirrored = np.append(joined[::-1], joined.max() + 1)
    before = WordGrammar(mirrored).common_words(len(joined) - at, len(joined) - at - period)
    length = before + after + period
    long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    runs = np.stack([(place - before)[long], length[long], period[long]])
    # Multiples of a period give the same stretch again; the smallest comes first.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.append(True, (runs[:2, 1:] != runs[:2, :-1]).any(axis=0))[: runs.shape[1]]]
    runs = runs[:, np.lexsort((runs[2], runs[0]))]
    text = np.searchsorted(start, runs[0], "right") - 1
    return text, runs[0] - start[text], runs[1], runs[2]


def _searched(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
    """The result rows of some texts, given as words."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    text, start, length, period = word_runs([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts])
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    collapsed = []
    for k, words in enumerate(texts):
        if bounds[k] < bounds[k + 1]:
            own = slice(bounds[k], bounds[k + 1])
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start[own] + period[own], 1)
            np.add.at(change, start[own] + length[own], -1)
            words = [words[at] for at in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        collapsed.append(b" ".join(words))
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
    columns = [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), pa.array(collapsed, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every document of ``docs`` (doc_id, text): doc_id, runs and collapsed_text.

    A run is a stretch of words with smallest period q, at least 4 q and 6
    words long, that no neighbouring word extends.  ``runs`` holds start (from
    0), length and period, by start and period.  ``collapsed_text`` keeps the
    first q words of each run and all words outside, joined by single spaces.

    Null and empty texts have no runs and collapse to the empty text; repeated
    rows are searched each; other columns are not read.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_freed_memory()
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_py().split()
                if texts and held + len(words) > BATCH_WORDS:
                    yield _searched(ids, texts)
                    ids, texts, held = [], [], 0
                ids.append(doc_id)
                texts.append(words)
                held += len(words)
        if ids:
            yield _searched(ids, texts)

    found = docs.select("doc_id", whole_text().cast("binary").alias("text")).mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    )
    return found.selectExpr("doc_id", "runs", "CAST(collapsed AS STRING) AS collapsed_text")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document with its most repeated run and digests to compare results by.

    Returns doc_id, n_runs, the start, length, period and exponent_milli
    (1000 * length / period, rounded down) of the run with the most repeats,
    runs_sha256 (of all runs as ``start,length,period`` lines) and
    collapsed_sha256 (of the collapsed text).  Ties go to the smaller start,
    then period.  The four run columns are null where there is no run.
    """
    # Quotients of numbers below 2^26 are told apart exactly by doubles.
    ranked = F.transform("runs", lambda run: F.struct((-run["length"] / run["period"]).alias("less"), run["start"], run["period"], run["length"]))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *[run[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    best = periodic_runs(docs).withColumn("best", F.array_min(ranked))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{c}") for c in ("start", "length", "period")],
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
