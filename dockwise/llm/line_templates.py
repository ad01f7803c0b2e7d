"""Dropping lines that recur across documents, by their template rather than their exact words.

A template tree leads a line to its leaf by the number of its words and the
first of them.  In a leaf two lines share a template if two thirds of their
words, and no fewer than four, are equal place by place; all others are
variable fields, and so are numbers anywhere.  The first document that uses a
template keeps its line.

Lines with that many equal words agree in one of a few short stretches, one
more than there may be variable fields.  Most stretches occur once, so blocks of
documents first exchange the stretches' hashes alone.  Only lines with a
stretch in common then meet, each different line once, and are compared word by
word.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.text import keep_freed_memory, packed, unpacked

MIN_EQUAL = 4
# Documents that share a line of fewer than MIN_EQUAL words before it counts as recurring.
SHORT_LINE_DOCS = 3
BLOCK_BYTES = 2 << 20  # text in a block: its arrays stay small enough to be reused and cached
PIECE_BYTES = 128 << 10  # text cut into words at once
SHARD_BLOCKS = 4  # blocks for each shard of the hash range
_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(b" \t\n\r\v\f"))
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_LETTER = np.isin(_BYTES | 32, range(ord("a"), ord("z") + 1)) & (_BYTES < 128) | (_BYTES >= 128)
_SIGN = _LETTER | _DIGIT
_VALUE = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64)  # what each byte adds to a hash
_BASE = 0x9E3779B97F4A7C15


def _mixed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def most_variable(size: np.ndarray) -> np.ndarray:
    """How many words may differ between lines of ``size`` words that share a template."""
    return np.minimum(size // 3, size - MIN_EQUAL)


@dataclass
class TemplateLines:
    """The lines of some texts that have words, with numbers masked and signs between words left out."""

    text: np.ndarray
    start: np.ndarray  # where its words start in ``words``
    size: np.ndarray
    words: np.ndarray  # hashes
    whole: np.ndarray  # hash of all words
    band_line: np.ndarray
    band: np.ndarray  # hash of each stretch, with leaf and place
    data: bytes
    ends: np.ndarray  # where each line starts and ends in ``data``

    def as_written(self, line: int) -> bytes:
        return self.data[self.ends[0, line] : self.ends[1, line]]


def _powers(base: int, most: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(most, base, np.uint64)))


def _words(data: np.ndarray, ends: np.ndarray, powers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and line of every word in UTF-8 text whose lines stop at ``ends``, each run of digits taken as one 0."""
    line = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, prepend=-1))
    digit = _DIGIT.take(data)
    if digit.any():
        # Short lines without letters are figures of a table, not numbered headings, and keep their digits.
        space = _SPACE.take(data)
        tokens = np.bincount(line[1:][~space[1:] & space[:-1]], minlength=len(ends)) + (np.arange(len(ends)) == 0) * ~space[0]
        figures = ~np.logical_or.reduceat(_LETTER.take(data), np.append(0, ends[:-1] + 1)) & (tokens < MIN_EQUAL)
        if figures.any():
            digit &= ~figures[line]
        kept = ~digit
        kept[0] = True
        kept[1:] |= ~digit[:-1]
        data, line = np.where(digit, np.uint8(ord("0")), data)[kept], line[kept]
    space = _SPACE.take(data)
    edge = np.flatnonzero(np.diff(space, prepend=True))  # the text ends with a line feed, so starts and ends take turns
    start, end = edge[::2], edge[1::2]
    sums = np.cumsum(_VALUE.take(data) * powers[0][: len(data)], dtype=np.uint64)
    sums = np.append(sums, np.uint64(0))  # before the first byte
    # Dividing by the power of the word's place makes its hash the same everywhere.
    hashes = _mixed((sums[end - 1] - sums[start - 1]) * powers[1][start])
    worded = np.logical_or.reduceat(_SIGN.take(data), edge)[::2] if len(edge) else np.zeros(0, bool)
    return hashes[worded], line[start[worded]].astype(np.int64)


def template_lines(texts: list[bytes]) -> TemplateLines:
    keep_freed_memory()
    # Small pieces keep the arrays in the cache; a longer text is a piece of its own.
    pieces: list[list[bytes]] = [[]]
    for text in texts:
        if pieces[-1] and sum(map(len, pieces[-1])) + len(text) > PIECE_BYTES:
            pieces.append([])
        pieces[-1].append(text + b"\n")
    joined = [b"".join(piece) for piece in pieces]
    powers = tuple(_powers(base, max(map(len, joined))) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    found, breaks, before = [], [], 0
    for piece in joined:
        data = np.frombuffer(piece, np.uint8)
        ends = np.flatnonzero(data == ord("\n"))
        words, of = _words(data, ends, powers)
        found.append((words, of + sum(map(len, breaks))))
        breaks.append(ends + before)
        before += len(piece)
    (words, of), breaks = (np.concatenate(x) for x in zip(*found)), np.concatenate(breaks)
    count = np.array([text.count(b"\n") + 1 for text in texts], np.int64)
    size = np.bincount(of, minlength=len(breaks))
    held = np.flatnonzero(size)
    size = size[held]
    text = np.repeat(np.arange(len(texts)), count)
    start = np.cumsum(size) - size
    place = (np.arange(len(words)) - np.repeat(start, size)).astype(np.uint64)
    # Sums up to each word: the difference of two is the hash of what stands between them.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(words + _mixed(place)), dtype=np.uint64)])
    whole = _mixed(sums[start + size] - sums[start] + size.astype(np.uint64))
    leaf = _mixed(words[start] + size.astype(np.uint64)) if len(start) else whole
    bands = np.where(size >= MIN_EQUAL, most_variable(size) + 1, 0)
    of = np.repeat(np.arange(len(size)), bands)
    turn = np.arange(len(of)) - np.repeat(np.cumsum(bands) - bands, bands)
    # The first word is the same in the whole leaf, so the stretches share out the others.
    first, end = (1 + (size[of] - 1) * k // bands[of] for k in (turn, turn + 1))
    band = _mixed(sums[start[of] + end] - sums[start[of] + first] + leaf[of] + turn.astype(np.uint64))
    return TemplateLines(text[held], start, size, words, whole, of, band, b"".join(joined), np.stack([np.append(-1, breaks[:-1])[: len(breaks)] + 1, breaks])[:, held])


def _distinct(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, where each one's first document has it, and how many documents do."""
    by = np.lexsort((docs, keys))
    new = np.append(True, keys[by][1:] != keys[by][:-1])[: len(by)]
    other = new | np.append(True, docs[by][1:] != docs[by][:-1])[: len(by)]
    first = by[new]
    return keys[first], first, np.bincount(np.cumsum(new)[other] - 1, minlength=len(first)).astype(np.int64)


def _named(lines: TemplateLines, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct stretches of the lines ``first``, and 32 bits of the line that has each; -1 for several lines."""
    once = np.zeros(len(lines.size), bool)
    once[first] = True
    held = once[lines.band_line]
    band, place, times = np.unique(lines.band[held], return_index=True, return_counts=True)
    line = (lines.whole[lines.band_line[held][place]] >> np.uint64(32)).astype(np.int64)
    return band, np.where(times > 1, -1, line)


def _places(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``size`` of them, one range after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def similar_lines(stretch: np.ndarray, doc: np.ndarray, words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Mask of the lines that share a template with a line of an earlier document in the same stretch.

    ``words`` are those of all lines, ``size`` of each; lines of one stretch are equally long.
    """
    found, start = np.zeros(len(stretch), bool), np.cumsum(size) - size
    rows = np.lexsort((doc, stretch))
    while len(rows):
        new = np.append(True, stretch[rows][1:] != stretch[rows][:-1])
        first, later = rows[new][np.cumsum(new) - 1][~new], rows[~new]
        if not len(later):
            break
        # Each stretch's earliest line meets all later ones; those that differ from it go on among themselves.
        differ = words[_places(start[later], size[later])] != words[_places(start[first], size[first])]
        count = np.add.reduceat(differ, np.cumsum(size[later]) - size[later], dtype=np.int64)
        same = (count <= most_variable(size[later])) & (doc[later] > doc[first])
        found[later[same]] = True
        rows = later[~same]
    return found


def drop_recurring_lines(docs: DataFrame, short_line_docs: int = SHORT_LINE_DOCS) -> DataFrame:
    """``docs`` with their own columns, each recurring line left in its first document only.

    "First" is the smallest doc_id.  A line of one to three words has to be
    equal but for its numbers, and recurs if ``short_line_docs`` documents share
    it.  A document can end up empty when earlier ones hold all it says.  Every
    row stays: null texts stay null, repeated rows are treated alike, and rows
    without an id are unchanged.  ``n_chars``, where present, follows the text.
    """
    blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    # The rows are shuffled once; all steps read them from there.
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"), F.struct("*").alias("row"))
    shards = blocks // SHARD_BLOCKS + 1
    edges = np.array([(shard << 64) // shards for shard in range(1, shards)], np.uint64)

    def read(block: pa.Table) -> tuple[np.ndarray, TemplateLines]:
        rows = pa.chunked_array(block.column("row")).combine_chunks()
        known = rows.field("doc_id").is_valid().to_numpy(zero_copy_only=False)
        texts = [(text or b"") if own else b"" for text, own in zip(rows.field("text").cast(pa.binary()).to_pylist(), known)]
        return rows.field("doc_id").fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), template_lines(texts)

    def name(block: pa.Table) -> pa.Table:
        ids, lines = read(block)
        doc = ids[lines.text]
        whole, first, shared = _distinct(lines.whole, doc)
        band, kind = _named(lines, first)
        cuts = lambda keys: [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
        at, to = cuts(whole), cuts(band)
        held = [k for k in range(shards) if at[k] < at[k + 1] or to[k] < to[k + 1]]
        part = lambda values, bounds: pa.array([packed(values[bounds[k] : bounds[k + 1]]) for k in held], pa.binary())
        columns = [part(whole, at), part(doc[first], at), part(shared, at), part(band, to), part(kind, to)]
        return pa.table([pa.array([block.column("block")[0].as_py()] * len(held), pa.int64()), pa.array(held, pa.int64()), *columns], names)

    def meet(shard: pa.Table) -> pa.Table:
        keep_freed_memory()
        whole, doc, shared, band, kind = ([unpacked(x.as_buffer()) for x in shard.column(c)] for c in names[2:])
        back = lambda parts, values: pa.array([packed(x) for x in np.split(values, np.cumsum([len(part) for part in parts])[:-1])], pa.binary())
        _, place = np.unique(np.concatenate(whole), return_inverse=True)
        first = np.full(place.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, place, np.concatenate(doc))
        total = np.bincount(place, np.concatenate(shared)).astype(np.int64)
        _, met = np.unique(np.concatenate(band), return_inverse=True)
        kind, least, most = np.concatenate(kind), np.full(met.max(initial=-1) + 1, np.iinfo(np.int64).max), np.full(met.max(initial=-1) + 1, -1)
        np.minimum.at(least, met, kind)
        np.maximum.at(most, met, kind)
        often = ((least < most) | (least < 0)).astype(np.int64)  # different lines have the stretch
        columns = [back(whole, first[place]), back(whole, total[place]), back(band, often[met])]
        return pa.table([shard.column("block"), shard.column("shard"), *columns], ["block", "shard", "first", "docs", "often"])

    def choose(block: pa.Table, answers: pa.Table) -> pa.Table:
        ids, lines = read(block)
        answers = answers.sort_by("shard")
        answer = lambda c: np.concatenate([np.empty(0, np.int64), *[unpacked(x.as_buffer()) for x in answers.column(c)]])
        doc = ids[lines.text]
        place = np.unique(lines.whole, return_inverse=True)[1]
        first, shared = answer("first")[place], answer("docs")[place]
        gone = (doc > first) & ((lines.size >= MIN_EQUAL) | (shared >= short_line_docs))
        # Only the first document's line stands for its equals elsewhere.
        held = np.flatnonzero((doc == first)[lines.band_line])
        band = _named(lines, _distinct(lines.whole, doc)[1])[0]
        held = held[answer("often")[np.searchsorted(band, lines.band[held])] > 0]
        rows = np.concatenate([np.flatnonzero(gone), lines.band_line[held]])
        each, back = np.unique(rows, return_inverse=True)
        line = np.fromiter((xxhash.xxh64_intdigest(lines.as_written(k)) for k in each), np.uint64, len(each)).view(np.int64)[back]
        stretch = np.concatenate([line[: gone.sum()], lines.band[held].view(np.int64)])
        # 16 bits of each word tell different ones apart well enough for a share; lines that are dropped already need none.
        size = np.append(np.zeros(gone.sum(), np.int64), lines.size[lines.band_line[held]])
        ends = np.cumsum(size)
        flat = lines.words[_places(lines.start[rows], size)].astype(np.uint16)
        words = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.append(0, 2 * ends).astype(np.int32)), pa.py_buffer(flat)])
        number_of = pa.array(np.full(len(rows), block.column("block")[0].as_py() if len(block) else 0))
        return pa.table([number_of, pa.array(stretch), pa.array(doc[rows]), pa.array(line), words], ["block", "stretch", "doc_id", "line", "words"])

    def compare(bucket: pa.Table) -> pa.Table:
        keep_freed_memory()
        gone = pc.binary_length(bucket.column("words")).to_numpy() == 0
        met = np.flatnonzero(~gone)
        rows = bucket.take(pa.array(met))
        words = np.frombuffer(b"".join(rows.column("words").to_pylist()), np.uint16)
        size = pc.binary_length(rows.column("words")).to_numpy().astype(np.int64) // 2
        gone[met] = similar_lines(rows.column("stretch").to_numpy(), rows.column("doc_id").to_numpy(), words, size)
        return bucket.filter(pa.array(gone)).select(["block", "doc_id", "line"])

    def drop(block: pa.Table, lines: pa.Table) -> pa.Table:
        rows = pa.chunked_array(block.column("row")).combine_chunks()
        gone = defaultdict(set)
        for doc, line in zip(lines.column("doc_id").to_pylist(), lines.column("line").to_numpy().view(np.uint64).tolist()):
            gone[doc].add(line)
        texts = rows.field("text").to_pylist()
        for k, doc in enumerate(rows.field("doc_id").to_pylist()):
            if texts[k] and doc in gone:
                texts[k] = "\n".join(line for line in texts[k].split("\n") if xxhash.xxh64_intdigest(line.encode()) not in gone[doc])
        changed = {"text": texts, "n_chars": [None if text is None else len(text) for text in texts]}
        fields = list(rows.type)
        return pa.table([pa.array(changed[f.name], f.type) if f.name in changed else rows.field(f.name) for f in fields], [f.name for f in fields])

    names = ["block", "shard", "whole", "doc", "shared", "band", "kind"]
    named = dealt.groupBy("block").applyInArrow(name, "block long, shard long, whole binary, doc binary, shared binary, band binary, kind binary")
    answers = named.groupBy("shard").applyInArrow(meet, "block long, shard long, first binary, docs binary, often binary")
    chosen = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        choose, "block long, stretch long, doc_id long, line long, words binary"
    )
    found = chosen.groupBy(F.pmod("stretch", F.lit(shards))).applyInArrow(compare, "block long, doc_id long, line long")
    return dealt.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(drop, docs.schema)
