"""Scoring texts with an n-gram language model learned from the corpus itself.

The model grows with the corpus and fits no machine, so each block of documents
gets the part that its own texts ask for.  A block names its distinct n-grams
by hash, with their counts; shards of the hash range add the counts up and
answer in the same order.  No n-gram crosses the network more than once for
each block, however common it is.

In the block the counts become a trie.  Level k holds the seen k-grams below
their context: rising pointers to each context's words, the words themselves as
a rising sequence that goes on from context to context, and smoothed
probabilities in 16 bits.  A word is looked up as the next number from its
context's start on.  An unseen n-gram falls back to the next shorter one.
"""

from __future__ import annotations

import mmap
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.llm.elias_fano import RisingNumbers
from dockwise.llm.text import keep_freed_memory, packed, unpacked, whole_text

ORDER = 2
PRIOR = 100.0  # occurrences that the shorter n-gram's probability counts for
BLOCK_BYTES = 2 << 20  # text in a block: its arrays stay small enough to be reused and cached
SHARD_BLOCKS = 4  # blocks for each shard of counts
_END = xxhash.xxh64_intdigest(b"\n")  # stands for the end of a text; no word holds a line feed
_LOWEST = -24.0  # log10 of the smallest probability that 16 bits tell apart


@dataclass
class BlockGrams:
    """The n-grams of a block of texts: ``grams`` has a row for each order, with each token's place in ``keys``, or -1."""

    words: np.ndarray  # number of each token's word in the block; texts end with an end token
    text: np.ndarray
    keys: np.ndarray  # hashes of the distinct n-grams, rising; odd for single words
    grams: np.ndarray


def block_grams(texts: list[bytes], order: int) -> BlockGrams:
    keep_freed_memory()
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[b"\n"]
    split = [text.lower().split() + [b"\n"] for text in texts]
    size = np.array([len(words) for words in split], np.int64)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, size.sum())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
    place = np.arange(len(words)) - np.repeat(np.cumsum(size) - size, size)
    keys, found = np.unique(hashes | np.uint64(1), return_inverse=True)
    grams = [found[words]]
    gram, hashes = hashes[words] | np.uint64(1), hashes[words]
    for k in range(1, order):
        # The hash of the n-gram that ends a word earlier, mixed with the word's own.
        before = np.roll(gram, 1) * np.uint64(0x9E3779B97F4A7C15)
        gram = ((before ^ (before >> np.uint64(32))) + hashes) * np.uint64(0xD6E8FEB86659FD93)
        gram = (gram ^ (gram >> np.uint64(32))) & ~np.uint64(1)
        more, found = np.unique(gram[place >= k], return_inverse=True)
        grams.append(np.full(len(words), -1))
        grams[k][place >= k] = found + len(keys)
        keys = np.concatenate([keys, more])
    order_of = np.argsort(keys, kind="stable")  # merges the rising parts
    place_of = np.full(len(keys) + 1, -1)  # the last one is for tokens without such an n-gram
    place_of[order_of] = np.arange(len(keys))
    return BlockGrams(words, np.repeat(np.arange(len(texts)), size), keys[order_of], place_of[np.stack(grams)])


def _mapped(arrays: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The arrays side by side in one memory map, which the system takes back as soon as it is dropped."""
    sizes = [-(-array.nbytes // 8) * 8 for array in arrays.values()]
    memory, at, mapped = mmap.mmap(-1, max(8, sum(sizes))), 0, {}
    for (name, array), size in zip(arrays.items(), sizes):
        mapped[name] = np.frombuffer(memory, array.dtype, len(array), at)
        mapped[name][:] = array
        at += size
    return mapped


def _coded(logs: np.ndarray) -> np.ndarray:
    """Base-10 logarithms from ``_LOWEST`` to 0 in 16 bits."""
    return np.rint(np.clip(logs / _LOWEST, 0, 1) * 65535).astype(np.uint16)


class _Level:
    """N-grams of one order: for each context the words that follow it, with their probabilities and fallback weights."""

    def __init__(self, contexts: int, context: np.ndarray, word: np.ndarray, chance: np.ndarray, fallback: np.ndarray):
        """The n-grams come sorted by context, then word."""
        starts = np.searchsorted(context, np.arange(contexts + 1))
        ends = np.append(0, np.where(np.diff(starts) > 0, word[np.minimum(starts[1:], len(word)) - 1] + 1, 0)) if len(word) else np.zeros(contexts + 1, np.int64)
        self.pointers = RisingNumbers(starts)
        self.words = RisingNumbers(np.cumsum(ends)[context] + word + 1)
        held = {"chance": _coded(chance), "fallback": _coded(fallback)}
        for name, numbers in (("pointers", self.pointers), ("words", self.words)):
            held |= {f"{name}.{part}": array for part, array in numbers.arrays().items()}
        held = _mapped(held)
        self.chance, self.fallback = held["chance"], held["fallback"]
        for name, numbers in (("pointers", self.pointers), ("words", self.words)):
            for part in numbers.arrays():
                setattr(numbers, part, held[f"{name}.{part}"])

    def find(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The number of each n-gram, or -1."""
        if not self.words.count:
            return np.full(len(context), -1)
        asked, back = np.unique(context, return_inverse=True)
        start, end = self.pointers[asked], self.pointers[asked + 1]
        base = np.where(start > 0, self.words[np.maximum(start - 1, 0)], 0)
        place = self.words.find(base[back] + word + 1)
        return np.where(place < end[back], place, -1)


class NgramTrie:
    """The smoothed model of a block's n-grams.  P(word | context) = (count + PRIOR * shorter P) / (context count + PRIOR)."""

    def __init__(self, block: BlockGrams, counts: np.ndarray, tokens: int, vocabulary: int):
        """``counts`` of ``block.keys`` in all training texts, which hold ``tokens`` of ``vocabulary`` different words."""
        order = len(block.grams)
        single = np.zeros(int(block.words.max(initial=0)) + 1, np.int64)
        single[block.words] = counts[block.grams[0]]
        chance = np.log10((single + 1) / (tokens + vocabulary + 1))
        self.single = _mapped({"chance": _coded(chance), "fallback": _coded(np.log10(PRIOR / (single + PRIOR)))})
        self.levels: list[_Level] = []
        known = np.zeros(len(block.keys))  # probability of each n-gram after its context
        known[block.grams[0]] = 10 ** chance[block.words]
        node, nodes = block.words, len(single)
        for k in range(1, order):
            gram, shorter, context = block.grams[k][1:], block.grams[k - 1][1:], block.grams[k - 1][:-1]
            first = np.full(len(block.keys) + 1, -1)  # a token that has the n-gram; the last one is for tokens without any
            first[gram] = np.arange(len(gram))
            first = first[:-1][first[:-1] >= 0]
            known[gram[first]] = (counts[gram[first]] + PRIOR * known[shorter[first]]) / (counts[context[first]] + PRIOR)
            first = first[counts[gram[first]] > 0]
            first = first[np.lexsort((block.words[1:][first], node[:-1][first]))]
            count = counts[gram[first]]
            self.levels.append(_Level(nodes, node[:-1][first], block.words[1:][first], np.log10(known[gram[first]]), np.log10(PRIOR / (count + PRIOR))))
            number = np.full(len(block.keys) + 1, -1)  # the last one is for tokens without such an n-gram
            number[gram[first]] = np.arange(len(first))
            node, nodes = number[block.grams[k]], len(first)

    def score(self, words: np.ndarray, text: np.ndarray) -> np.ndarray:
        """log10 P(word | the words before it in its text) of every token."""
        logs = lambda codes: codes * (_LOWEST / 65535)
        scores = logs(self.single["chance"][words])
        node, fallback = words, logs(self.single["fallback"][words])
        follows = np.append(False, text[1:] == text[:-1])
        for level in self.levels:
            context = np.where(follows, np.roll(node, 1), -1)
            asked = np.flatnonzero(context >= 0)
            # Sorted and without repeats, lookups touch neighbouring memory.
            pairs, back = np.unique(context[asked] * (int(words.max()) + 1) + words[asked], return_inverse=True)
            found = np.full(len(words), -1)
            found[asked] = level.find(*np.divmod(pairs, int(words.max()) + 1))[back]
            seen = found >= 0
            scores = np.where(seen, logs(level.chance[found]) if level.words.count else 0, scores + np.where(context >= 0, np.roll(fallback, 1), 0))
            node, fallback = found, np.where(seen, logs(level.fallback[found]) if level.words.count else 0, 0)
        return scores


def _vocabulary(docs: DataFrame) -> tuple[int, int]:
    """Tokens of the training texts, and how many different ones."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, tokens = set(), batch.num_rows
            for text in batch.column(0).to_pylist():
                own = text.lower().split()
                tokens += len(own)
                words.update(own)
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) | np.uint64(1)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(hashes.view(np.int64), 0)), pa.array(np.append(np.zeros(len(words), np.int64), tokens))], ["word", "tokens"])

    found = docs.where("NOT held_out").select("text").mapInArrow(distinct, "word long, tokens long")
    # The row of word 0 stands for the end of the texts.
    row = found.groupBy("word").agg(F.sum("tokens").alias("tokens")).agg(F.sum("tokens"), F.count("*")).first()
    return row[0] or 0, row[1]


def score_texts(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """log10 probability of every whole text of ``docs`` (doc_id, text) under a model of the texts that are not ``held_out``.

    A-Z count as lower case; every text ends with an end token.  Returns
    doc_id, held_out, n_tokens, n_known (tokens that the training texts have),
    train_tokens, base_score (single words, one added to every count) and score
    (the n-gram model's).  Null and empty texts are an end token only, a null
    ``held_out`` means false, repeated rows are scored and learned from each,
    and an empty table gives an empty result.
    """
    rows = docs.select("doc_id", whole_text().cast("binary").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    tokens, vocabulary = _vocabulary(rows)
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    shards = blocks // SHARD_BLOCKS + 1
    edges = np.array([(shard << 64) // shards for shard in range(1, shards)], np.uint64)

    def count(block: pa.Table) -> pa.Table:
        grams = block_grams(block.column("text").to_pylist(), order)
        learned = ~np.array(block.column("held_out").to_pylist(), bool)[grams.text]
        places = np.where(learned, grams.grams, -1) + 1
        counts = np.bincount(places.ravel(), minlength=len(grams.keys) + 1)[1:]
        bounds = [0, *np.searchsorted(grams.keys, edges).tolist(), len(grams.keys)]
        held = [k for k in range(shards) if bounds[k] < bounds[k + 1]]
        part = lambda values: pa.array([packed(values[bounds[k] : bounds[k + 1]]) for k in held], pa.binary())
        number = block.column("block")[0].as_py()
        return pa.table([pa.array([number] * len(held)), pa.array(held, pa.int64()), part(grams.keys), part(counts)], ["block", "shard", "keys", "counts"])

    def add_up(shard: pa.Table) -> pa.Table:
        keep_freed_memory()
        keys = np.concatenate([unpacked(x.as_buffer(), np.uint64) for x in shard.column("keys")])
        counts = np.concatenate([unpacked(x.as_buffer()) for x in shard.column("counts")])
        distinct, place = np.unique(keys, return_inverse=True)
        total = np.bincount(place, counts, len(distinct)).astype(np.int64)[place]
        ends = np.cumsum([len(x.as_buffer()) // 8 for x in shard.column("keys")])
        answers = pa.array([packed(part) for part in np.split(total, ends[:-1])], pa.binary())
        return pa.table([shard.column("block"), shard.column("shard"), answers], ["block", "shard", "counts"])

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        grams = block_grams(block.column("text").to_pylist(), order)
        counts = np.concatenate([unpacked(x.as_buffer()) for x in answers.sort_by("shard").column("counts")])
        known = counts[grams.grams[0]]
        scores = NgramTrie(grams, counts, tokens, vocabulary).score(grams.words, grams.text)
        by_text = lambda values: np.bincount(grams.text, values, len(block))
        base = by_text(np.log10((known + 1) / (tokens + vocabulary + 1)))
        sums = [by_text(None).astype(np.int64), by_text(known > 0).astype(np.int64), np.full(len(block), tokens), base, by_text(scores)]
        names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table([block.column("doc_id"), block.column("held_out"), *map(pa.array, sums)], names)

    counted = dealt.groupBy("block").applyInArrow(count, "block long, shard long, keys binary, counts binary")
    answers = counted.groupBy("shard").applyInArrow(add_up, "block long, shard long, counts binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
