"""Encoding texts into SentencePiece pieces, with the N best segmentations, and decoding them.

No piece runs across the start of a word, so a text is segmented word by word.
For each new word a forward Viterbi pass over the lattice of pieces finds the
best score of every prefix.  Those scores tell a backward A* search exactly
what is still to come, so it meets the segmentations best first.
"""

from __future__ import annotations

import heapq
import math
import re
import struct
from collections.abc import Callable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from dockwise.llm.text import whole_text

_WORDS = re.compile(" +[^ \n]*|\n[^ \n]*")
_LONGEST_CACHED = 64
_CACHE_ROOM = 400_000
_UNKNOWN_PENALTY = 10.0
_NORMAL, _BYTE = 1, 6


class PieceLattice:
    """The pieces of a SentencePiece model with byte fallback, and searches over them.

    Unigram models bring log-probabilities.  The scores of BPE models are only
    merge ranks; a piece of rank r then weighs -log(r), as word frequencies
    fall with their rank.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        ranked = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self.pieces: dict[str, tuple[int, float]] = {}
        self.bytes_of: list[bytes] = []
        self.id_of_byte: dict[int, int] = {}
        for number, piece in enumerate(proto.pieces):
            text = piece.piece.replace("▁", " ")
            if piece.type == _BYTE:
                self.id_of_byte[int(piece.piece[3:5], 16)] = number
                self.bytes_of.append(bytes([int(piece.piece[3:5], 16)]))
            elif piece.type == _NORMAL:
                if " " in text.lstrip(" "):
                    raise ValueError("a piece of the model runs across words")
                score = -math.log(len(self.pieces) + 2) if ranked else piece.score
                self.pieces[text] = (number, score)
                self.bytes_of.append(text.encode())
            else:
                self.bytes_of.append(b"")
        if len(self.id_of_byte) < 256:
            raise ValueError("the model cannot spell unknown characters in bytes")
        self.joined = {text[k : k + 2] for text in self.pieces for k in range(len(text) - 1)}
        self.unknown = min(score for _, score in self.pieces.values()) - _UNKNOWN_PENALTY
        # Finds every piece inside a word in one pass: (length, score, ids).
        self.matcher = ahocorasick.Automaton()
        for text, (number, score) in self.pieces.items():
            self.matcher.add_word(text, (len(text), score, (number,)))
        self.alphabet = set().union(*self.pieces)
        for char in self.alphabet - self.pieces.keys():
            self.matcher.add_word(char, (1, self.unknown, self.spelled(char)))
        self.matcher.make_automaton()

    def spelled(self, char: str) -> tuple[int, ...]:
        """The byte pieces of a character that is no piece itself."""
        return tuple(self.id_of_byte[b] for b in char.encode("utf-8", "replace"))

    def cut(self, word: str) -> list[str]:
        """``word`` cut between characters that no piece holds side by side, such as before a comma."""
        joined = self.joined
        places = [k for k in range(1, len(word)) if word[k - 1 : k + 1] not in joined]
        return [word[a:b] for a, b in zip([0, *places], [*places, len(word)])] if places else [word]

    def segment(self, part: str, n_best: int) -> tuple[tuple[float, bytes], ...]:
        """Up to ``n_best`` segmentations of a part that :meth:`cut` gives, as (score, piece ids in 32 bits each), best first."""
        if part[0] not in self.alphabet:  # then it stands alone
            ids = self.spelled(part)
            return ((self.unknown, struct.pack(f"={len(ids)}i", *ids)),)
        end = len(part) - 1
        best = [-math.inf] * len(part) + [0.0]  # of the prefix up to each character; the last entry, number -1, is the empty one
        ending: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in part]  # the pieces that end with each character
        for last, piece in self.matcher.iter(part):  # in the order of their ends
            ending[last].append(piece)
            total = best[last - piece[0]] + piece[1]
            if total > best[last]:
                best[last] = total
        found, count = [], 0
        visits = [0] * len(part)
        # (minus the best total through this place, tie-breaker, place, score from here to the end, pieces from here on)
        waiting = [(-best[end], 0, end, 0.0, ())]
        while waiting and len(found) < n_best:
            _, _, place, score, pieces = heapq.heappop(waiting)
            while place >= 0:
                visits[place] += 1
                if visits[place] > n_best:  # better ways from here to the end are known already
                    break
                ahead = None  # the piece that keeps the total: it would come off the heap next, so it is followed at once
                for piece in ending[place]:
                    through = best[place - piece[0]] + piece[1]
                    if through == best[place] and not ahead:
                        ahead = piece
                    else:
                        count += 1
                        heapq.heappush(waiting, (-through - score, count, place - piece[0], score + piece[1], (piece[2], pieces)))
                place, score, pieces = place - ahead[0], score + ahead[1], (ahead[2], pieces)
            else:
                ids = []
                while pieces:
                    ids += pieces[0]
                    pieces = pieces[1]
                found.append((score, struct.pack(f"={len(ids)}i", *ids)))
        return tuple(found)

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text that the pieces spell; the space that encoding puts in front is taken off."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


class _Kept(dict):
    """Results of ``find`` by its argument, computed on first use and kept while there is room."""

    def __init__(self, find: Callable[[str], tuple]):
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> tuple:
        found = self.find(word)
        if len(word) <= _LONGEST_CACHED and len(self) < _CACHE_ROOM:  # frequent words come early and stay
            self[word] = found
        return found


class TextSegmenter:
    """N-best segmentations of whole texts; words and the parts they share are searched once."""

    def __init__(self, lattice: PieceLattice, n_best: int):
        self.lattice, self.n_best = lattice, n_best
        self.parts = _Kept(lambda part: lattice.segment(part, n_best))
        self.words = _Kept(self._word)

    def _word(self, word: str) -> tuple[float, bytes, float, tuple[tuple[float, bytes], ...]]:
        """Score and ids of the best segmentation, what the second best loses, and all but the best."""
        first, *rest = self.lattice.cut(word)
        choices = self.parts[first]
        for part in rest:
            both = [(score + more, ids + tail) for score, ids in choices for more, tail in self.parts[part]]
            both.sort(key=itemgetter(0), reverse=True)
            choices = tuple(both[: self.n_best])
        score, ids = choices[0]
        return score, ids, score - choices[1][0] if len(choices) > 1 else math.inf, choices[1:]

    def __call__(self, text: str) -> list[tuple[float, np.ndarray]]:
        """Up to ``n_best`` segmentations as (score, piece ids), best first."""
        found = _WORDS.findall(" " + text) if text else []
        if max(map(len, found), default=0) > _LONGEST_CACHED:  # the parts of long words stand for themselves
            found = [part for word in found for part in (self.lattice.cut(word) if len(word) > _LONGEST_CACHED else [word])]
        words = list(map(self.words.__getitem__, found))
        score = math.fsum(map(itemgetter(0), words))
        best = list(map(itemgetter(1), words))
        results = [(score, np.frombuffer(b"".join(best), np.int32))]
        if self.n_best == 1:
            return results
        # The n best texts change only the words whose second choice loses least: n - 1 of them are enough.
        losses = np.fromiter(map(itemgetter(2), words), float, len(words))
        changes = [(0.0, ())]
        for k in np.argsort(losses, kind="stable")[: self.n_best - 1]:
            more = [(loss + words[k][0] - other, (*made, (k, ids))) for loss, made in changes for other, ids in words[k][3]]
            changes = heapq.nsmallest(self.n_best, changes + more, key=itemgetter(0))
        for loss, made in changes[1:]:
            changed = best.copy()
            for k, ids in made:
                changed[k] = ids
            results.append((score - loss, np.frombuffer(b"".join(changed), np.int32)))
        return results


def encode(docs: DataFrame, model_path: str, n_best: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``n_best`` best segmentations of every whole text.

    Returns doc_id, choice (1 is the best), score, n_pieces, pieces (ids) and
    exact (decoding gives the text back).  A null or empty text has one
    segmentation without pieces; short texts can have fewer than ``n_best``.
    Repeated rows are encoded each; of the other columns those in ``keep`` are
    returned too.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"model": file.read()})
    names = ["doc_id", "choice", "score", "n_pieces", "pieces", "exact", *keep]

    def segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = shared.value  # one per Python worker, so known words serve all of its tasks
        if "segment" not in worker:
            worker["segment"] = TextSegmenter(PieceLattice(worker["model"]), n_best)
        segment = worker["segment"]
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = batch.slice(part, 500)
                found, counts = [], []
                for doc, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                    choices = segment(text)
                    exact = segment.lattice.decode(choices[0][1].tolist()) == text  # every choice spells the same words
                    found += [(doc, choice, score, ids, exact) for choice, (score, ids) in enumerate(choices, 1)]
                    counts.append(len(choices))
                doc, choice, score, ids, exact = zip(*found)
                lengths = np.array([len(x) for x in ids], np.int32)
                pieces = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(np.concatenate(ids))
                )
                columns = [pa.array(doc, pa.int64()), pa.array(choice, pa.int32()), pa.array(score), pa.array(lengths), pieces, pa.array(exact)]
                of = pa.array(np.repeat(np.arange(len(counts)), counts))
                columns += [column.take(of) for column in rows.columns[2:]]
                yield pa.RecordBatch.from_arrays(columns, names)

    kept = "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in keep)
    return docs.select("doc_id", whole_text().alias("text"), *keep).mapInArrow(
        segmented, f"doc_id long, choice int, score double, n_pieces int, pieces array<int>, exact boolean{kept}"
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, text) of every row of ``encoded`` (doc_id, pieces); null pieces give an empty text."""
    with open(model_path, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast({"model": file.read()})

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(shared.value["model"])
        for batch in batches:
            texts = [lattice.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(spelled, "doc_id long, text string")
