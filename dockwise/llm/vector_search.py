"""Approximate nearest neighbours by multi-index hashing.

A rotation learned on a sample turns vectors into 64-bit codes in which near
vectors differ in few bits.  Codes are cut into eight substrings, each with an
index of its own.  Two codes within r bits agree in some substring up to r / 8
bits, so probing every index that far finds every code within the radius; the
candidates are then ranked by their true distance.

The index lies in blocks of bounded size and so do the queries; every block of
queries visits every block of the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUBSTRINGS = 8
BITS = 8 * SUBSTRINGS
FIT_VECTORS = 8_000
INDEX_BLOCK = 8_192
QUERY_BLOCK = 512
_BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class BinaryCodes:
    """Codes from the signs of rotated vectors, with the search radius that suits them."""

    def __init__(self, sample: np.ndarray, neighbours: int, rounds: int = 30, share: float = 0.98):
        """Learn from ``sample``; the radius finds ``share`` of the sample's own nearest neighbours."""
        self.mean = sample.mean(axis=0)
        centred = sample - self.mean
        random = np.random.default_rng(0)
        # Principal axes first; vectors of fewer dimensions than bits are spread over more random directions.
        axes = np.linalg.svd(centred, full_matrices=False)[2][:BITS]
        spread = np.linalg.qr(random.normal(size=(BITS, BITS)))[0][: len(axes)]
        self.rotation = axes.T @ spread
        if len(axes) == BITS:  # turn the axes until the signs lose as little as possible
            turned, turn = centred @ axes.T, spread
            for _ in range(rounds):
                left, _, right = np.linalg.svd(np.sign(turned @ turn).T @ turned)
                turn = (left @ right).T
            self.rotation = axes.T @ turn
        codes = self(sample)
        asking = random.permutation(len(sample))[:300]
        bits = []
        for k in asking:
            away = ((sample - sample[k]) ** 2).sum(axis=1)
            away[k] = np.inf
            near = np.argsort(away)[: min(neighbours, len(sample) - 1)]
            bits.append(np.bitwise_count(codes[near] ^ codes[k]).sum(axis=1))
        found = np.concatenate([[0], *bits])
        self.radius = int(np.ceil(np.quantile(found, share)))

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """The codes of ``vectors``, a row of bytes each."""
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def search_block(
    codes: np.ndarray, vectors: np.ndarray, ids: np.ndarray, code: np.ndarray, vector: np.ndarray, own: int, count: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` nearest of a block to one query, as (ids, distances); ``codes`` has a row for each substring.

    If the radius holds too few, it grows until there are enough or the block is through.
    """
    usable = ids != own
    wanted = min(count, int(usable.sum()))
    while True:
        near = _BYTE_DISTANCE[code] <= radius // SUBSTRINGS  # the values to probe in each index
        reached = near[0][codes[0]]
        for substring in range(1, SUBSTRINGS):
            reached |= near[substring][codes[substring]]
        places = np.flatnonzero(reached & usable)
        places = places[np.bitwise_count(codes[:, places] ^ code[:, None]).sum(axis=0) <= radius]
        if len(places) >= wanted:
            break
        radius += SUBSTRINGS
    distance = np.sqrt(((vectors[places].astype(float) - vector.astype(float)) ** 2).sum(axis=1))
    best = np.lexsort((ids[places], distance))[:count]
    return ids[places][best], distance[best]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without rows that are null, zero or hold null or non-finite components.

    Vectors of another length than most have no distance to the others and are left out too.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0)
    )
    usual = sound.agg(F.mode(F.size("embedding"), True)).first()[0]
    return sound.where(F.size("embedding") == (usual or 0))


def fitting_sample(sound: DataFrame) -> DataFrame:
    """One row with up to 8,000 of the vectors, drawn by a hash of their ids.

    The list is put together in a task, so the driver gets only the vectors
    drawn, not as many from every partition.
    """
    drawn = sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS)
    return drawn.agg(F.collect_list("embedding").alias("vectors"))


def _in_blocks(vectors: DataFrame, block: Column, codes) -> DataFrame:
    """One row for each block with the ids, codes and vectors of its members, packed as bytes."""
    packed = vectors.select("vec_id", "embedding", block.alias("block"), F.xxhash64("embedding").alias("order"))

    def pack(members: pa.Table) -> pa.Table:
        # Rows that repeat an id lie in the same block; one of them stands for all.
        members = members.sort_by([("vec_id", "ascending"), ("order", "ascending")])
        members = members.take(pa.array(np.unique(members.column("vec_id").to_numpy(), return_index=True)[1]))
        ids = members.column("vec_id").to_numpy()
        matrix = np.array(members.column("embedding").to_pylist(), members.schema.field("embedding").type.value_type.to_pandas_dtype())
        columns = {"block": [members.column("block")[0].as_py()], "ids": [ids.tobytes()], "codes": [codes(matrix).tobytes()]}
        return pa.table(columns | {"vectors": [matrix.astype(float).tobytes()]}, pa.schema(
            [("block", pa.int64()), ("ids", pa.binary()), ("codes", pa.binary()), ("vectors", pa.binary())]
        ))

    return packed.groupBy("block").applyInArrow(pack, "block long, ids binary, codes binary, vectors binary")


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """The ``count`` nearest rows of every query row: query_id, rank (from 1), vec_id, score (Euclidean distance).

    ``vectors`` has vec_id and embedding; a row is no neighbour of itself.
    Ties go to the smaller vec_id, and a query has fewer neighbours only if
    there are no more rows.  Rows that repeat an id count once.  The codes are fitted on at most 8,000 vectors.
    """
    sound = usable_vectors(vectors)
    total = sound.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if total < 2:
        return vectors.sparkSession.createDataFrame([], schema)
    codes = BinaryCodes(np.array(fitting_sample(sound).first()["vectors"], float), count)
    blocks = -(-total // INDEX_BLOCK)
    queries = sound.where(is_query)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    index = _in_blocks(sound, dealt(blocks), codes)
    asking = _in_blocks(queries, dealt(-(-queries.count() // QUERY_BLOCK) or 1), codes).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        *[F.col(c).alias(f"query_{c}") for c in ("ids", "codes", "vectors")],
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                sides = []
                for side in ("", "query_"):
                    ids = np.frombuffer(pair[f"{side}ids"], np.int64)
                    sides.append((ids, np.frombuffer(pair[f"{side}codes"], np.uint8).reshape(len(ids), -1), np.frombuffer(pair[f"{side}vectors"]).reshape(len(ids), -1)))
                (ids, held, matrix), asked = sides
                by_substring = np.ascontiguousarray(held.T)
                found = [(own, *search_block(by_substring, matrix, ids, code, vector, own, count, codes.radius)) for own, code, vector in zip(*asked)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(asked[0], [len(near) for _, near, _ in found])),
                        pa.array(np.concatenate([near for _, near, _ in found])),
                        pa.array(np.concatenate([far for _, _, far in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    pairs = index.join(asking, "block").drop("block")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        pairs.mapInArrow(search, "query_id long, vec_id long, score double")
        .withColumn("rank", rank)
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
