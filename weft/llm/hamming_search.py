"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A vector's code holds the signs of its components after a few learned rotations, each fitted to
lose as little as possible when components are cut down to their signs. Codes are split into
substrings and every substring is an index of its own. If two codes differ in at most ``radius``
bits, then some pair of their substrings differs in at most the ``radius / SUBSTRINGS``-th part of
them; looking up all substring values that close in every index therefore finds every code within
the radius, without exception. What is found is compared bit by bit, and the original vectors of
codes within the radius decide the order.

Vectors of different lengths are made comparable by one more component, which lifts all of them to
the greatest length, so that the smallest angle is the largest inner product.

Rotations and radius are fitted on at most ``SAMPLE_ROWS`` vectors; every vector is indexed. Queries
are taken in blocks that every task receives; indexed vectors are read in place, never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weft.llm.common import staged

BITS = 256
SUBSTRINGS = 16
SAMPLE_ROWS = 10_000
SAMPLE_QUERIES = 500
ROUNDS = 30
QUERY_BLOCK = 16_384
ROWS_AT_ONCE = 2048
QUERIES_AT_ONCE = 128


def sign_rotation(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A rotation fitted so that turned ``vectors`` lie close to their own signs."""
    size = vectors.shape[1]
    rotation, _ = np.linalg.qr(np.random.default_rng([7, seed]).standard_normal((size, size)))
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(vectors.T @ np.sign(vectors @ rotation))
        rotation = left @ right
    return rotation


@dataclass(frozen=True)
class Coder:
    """Turns vectors into codes. ``longest`` is the greatest length of any indexed vector."""

    directions: np.ndarray
    longest: float
    radius: int = 0

    def codes(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """One row of 16-bit substrings per vector."""
        rest = np.maximum(self.longest ** 2 - np.einsum("ij,ij->i", vectors, vectors), 0) * (not queries)
        turned = np.column_stack([vectors, np.sqrt(rest)]) @ self.directions
        return np.packbits(turned > 0, axis=1).view(np.uint16)


def fit_coder(sample: np.ndarray, longest: float, k: int, coverage: float) -> Coder:
    """Learn the rotations, and the radius that holds the share ``coverage`` of the ``k`` true
    neighbours of some sampled vectors. In the whole table neighbours lie closer, never farther."""
    rest = np.sqrt(np.maximum(longest ** 2 - np.einsum("ij,ij->i", sample, sample), 0))
    lifted = np.column_stack([sample, rest]) / longest
    turns = -(-BITS // lifted.shape[1])
    coder = Coder(np.concatenate([sign_rotation(lifted, i) for i in range(turns)], axis=1)[:, :BITS], longest)
    queries = sample[:SAMPLE_QUERIES]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
    differ = coder.codes(queries, queries=True)[:, None] ^ coder.codes(sample)[near]
    distances = np.bitwise_count(differ).sum(axis=2, dtype=np.int64)
    return replace(coder, radius=int(np.quantile(distances, coverage, method="higher")) if distances.size else BITS)


def within_radius(queries: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All (query, row) pairs of codes that differ in at most ``radius`` bits, found through the
    substring indexes."""
    share, extra = divmod(radius, SUBSTRINGS)
    found = np.zeros((len(queries), len(codes)), bool)
    for i in range(SUBSTRINGS):
        # If no substring up to the ``extra``-th differs in ``share`` bits or fewer, a later one has less.
        limit = share if i <= extra else share - 1
        values, rows = np.unique(codes[:, i], return_inverse=True)
        found |= (np.bitwise_count(queries[:, i, None] ^ values) <= limit)[:, rows]
    query, row = np.nonzero(found)
    words, others = queries.view(np.uint64), codes.view(np.uint64)
    distance = sum(np.bitwise_count(words[query, i] ^ others[row, i]).astype(np.int16) for i in range(words.shape[1]))
    close = distance <= radius
    return query[close], row[close]


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


class _Search:
    """A block of queries, ready to be sent to the tasks."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, coder: Coder, k: int):
        self.ids, self.vectors, self.k, self.radius = ids, vectors, k, coder.radius
        self.codes = coder.codes(vectors, queries=True)

    def nearest(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best ``k`` rows per query among those that a task reads."""
        count, none = len(self.ids), np.iinfo(np.int64).max
        best, owners = np.full((count, self.k), -np.inf), np.full((count, self.k), none)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, vectors, codes = batch.slice(start, ROWS_AT_ONCE).columns
                ids, matrix = ids.to_numpy(), _matrix(vectors, self.vectors.shape[1])
                codes = np.frombuffer(b"".join(codes.to_pylist()), np.uint16).reshape(len(ids), -1)
                for first in range(0, count, QUERIES_AT_ONCE):
                    block = slice(first, first + QUERIES_AT_ONCE)
                    query, row = within_radius(self.codes[block], codes, self.radius)
                    score = np.einsum("ij,ij->i", self.vectors[query + first], matrix[row])
                    good = (score >= best[query + first, -1]) & (self.ids[query + first] != ids[row])
                    self._keep(best[block], owners[block], query[good], ids[row[good]], score[good])
        query, place = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(owners[query, place]), pa.array(best[query, place])],
                                         names=["query_id", "vec_id", "score"])

    def _keep(self, best: np.ndarray, owners: np.ndarray, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Merge new entries into the best of their queries; ties go to the smaller id."""
        touched = np.unique(query)
        query = np.concatenate([query, np.repeat(touched, self.k)])
        ids = np.concatenate([ids, owners[touched].ravel()])
        score = np.concatenate([score, best[touched].ravel()])
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        first = rank < self.k
        best[query[first], rank[first]], owners[query[first], rank[first]] = score[first], ids[first]


def _indexed(vectors: DataFrame, coder: Coder, size: int) -> DataFrame:
    """Every vector with its code."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = coder.codes(_matrix(batch.column(1), size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in codes], pa.binary())],
                                             names=["id", "vector", "code"])

    return staged(vectors.mapInArrow(encode, "id bigint, vector array<double>, code binary"), "vector-codes")


def _of_length(vectors: DataFrame, queries: DataFrame, size: int, k: int, coverage: float) -> list[DataFrame]:
    sample = np.array([r["vector"] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").collect()])
    longest = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0]
    coder = fit_coder(sample, longest, k, coverage)
    index = _indexed(vectors, coder, size)
    others = index.count() - 1
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = []
    for number in range(blocks):
        # About QUERY_BLOCK vectors, whatever the size of the table.
        waiting = {row["id"]: row["vector"] for row in queries.where(block == number).collect()}
        radius = coder.radius
        while waiting:
            search = _Search(np.array(list(waiting), np.int64), np.array(list(waiting.values())), replace(coder, radius=radius), k)
            found = staged(index.mapInArrow(search.nearest, "query_id bigint, vec_id bigint, score double")
                           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "neighbours")
            full = {r["query_id"] for r in found.where(F.col("rank") == min(k, others)).select("query_id").collect()}
            if radius >= BITS:
                full = set(waiting)
            answers.append(found.join(F.broadcast(_ids(found, full)), "query_id", "left_semi") if len(full) < len(waiting) else found)
            waiting = {i: v for i, v in waiting.items() if i not in full}
            radius = min(BITS, radius + BITS // 8)  # a lonely query looks farther
    return answers


def _ids(like: DataFrame, ids: set[int]) -> DataFrame:
    return like.sparkSession.createDataFrame([(i,) for i in sorted(ids)], "query_id bigint")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, coverage: float = 0.97,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row where ``is_query`` holds, the ``k`` other rows
    with the largest inner product that lie within the radius of codes.

    The radius is chosen to hold the share ``coverage`` of the true neighbours. A query that finds
    fewer than ``k`` rows looks farther until it has them, or all there are. Ties go to the smaller
    id. Null, empty and zero vectors, and those with null or non-finite components, take no part,
    nor do rows without an id; a query sees only vectors with as many components as its own. Rows
    with the query's id are no candidates; other repeated rows are ranked each time. Without queries the result is empty.
    """
    vector = F.col(vector_column)
    usable = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0) & F.col(id_column).isNotNull())
    rows = staged(vectors.where(usable).select(
        F.col(id_column).cast("long").alias("id"), vector.cast("array<double>").alias("vector"), is_query.alias("asks")), "vectors")
    queries = rows.where("asks")
    answers = []
    for size in sorted(r[0] for r in queries.select(F.size("vector")).distinct().collect()):
        same = F.size("vector") == size
        answers += _of_length(rows.where(same).select("id", "vector"), queries.where(same).select("id", "vector"), size, k, coverage)
    found = rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    for answer in answers:
        found = found.unionByName(answer)
    return found
