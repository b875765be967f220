"""Exact top-k search by inner product with a three-phase uniform threshold.

The components of a vector fall into segments, and each segment scores every candidate on its
own: a query then has one score list per segment, and a candidate's score is the sum over the
lists. Phase one gathers the best entries of every list over all candidates, and their full scores;
the k-th best of these is a safe cutoff, since at least k candidates reach it. A candidate that reaches the cutoff
must score at least ``cutoff / lists`` in some list, so phase two sends that uniform threshold to
every task, which collects the entries above it and drops those whose lists cannot add up to the
cutoff. Phase three resolves the rest exactly and keeps the best k.

Queries are taken in blocks of bounded size, which every task receives; the candidates are read in
place and never shuffled, and each task returns at most k rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weft.llm.common import staged

QUERY_BLOCK = 4096
PAIRS_AT_ONCE = 1 << 20


def quantised(vectors: DataFrame, scale: int = 256, id_column: str = "vec_id",
              vector_column: str = "embedding") -> DataFrame:
    """``id, vector``: components as ``floor(scale * x)``, computed in double precision. Vectors
    that are null or empty or hold a null or non-finite component are left out, as are rows without an id."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & finite).select(
        F.col(id_column).alias("id"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _blocks(batches: Iterator[pa.RecordBatch], size: int, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the candidates that have ``size`` components, a few at a time."""
    for batch in batches:
        ids, vectors = batch.columns
        fits = np.asarray(vectors.value_lengths().to_numpy(zero_copy_only=False)) == size
        matrix = vectors.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False)
        matrix = matrix.astype(np.float64).reshape(-1, size)
        kept = ids.to_numpy(zero_copy_only=False)[fits]
        for start in range(0, len(kept), rows):
            yield kept[start:start + rows], matrix[start:start + rows]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best entries of each row by falling score, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


class _Search:
    """One block of queries with the same number of components, ready to be sent to the tasks."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, lists: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.segments = [s for s in np.array_split(np.arange(vectors.shape[1]), lists) if len(s)]
        self.rows = max(16, PAIRS_AT_ONCE // len(ids))

    def _lists(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Each segment's scores, queries by candidates."""
        return [self.vectors[:, s] @ matrix[:, s].T for s in self.segments]

    def gather(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phase one: full scores of the best k entries of every list, the best k per query."""
        best = np.full((len(self.ids), self.k), -np.inf)
        for ids, matrix in _blocks(batches, self.vectors.shape[1], self.rows):
            own = self.ids[:, None] == ids[None, :]
            lists = [np.where(own, -np.inf, scores) for scores in self._lists(matrix)]
            top = min(self.k, len(ids))
            picked = np.sort(np.concatenate([np.argpartition(-s, top - 1, axis=1)[:, :top] for s in lists], axis=1), axis=1)
            scores = np.take_along_axis(sum(lists), picked, 1)
            scores[:, 1:][picked[:, 1:] == picked[:, :-1]] = -np.inf  # the same candidate in two lists
            best = -np.sort(-np.concatenate([best, scores], axis=1), axis=1)[:, :self.k]
        query, place = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(best[query, place])], names=["query_id", "score"])

    def resolve(self, batches: Iterator[pa.RecordBatch], cutoffs: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Phases two and three: collect what the uniform threshold lets through, score it."""
        none = np.iinfo(np.int64).max
        best, owners = np.full((len(self.ids), self.k), -np.inf), np.full((len(self.ids), self.k), none)
        # Scores are whole numbers, so a candidate below this threshold in every list stays below the cutoff.
        threshold = ((cutoffs - 1) / len(self.segments))[:, None]
        for ids, matrix in _blocks(batches, self.vectors.shape[1], self.rows):
            at_most = sum(np.maximum(scores, threshold, out=scores) for scores in self._lists(matrix))
            query, place = np.nonzero(at_most >= cutoffs[:, None])
            others = self.ids[query] != ids[place]
            query, place = query[others], place[others]
            score = np.einsum("ij,ij->i", self.vectors[query], matrix[place])
            enough = score >= cutoffs[query]
            query, place, score = query[enough], place[enough], score[enough]
            order = np.lexsort((ids[place], -score, query))
            query, place, score = query[order], place[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            first = rank < self.k
            new, new_ids = np.full_like(best, -np.inf), np.full_like(owners, none)
            new[query[first], rank[first]] = score[first]
            new_ids[query[first], rank[first]] = ids[place[first]]
            best, owners = _best(np.concatenate([best, new], 1), np.concatenate([owners, new_ids], 1), self.k)
        query, place = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays(
            [pa.array(self.ids[query]), pa.array(owners[query, place]), pa.array(best[query, place].astype(np.int64))],
            names=["query_id", "vec_id", "score"])


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, lists: int = 4) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row of ``vectors`` (``id bigint, vector`` of
    integers) where ``is_query`` holds, the k other rows with the highest inner product.

    Ties go to the smaller id; a query with fewer candidates gets them all. Rows with the query's
    own id are no candidates, nor are vectors of another length. A candidate row that repeats is
    ranked each time; a repeated query is answered once. Sums must stay below 2**53 to be exact.
    Without queries the result is empty.
    """
    queries = vectors.where(is_query)
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    answers = []
    for number in range(blocks):
        # About QUERY_BLOCK vectors, whatever the size of the table.
        rows = {row["id"]: row["vector"] for row in sorted(queries.where(block == number).collect(), reverse=True)}
        for size in sorted({len(v) for v in rows.values()}):
            chosen = {i: v for i, v in rows.items() if len(v) == size}
            search = _Search(np.array(list(chosen), np.int64), np.array(list(chosen.values()), np.float64), k, lists)
            answers.append(staged(_search(vectors, search), "top-k"))
    if not answers:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    found = answers[0]
    for answer in answers[1:]:
        found = found.unionByName(answer)
    return found


def _search(vectors: DataFrame, search: _Search) -> DataFrame:
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"))
    gathered = vectors.mapInArrow(search.gather, "query_id bigint, score double")
    kth = {row["query_id"]: row["score"] for row in gathered.withColumn("rank", F.row_number().over(best_first))
           .where(F.col("rank") <= search.k).where(F.col("rank") == search.k).collect()}
    cutoffs = np.array([kth.get(int(i), -np.inf) for i in search.ids])
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (vectors.mapInArrow(lambda batches: search.resolve(batches, cutoffs), "query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= search.k)
            .select("query_id", "rank", "vec_id", "score"))
