"""Near-duplicate vectors through spherical-cap filters.

Filters are directions in space. They come from a structured random product code: after a random
rotation the components fall into blocks, each block has its own small code of random directions,
and every choice of one codeword per block is a filter, 16.7 million in all. A vector's score for a
filter is the sum of its blocks' scores, so the best filters are listed by combining the best
codewords, never by trying all. A vector joins every filter that scores within ``SLACK`` of its
best one; close vectors nearly always share some. Vectors that share a filter are compared exactly,
in double precision, and only links that truly reach the cosine limit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.cells import busy_postings, complete_cells, in_cells, lowest_linked
from weft.llm.common import staged
from weft.llm.components import connected_components

CODE_BLOCKS = 4
CODEWORDS = 64
SLACK = 0.06
VECTORS_AT_ONCE = 1000
SMALL_CELL = 32


@lru_cache(maxsize=8)
def product_code(size: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """A rotation and, per block, its components and unit codewords, for vectors of ``size``."""
    rng = np.random.default_rng([5, size])
    rotation, _ = np.linalg.qr(rng.standard_normal((size, size)))
    blocks = []
    for part in np.array_split(np.arange(size), min(CODE_BLOCKS, size)):
        words = rng.standard_normal((CODEWORDS, len(part)))
        blocks.append((part, words / np.linalg.norm(words, axis=1, keepdims=True)))
    return rotation, blocks


def cap_filters(vectors: np.ndarray, slack: float = SLACK) -> tuple[np.ndarray, np.ndarray]:
    """All (row, filter) pairs of unit vectors whose score is within ``slack`` of the row's best.

    Partial sums that the best codewords of the remaining blocks cannot lift to the limit are
    dropped block by block.
    """
    rotation, blocks = product_code(vectors.shape[1])
    turned = vectors @ rotation
    scores = [turned[:, part] @ words.T for part, words in blocks]
    best = np.stack([s.max(axis=1) for s in scores])
    after = np.cumsum(best[::-1], axis=0)[::-1] - best  # what the later blocks can still add
    needed = best.sum(axis=0) - slack - 1e-12
    row, total, name = np.arange(len(vectors)), np.zeros(len(vectors)), np.zeros(len(vectors), np.int64)
    for score, rest in zip(scores, after, strict=True):
        sums = total[:, None] + score[row]
        at, word = np.nonzero(sums >= (needed - rest)[row][:, None])
        row, total, name = row[at], sums[at, word], name[at] * CODEWORDS + word
    return row, name


def _unit_rows(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors in double precision, for each length that occurs."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == size)
        matrix = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
            ids, vectors = batch.slice(start, VECTORS_AT_ONCE).columns
            for rows, matrix in _unit_rows(vectors):
                row, name = cap_filters(matrix)
                counts = np.bincount(row, minlength=len(rows))
                # Vectors of different lengths share no filter.
                names = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                                                 pa.array(name + (matrix.shape[1] << 32)))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), names], names=["member", "filters"])


def _shares_earlier(filters: list[np.ndarray], posting: int) -> np.ndarray:
    """Which rows of a cell also share a filter numbered below this one, where they are counted."""
    owner = np.repeat(np.arange(len(filters)), [len(f) for f in filters])
    names = np.concatenate(filters)
    owner, names = owner[names < posting], names[names < posting]
    found, code, count = np.unique(names, return_inverse=True, return_counts=True)
    has = np.zeros((len(filters), len(found)), np.float32)
    has[owner, code] = 1
    has = has[:, count > 1]
    return has @ has.T > 0.5


def _compare(batches: Iterator[pa.RecordBatch], least_cosine: float) -> Iterator[pa.RecordBatch]:
    """Per cell and linked vector: the rows it is linked with, counted once over all cells, and the
    first vector that it reaches."""
    for table, starts in complete_cells(batches):
        column = {name: table.column(name).combine_chunks() for name in table.column_names}
        column = {k: v.chunk(0) if isinstance(v, pa.ChunkedArray) else v for k, v in column.items()}
        members, copies, chunk = (column[c].to_numpy() for c in ("member", "copies", "chunk"))
        low, high, posting = (column[c].to_numpy() for c in ("low", "high", "posting"))
        ends, names = column["filters"].offsets.to_numpy(), column["filters"].values.to_numpy()
        vectors: list[np.ndarray] = [None] * table.num_rows
        cell = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        promising = np.diff(starts) > SMALL_CELL
        for rows, matrix in _unit_rows(column["vector"]):
            for i, row in enumerate(rows.tolist()):
                vectors[row] = matrix[i]
            for lag in range(1, SMALL_CELL):
                near = np.flatnonzero(cell[rows[lag:]] == cell[rows[:-lag]])
                if not len(near):
                    break
                close = np.einsum("ij,ij->i", matrix[near], matrix[near + lag]) >= least_cosine - 1e-9
                promising[cell[rows[near[close]]]] = True
        out = []
        for c in np.flatnonzero(promising).tolist():
            a, b = int(starts[c]), int(starts[c + 1])
            matrix = np.stack(vectors[a:b])
            linked = matrix @ matrix.T >= least_cosine
            np.fill_diagonal(linked, False)
            if low[a] < high[a]:
                linked &= chunk[a:b, None] != chunk[None, a:b]
            first = lowest_linked(linked)
            counted = linked & ~_shares_earlier([names[ends[i]:ends[i + 1]] for i in range(a, b)], posting[a])
            some = linked.any(axis=1)
            out.append((members[a:b][some], (counted @ copies[a:b])[some], members[a:b][first[some]]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*out, strict=True)],
                                             names=["member", "links", "towards"])


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.95, id_column: str = "vec_id",
                           vector_column: str = "embedding") -> DataFrame:
    """``id, n_links, component_id, kept`` for every row.

    Two rows are linked when the cosine of their vectors is at least ``least_cosine``; ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks the rows that carry it. Filters find pairs by chance: of 64 components,
    98 % right at a limit of 0.95, 99 % of those up to 0.97, and practically all above.

    Null vectors, zero vectors and vectors with null or non-finite components link with nothing,
    nor do vectors of different lengths. Rows without an id link with nothing and are not kept. Equal vectors are compared once, whatever their number;
    repeated rows count as rows. An empty table gives an empty result; other columns are not read.
    """
    vector = F.col(vector_column)
    usable = (F.col(id_column).isNotNull() & vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    # Two independent 64-bit hashes identify equal vectors.
    rows = vectors.select(F.col(id_column), vector.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"),
                          F.xxhash64(vector).alias("h1"), F.xxhash64(F.lit(1), vector).alias("h2"))
    distinct = staged(rows.where("usable").groupBy("h1", "h2").agg(
        F.min(id_column).alias("member"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")), "distinct-vectors")
    decoded = staged(distinct.select("member", "vector").mapInArrow(_decode, "member bigint, filters array<bigint>"), "cap-filters")
    busy = busy_postings(decoded.select(F.explode("filters").alias("posting"), "member"))
    cells = in_cells(busy.join(distinct.select("member", "copies", "vector"), "member").join(decoded, "member"))
    found = staged(cells.mapInArrow(lambda batches: _compare(batches, least_cosine),
                                    "member bigint, links bigint, towards bigint"), "vector-links")
    groups = connected_components(found, "member", "towards")
    links = found.groupBy("member").agg(F.sum("links").alias("links"))
    classes = (distinct.select("h1", "h2", "member", "copies").join(links, "member", "left")
               .join(groups, F.col("member") == F.col("node"), "left")
               .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "member").alias("component")))
    component = F.coalesce("component", id_column)
    return (rows.select(id_column, F.when(F.col("usable"), F.col("h1")).alias("h1"), "h2")
            .join(classes, ["h1", "h2"], "left")
            .select(id_column, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col(id_column).eqNullSafe(component) & F.col(id_column).isNotNull()).alias("kept")))
