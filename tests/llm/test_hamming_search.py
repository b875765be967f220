"""Search by binary codes against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from weft.llm.hamming_search import nearest_neighbours, within_radius

SCHEMA = "vec_id bigint, embedding array<double>, score string"


def test_substring_indexes_miss_no_code():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 16, (300, 16)).astype(np.uint16)
    queries = codes[:40] ^ (rng.random((40, 16)) < 0.3).astype(np.uint16) * rng.integers(0, 1 << 16, (40, 16)).astype(np.uint16)
    distance = np.bitwise_count(queries[:, None] ^ codes[None]).sum(axis=2, dtype=int)
    for radius in (0, 15, 16, 37, 110, 256):
        want = set(zip(*map(np.ndarray.tolist, np.nonzero(distance <= radius)), strict=True))
        assert set(zip(*map(np.ndarray.tolist, within_radius(queries, codes, radius)), strict=True)) == want


def test_neighbours_of_vectors_of_any_length(spark):
    rng = np.random.default_rng(4)
    good = rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    good[100:400] = good[100] + 0.01 * rng.standard_normal((300, 24))  # a crowd
    good[400:405] = good[100]
    bad = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(good.tolist() + bad)] + [(None, good[0].tolist(), "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in nearest_neighbours(frame, (F.col("vec_id") % 20 == 0) | (F.col("vec_id") > 1499)).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for query, got in found.items():
        scores = good @ good[query]
        order = [i for i in np.lexsort((np.arange(1500), -scores)).tolist() if i != query][:20]
        got.sort()
        assert [g[0] for g in got] == list(range(1, 21))
        assert all(abs(scores[i] - score) < 1e-9 for _, i, score in got)
        hits += len({g[1] for g in got} & set(order))
    assert hits >= 0.93 * 20 * len(found)
    few = frame.where("vec_id in (0, 1, 2)")
    assert [r["rank"] for r in nearest_neighbours(few, F.col("vec_id") == 0).collect()] == [1, 2]
    assert nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0
