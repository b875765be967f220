"""Near-duplicate groups and exact search against brute force over all pairs."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, no_documents
from weft.llm import cells
from weft.llm.common import staged
from weft.llm.components import connected_components, lowest, pointed
from weft.llm.embedding_dedup import near_duplicate_vectors
from weft.llm.exact_topk import _Search, exact_top_k, quantised
from weft.llm.simhash_dedup import byte_triples, fingerprint, fingerprint_links, near_duplicate_groups

VECTORS = "vec_id bigint, embedding array<double>, n_links string"


def _groups(n: int, links) -> list[int]:
    first = list(range(n))
    for _ in range(n):
        before = list(first)
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
        if first == before:
            return first
    return first


def test_components(spark):
    links = [(i, i + 1) for i in range(40) if i % 9] + [(0, 30), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = _groups(41, links)
    assert all(found.get(i, i) == want[i] for i in range(41))


def test_links_of_a_hub_are_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        links = spark.range(200_000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("node"), (F.col("id") + 7).alias("to"))
        pairs = staged(links, "hub-test")
        joined = pointed(pairs, staged(lowest(pairs), "hub-test"), "to > node").withColumn("task", F.spark_partition_id())
        rows = sorted(r["count"] for r in staged(joined, "hub-test").groupBy("task").count().collect())
        assert sum(rows) == 200_000 and rows[-1] <= 4 * rows[len(rows) // 2]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_any_four_bytes_hold_a_triple():
    triples = byte_triples()
    assert len(triples) == 20
    assert all(any(set(t) <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_fingerprint_links_join_all_close_fingerprints(spark, monkeypatch):
    rng = np.random.default_rng(2)
    prints = rng.integers(-2**63, 2**63, 60)
    for _ in range(4):  # chains of fingerprints a few bits apart
        flips = [sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), replace=False)) for _ in prints[:60]]
        prints = np.concatenate([prints, prints[-60:] ^ np.array(flips)])
    prints = np.unique(prints)
    close = np.argwhere(np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= 4)
    frame = spark.createDataFrame([(int(p),) for p in prints], "fingerprint bigint")
    for chunk in (1024, 3):  # small chunks spread busy postings over many cells
        monkeypatch.setattr(cells, "CHUNK_ROWS", chunk)
        found = {r["node"]: r["component"] for r in connected_components(fingerprint_links(frame)).collect()}
        want = _groups(len(prints), close.tolist())
        assert all(found.get(int(p), int(p)) == int(prints[want[i]]) for i, p in enumerate(prints))
    with pytest.raises(ValueError):
        fingerprint_links(frame, max_bits=5)


def test_fingerprints_that_differ_in_the_highest_bit_are_linked(spark):
    prints = [0x799105063924CC8B, 0x799105263924CC8B - 2**63]
    found = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")).distinct().collect()
    assert [set(r) for r in found] == [set(prints)]


def test_document_groups_with_odd_rows(spark):
    docs = documents(spark)
    rows = {r["doc_id"]: r for r in near_duplicate_groups(docs).collect()}
    assert near_duplicate_groups(docs).count() == docs.count()
    assert rows[80]["fingerprint"] == rows[81]["fingerprint"] == rows[82]["fingerprint"] == 0
    assert rows[82]["component_id"] == rows[80]["component_id"] and rows[85]["component_id"] == rows[0]["component_id"]
    assert fingerprint(b"A  b\nC", 4) == fingerprint(b"a b c", 4) != fingerprint("À b c".encode(), 4)
    assert near_duplicate_groups(no_documents(spark)).count() == 0


def _vectors(spark):
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((400, 32))
    near = rows[:120] + 0.18 * rng.standard_normal((120, 32))  # cosines on both sides of the limit
    crowd = rows[399] + 0.05 * rng.standard_normal((90, 32))
    good = np.concatenate([rows, near, crowd, rows[:5], 2 * rows[:5]]).tolist()
    bad = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31]
    return good, spark.createDataFrame([(i, v, "x") for i, v in enumerate(good + bad)], VECTORS)


def test_vector_links(spark, monkeypatch):
    good, frame = _vectors(spark)
    unit = np.array(good) / np.linalg.norm(good, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    for chunk in (1024, 20):
        monkeypatch.setattr(cells, "CHUNK_ROWS", chunk)
        rows = {r["vec_id"]: r for r in near_duplicate_vectors(frame).collect()}
        assert len(rows) == frame.count()
        found = np.array([rows[i]["n_links"] for i in range(len(good))])
        assert (found <= linked.sum(1)).all() and found.sum() >= 0.95 * linked.sum()
        assert all(rows[i]["n_links"] == 0 and rows[i]["kept"] for i in range(len(good), len(rows)))
        assert all(r["kept"] == (r["component_id"] == i) for i, r in rows.items())
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_links_just_above_the_limit(spark):
    rng = np.random.default_rng(11)
    one, other = rng.standard_normal((2, 1000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = rng.uniform(0.951, 0.97, (1000, 1))
    pairs = np.concatenate([one, cosine * one + np.sqrt(1 - cosine**2) * other]).tolist()
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(pairs)], VECTORS)
    assert near_duplicate_vectors(frame).where("n_links = 1").count() >= 0.98 * 2000


def test_top_k_is_exact(spark):
    good, frame = _vectors(spark)
    values = np.floor(256 * np.array(good)).astype(int)
    rows = exact_top_k(quantised(frame), F.col("id") % 50 == 0).collect()
    want = set()
    for q in range(0, len(good), 50):
        best = sorted((-int(values[q] @ values[i]), i) for i in range(len(good)) if i != q)[:5]
        want |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    got = [tuple(r) for r in rows if r["query_id"] < len(good)]
    assert set(got) == want and len(got) == len(want)
    few = quantised(frame.where("vec_id in (0, 1, 2)"))
    assert exact_top_k(few, F.col("id") == 0).count() == 2
    assert exact_top_k(quantised(frame.limit(0)), F.col("id") == 0).count() == 0


def test_cutoff_comes_from_all_candidates():
    rng = np.random.default_rng(3)
    values = rng.integers(-99, 100, (1000, 12))
    lists = pa.array(values.tolist(), pa.list_(pa.int64()))
    batches = [pa.RecordBatch.from_arrays([pa.array(np.arange(at, at + 250)), lists.slice(at, 250)], names=["id", "vector"])
               for at in range(0, 1000, 250)]
    queries = np.arange(0, 1000, 50)
    # With one list, its best entries are the best scores.
    (found,) = _Search(queries, values[queries].astype(np.float64), 5, 1).gather(iter(batches))
    scores = values[queries] @ values.T
    scores[np.arange(len(queries)), queries] = np.iinfo(np.int64).min
    assert found.column("score").to_pylist() == np.sort(scores, axis=1)[:, :-6:-1].ravel().tolist()


def test_vectors_without_an_id(spark):
    # One direction four times; two of the rows have no id.
    frame = spark.createDataFrame([(1, [1.0, 0.5], "x"), (None, [1.0, 0.5], "x"), (None, [2.0, 1.0], "x"), (2, [2.0, 1.0], "x")], VECTORS)
    found = near_duplicate_vectors(frame).collect()
    assert sorted(tuple(r) for r in found if r["vec_id"]) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert [tuple(r) for r in found if not r["vec_id"]] == [(None, 0, None, False)] * 2
    assert [tuple(r) for r in exact_top_k(quantised(frame), F.lit(True)).orderBy("query_id").collect()] == [
        (1, 1, 2, 163840), (2, 1, 1, 163840)]
