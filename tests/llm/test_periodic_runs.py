"""Periodic runs against a scan of every lag at every word."""

from __future__ import annotations

import random

from tests.llm.rows import documents, no_documents
from weft.llm.periodic_runs import collapsed, find_periodic_runs, frequency_segments, periodic_runs, run_report, word_numbers


def every_run(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at + lag < len(words):
            start = at
            while at + lag < len(words) and words[at] == words[at + lag]:
                at += 1
            if at + lag - start >= max(6, 4 * lag) and at > start:
                found.setdefault((start, at + lag), lag)
            at += at == start
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def _words(rng: random.Random) -> list[bytes]:
    words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 9, 50])) for _ in range(rng.randint(0, 80))]
    for _ in range(rng.randint(0, 3) if words else 0):  # made-up repetition
        start, period, length = rng.randrange(len(words)), rng.randint(1, 9), rng.randint(1, 50)
        for i in range(start, min(len(words), start + length)):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_equal_a_full_scan():
    rng = random.Random(1)
    for _ in range(3000):
        words = _words(rng)
        runs = periodic_runs(words)
        assert runs == every_run(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert collapsed(words, runs) == b" ".join(w for i, w in enumerate(words) if i not in dropped)
        segments = list(frequency_segments(word_numbers(words)))
        assert all(any(a <= start and start + length <= b for a, b in segments) for start, length, _ in runs)


def test_long_repetition_takes_no_quadratic_time():
    assert periodic_runs([b"ha"] * 200_000) == [(0, 200_000, 1)]
    assert periodic_runs([b"a", b"b", b"c"] * 50_000) == [(0, 150_000, 3)]


def test_reports_of_odd_documents(spark):
    docs = documents(spark)
    said = docs.where("doc_id = 1").limit(1).selectExpr("900L as doc_id", "repeat('so it goes\\n', 5) as text", *docs.columns[2:])
    rows = {r["doc_id"]: r for r in run_report(find_periodic_runs(docs.unionByName(said), "doc_id"), "doc_id").collect()}
    assert (rows[900]["n_runs"], rows[900]["start"], rows[900]["length"], rows[900]["period"], rows[900]["exponent_milli"]) == (1, 0, 15, 3, 5000)
    assert all(rows[i]["n_runs"] == 0 and rows[i]["start"] is None for i in (80, 81, 82))
    assert len({rows[i]["collapsed_sha256"] for i in (80, 81, 82)}) == 1
    assert find_periodic_runs(docs).count() == docs.count() and find_periodic_runs(no_documents(spark), "doc_id").count() == 0
