"""The generic operators against brute-force Python versions on random small inputs, under
different partitionings."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from weft.operators.ranking import keep_one_per_key, rank_top_k
from weft.operators.series import flag_runs, with_previous
from weft.operators.upsert import replace_rows, upsert_columns

BASE = datetime.datetime(2020, 1, 1)


def _series(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows, seen = [], set()
    for _ in range(n):
        key = rng.choice(["hot", "hot", "hot", "a", "b", "c"])
        ts = BASE + datetime.timedelta(minutes=rng.randrange(0, 60 * 24 * 6))
        if (key, ts) in seen:
            continue
        seen.add((key, ts))
        rows.append((key, ts, rng.choice([0.0, 0.0, 0.0, 1.5, -2.0, None])))
    return rows


def _by_key(rows):
    out: dict[str, list] = {}
    for key, ts, v in rows:
        out.setdefault(key, []).append((ts, v))
    for v in out.values():
        v.sort()
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("parts", [1, 5])
def test_with_previous_matches_brute_force(spark, seed, parts):
    rows = _series(seed)
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double").repartition(parts)
    got = {(r.k, r.ts): (r.prev_ts, r.prev_v)
           for r in with_previous(df, "k", "ts", ["v"], F.to_date("ts")).collect()}
    want = {}
    for key, series in _by_key(rows).items():
        prev = (None, None)
        for ts, v in series:
            want[(key, ts)] = prev
            prev = (ts, v)
    assert got == want


def test_with_previous_leaves_out_rows_without_key_or_time(spark):
    times = [datetime.datetime(2018, 4, day) for day in (2, 3)]
    rows = [("a", times[0], 1.0), ("a", times[1], 2.0), ("a", None, 9.0), (None, times[0], 5.0)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double")
    got = sorted(map(tuple, with_previous(df, "k", "ts", ["v"], F.to_date("ts")).collect()))
    assert got == [("a", times[0], 1.0, None, None), ("a", times[1], 2.0, times[0], 1.0)]


@pytest.mark.parametrize("seed", [4, 5, 6])
@pytest.mark.parametrize("parts", [1, 7])
def test_flag_runs_matches_brute_force(spark, seed, parts):
    rows = _series(seed)
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double").repartition(parts)
    flagged = flag_runs(df, "k", "ts", F.col("v") == 0, F.to_date("ts"))
    got = {(r.k, r.ts): r.run_start for r in flagged.collect()}
    want = {}
    for key, series in _by_key(rows).items():
        start = None
        for ts, v in series:
            if v == 0:
                start = start or ts
                want[(key, ts)] = start
            else:
                start = None
                want[(key, ts)] = None
    assert got == want


@pytest.mark.parametrize("seed", [7, 8])
def test_keep_one_per_key_both_paths(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice("xyz"), i, rng.randrange(-5, 5), rng.choice(["p", "q", None]))
            for i in range(200)]
    df = spark.createDataFrame(rows, "k string, line_id bigint, x int, s string")
    fast = {r.k: (r.line_id, r.x) for r in keep_one_per_key(df.drop("s"), ["k"], ["line_id"]).collect()}
    general = {r.k: (r.line_id, r.x, r.s) for r in keep_one_per_key(df, ["k"], ["line_id"]).collect()}
    smallest = {r.k: r.line_id for r in keep_one_per_key(df.drop("s"), ["k"], ["line_id"], keep="min").collect()}
    for key in "xyz":
        mine = [r for r in rows if r[0] == key]
        last = max(mine, key=lambda r: r[1])
        assert fast[key] == (last[1], last[2])
        assert general[key] == (last[1], last[2], last[3])
        assert smallest[key] == min(r[1] for r in mine)


def test_rank_top_k_per_group_and_global(spark):
    rows = [(g, f"t{i:02d}", (i * 7) % 5) for g in "ab" for i in range(30)]
    df = spark.createDataFrame(rows, "g string, token string, n int")
    order = [F.col("n").desc(), F.col("token").asc()]
    per = {(r.g, r.rank): r.token for r in rank_top_k(df, ["g"], order, 3).collect()}
    for g in "ab":
        want = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        assert [per[(g, i)] for i in (1, 2, 3)] == [r[1] for r in want]
    top = [r.token for r in rank_top_k(df.where("g = 'a'"), [], order, 4).orderBy("rank").collect()]
    assert top == [r[1] for r in sorted([r for r in rows if r[0] == "a"], key=lambda r: (-r[2], r[1]))[:4]]


@pytest.mark.parametrize("seed", [9, 10])
def test_upserts_match_brute_force(spark, seed):
    rng = random.Random(seed)
    base_rows = {k: (rng.choice([None, 1, 2]), rng.choice([None, 3])) for k in range(20)}
    base = spark.createDataFrame([(k, a, b) for k, (a, b) in base_rows.items()], "k int, a int, b int")
    u1 = {k: rng.randrange(100) for k in rng.sample(range(30), 10)}
    u2 = {k: rng.choice([None, rng.randrange(100)]) for k in rng.sample(range(30), 10)}
    upd1 = spark.createDataFrame(list(u1.items()), "k int, a int")
    upd2 = spark.createDataFrame(list(u2.items()), "k int, b int")
    got = {r.k: (r.a, r.b) for r in upsert_columns(base, [upd1, upd2], "k").collect()}
    want = dict(base_rows)
    for k, a in u1.items():
        want[k] = (a, want.get(k, (None, None))[1])
    for k, b in u2.items():
        old = want.get(k, (None, None))
        want[k] = (old[0], b if b is not None else old[1])
    assert got == want

    rows = spark.createDataFrame([(k, rng.randrange(9), None) for k in range(10, 25)], "k int, a int, b int")
    replaced = {r.k: (r.a, r.b) for r in replace_rows(base, rows, "k").collect()}
    expect = dict(base_rows)
    for r in rows.collect():
        expect[r.k] = (r.a, r.b)
    assert replaced == expect
