"""Keyword rules and recommendations against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import line_frame
from weft.jobs.plays import song_recommendations
from weft.plans import recommend as R


def _rules(spark, lines: list[str]) -> dict:
    baskets = R.keyword_baskets(line_frame(spark, lines))
    rows = R.keyword_rules(baskets, baskets.count()).collect()
    rules = {(r.antecedent, r.consequent): (r.n_lines, r.confidence, r.lift) for r in rows}
    assert len(rules) == len(rows)
    return rules


def test_keyword_rules_equal_brute_force(spark):
    rng = random.Random(4)
    # Play-log lines made up for the test.
    lines = ["u\t" + " ".join(f"sing{min(rng.randrange(9), rng.randrange(9))}" for _ in range(rng.randrange(7))) for _ in range(300)]
    lines += ["sing1 sing2", "", "u\tsong"] + ["u\tsingA singa 歌sing sing1 sing1"] * 3
    sets = [set(line.split("\t")[1].split()) - {"song"} for line in lines if "\t" in line]
    sets = [s for s in sets if s]
    held = Counter(frozenset(c) for s in sets for size in range(1, len(s) + 1) for c in combinations(s, size))
    want = {}
    for together, n in held.items():
        for last in together if len(together) > 1 and n >= 3 else ():
            first = together - {last}
            if n / held[first] >= 0.2:
                want[" ".join(sorted(first)), last] = (n, n / held[first], n / held[first] * len(sets) / held[frozenset([last])])
    got = _rules(spark, lines)
    assert got.keys() == want.keys()
    assert any(key.count(" ") >= 2 for key, _ in got)
    for key, figures in want.items():
        assert got[key] == pytest.approx(figures)


def test_rules_of_few_lines(spark):
    assert _rules(spark, []) == _rules(spark, ["u\tsing1 sing2"] * 2) == {}
    assert set(_rules(spark, ["u\tsing1 sing2"] * 3)) == {("sing1", "sing2"), ("sing2", "sing1")}


def test_baskets_are_dealt_out_to_small_tasks(spark, monkeypatch):
    from pyspark.ml.fpm import FPGrowth

    sizes, fit = [], FPGrowth.fit

    def watched(self, baskets):
        sizes.extend(r["count"] for r in baskets.groupBy(F.spark_partition_id()).count().collect())
        return fit(self, baskets)

    monkeypatch.setattr(FPGrowth, "fit", watched)
    monkeypatch.setattr(R, "KEYWORDS_PER_TASK", 200, raising=False)
    one_file = spark.range(0, 1000, 1, 1).select(F.array(F.lit("sing1"), F.lit("sing2")).alias("keywords"))
    assert R.keyword_rules(one_file, 1000).count() == 2
    assert sum(sizes) == 1000 and max(sizes) <= 150


def test_baskets_are_read_once_to_be_counted_and_once_to_find_rules(spark):
    read = spark.sparkContext.accumulator(0)

    def basket(number: int) -> list[str]:
        read.add(1)
        return ["sing1", "sing2", f"sing{number % 3}"]

    baskets = spark.range(0, 300, 1, 3).select(F.array_distinct(F.udf(basket, "array<string>")("id")).alias("keywords"))
    rules = R.keyword_rules(baskets, 300)
    assert {(r.antecedent, r.consequent) for r in rules.collect()} >= {("sing1", "sing2"), ("sing0 sing1", "sing2")}
    assert read.value == 2 * 300


def _made_up_plays(users: int) -> list[tuple[int, str, str]]:
    """Users who like one of four groups of ten keywords, and sometimes play a popular one."""
    rng = random.Random(6)
    plays = [(f"user{u}", f"sing{rng.randrange(10) * 4 + u % 4}" if rng.random() < 0.8 else f"hit{rng.randrange(4)}")
             for u in range(users) for _ in range(rng.randrange(1, 25))]
    plays += [("everything", f"sing{t}") for t in range(40)] + [("one", "hit0")] * 3
    rng.shuffle(plays)
    return [(i, *play) for i, play in enumerate(plays)]


def test_recommendations_suit_the_user(spark):
    plays = _made_up_plays(300)
    frame = spark.createDataFrame(plays, "line_id bigint, user string, token string")
    first: dict = defaultdict(dict)
    for line, user, token in plays:
        first[user].setdefault(token, line)
    held = {u: max(t, key=lambda token: (t[token], token)) for u, t in first.items() if len(t) >= 5}
    training = [(u, t) for _, u, t in plays if held.get(u) != t]
    known, popular = defaultdict(set), [t for t, _ in sorted(Counter(t for _, t in training).items(), key=lambda c: (-c[1], c[0]))]
    for user, token in training:
        known[user].add(token)

    out = defaultdict(dict)
    for row in song_recommendations(spark, "", plays=frame).collect():
        assert row.held_back == held.get(row.user)
        out[row.user][row["rank"]] = row.token
    for user, tokens in known.items():
        new = set(popular) - tokens
        assert sorted(out[user]) == list(range(1, min(5, len(new)) + 1))
        assert len(set(out[user].values())) == len(out[user]) and set(out[user].values()) <= new

    split = R.hold_back_newest(frame)
    recommended = R.recommend_tokens(split.where("NOT held_back").select("user", "token", "n"))
    suggested = {(r.user, r.token) for r in recommended.collect()}
    plain = sum(t in [p for p in popular if p not in known[u]][:5] for u, t in held.items())
    found = R.held_back_found(recommended, split).first()
    assert tuple(found) == (len(held), len(suggested & set(held.items())), plain)
    assert found.found > 1.5 * plain


def test_no_plays_give_no_recommendations(spark):
    assert song_recommendations(spark, "", plays=spark.createDataFrame([], "line_id bigint, user string, token string")).count() == 0


def test_numbers_have_no_gaps(spark):
    rows = R.numbered(spark.range(0, 500, 1, 7).selectExpr("id % 90 AS name"), "name").collect()
    assert sorted(r.name_id for r in rows) == list(range(90)) and len({r.name for r in rows}) == 90
