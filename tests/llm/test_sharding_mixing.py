"""Shards and source mixes against plain-Python versions of their rules."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.rows import documents, no_documents
from weft.llm import mixing
from weft.llm.common import staged
from weft.llm.mixing import mix_sources, mixture_plan, sampling_rows, source_targets
from weft.llm.sharding import assign_shards, shard_ends


def _smallest_capacity(sizes: list[int], shards: int) -> int:
    capacity = max(sizes)
    while True:
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        if used <= shards:
            return capacity
        capacity += 1


def test_capacity_is_the_smallest_that_fits(spark):
    rng = random.Random(4)
    for _ in range(5):
        sizes = [rng.randint(1, 40) for _ in range(rng.randint(1, 30))]
        ends = shard_ends(spark.createDataFrame(list(enumerate(sizes)), "cell bigint, size bigint"), 4)
        assert ends[-1] == sum(sizes)
        assert max(b - a for a, b in zip([0, *ends], ends)) == _smallest_capacity(sizes, 4)


def test_shards_keep_equal_texts_together(spark):
    docs = documents(spark, 400)
    rows = assign_shards(docs, slot_runs=7).collect()
    assert len(rows) == docs.count()
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        homes[r["text_crc32"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert assign_shards(no_documents(spark)).count() == 0


def test_targets_reshare_what_exceeds_the_limit(spark):
    sizes = [("a", 1000), ("b", 10), ("c", 200), ("d", 0), (None, 50)]
    rows = source_targets(spark.createDataFrame(sizes, "__source string, source_size bigint"), (1, 2, 3)).collect()
    weight = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2]))
    size, fixed = dict(sizes), {}
    while True:
        left, open_weight = sum(size.values()) - sum(fixed.values()), sum(w for s, w in weight.items() if s not in fixed)
        over = {s: 3 * size[s] for s, w in weight.items() if s not in fixed and left * w / open_weight > 3 * size[s]}
        if not over:
            break
        fixed |= over
    want = {s: fixed.get(s, left * w / open_weight) for s, w in weight.items()}
    assert {r["__source"]: round(r["target"], 6) for r in rows} == {s: round(t, 6) for s, t in want.items()}


def test_taken_words_meet_the_targets(spark):
    docs = documents(spark, 300)
    rows = staged(sampling_rows(docs, "doc_id"), "mix-test")
    taken, target = defaultdict(int), {}
    mixed = mix_sources(rows, mixture_plan(rows)).collect()
    assert len(mixed) == docs.count()
    for r in mixed:
        words = r["__copies"] * r["__size"] + r["__part"]
        assert words <= 3 * r["__size"]
        taken[r["__source"]] += words
        target[r["__source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 3 for s in target)
    again = mix_sources(rows, mixture_plan(rows)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))
    empty = sampling_rows(no_documents(spark), "doc_id")
    assert mix_sources(empty, mixture_plan(empty)).count() == 0


def test_few_rows_are_sorted_where_weights_are_low(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SORTED_ROWS", 20)
    sorted_rows = []
    narrowed = mixing._narrowed
    monkeypatch.setattr(mixing, "_narrowed", lambda rows, cut: sorted_rows.append(narrowed(rows, cut)) or sorted_rows[-1])
    # Made-up documents of digits; those of the last source have no id, so their keys are equal.
    docs = spark.range(3000).select(F.when(F.col("id") % 3 < 2, F.col("id")).alias("doc_id"), F.concat_ws(" ", "id", F.lit("12 34")).alias("text"),
                                    F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    rows = staged(sampling_rows(docs, "doc_id"), "mix-test")
    plan = {r["plan_source"]: r for r in mixture_plan(rows, weights=(5, 3, 2)).collect()}
    assert sorted_rows[0].count() == 3 and sorted_rows[0].agg(F.max("n_rows")).first()[0] <= 20
    drawn = defaultdict(list)
    for r in rows.collect():
        drawn[r["__source"]].append((r["__key"], r["__tie"], r["__size"]))
    for source, p in plan.items():
        left = round(p["target"]) - p["epochs"] * p["source_size"]
        for key, tie, size in sorted(drawn[source]):
            if size >= left:
                break
            left -= size
        assert (p["cut_key"], p["cut_tie"], p["cut_words"]) == (key, tie, left)


def test_letters_of_all_scripts_weigh_alike(spark):
    texts = spark.createDataFrame([("plain",), ("हिन्दी",), ("ที่นี่",), ("1234",), ("",), (None,)], "text string")
    weights = [r[0] for r in texts.select(mixing.letter_weight(F.col("text"))).collect()]
    assert weights == [1.0, 1.0, 1.0, 0.1, 1.0, 0.1]


def test_good_documents_are_drawn_first(spark):
    # Made-up documents of one size; every second one is good, and scores below the lowest weight or missing count as that.
    docs = spark.range(4000).selectExpr("id as doc_id", "'one two' as text", "if(id < 1000, 'small', 'large') as source",
                                        "case when id % 2 = 0 then 0.9D when id % 4 = 1 then 0.0D end as quality")
    rows = staged(sampling_rows(docs, "doc_id", weight=F.col("quality")), "mix-test")
    plan = mixture_plan(rows, weights=(1, 1))
    drawn = mix_sources(rows, plan).where("__source = 'large' and __copies > 0").select(F.col("doc_id") % 2).collect()
    good = sum(r[0] == 0 for r in drawn)
    # 3,000 documents of which the mix takes a third or more: nearly nine times the rate for good ones at first.
    assert 900 < len(drawn) < 3000 and good > 0.6 * len(drawn)
