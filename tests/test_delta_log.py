"""The keyed delta log behind the streaming jobs: rows of a key are merged whatever their batch,
replays overwrite their own batch, and compaction writes the same table as a version."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import line_frame
from weft.operators.ranking import keep_one_per_key
from weft.plans.weather import WEATHERS_COLUMNS
from weft.streaming import jobs as S
from weft.streaming.delta_log import compact, current_table, write_delta

SCHEMA = "k string, v int, turn int"


def latest(rows):
    return keep_one_per_key(rows, ["k"], ["turn"])


def read(table):
    return {r.k: r.v for r in table.collect()}


def test_the_winner_is_the_same_in_any_batch_and_replays_overwrite(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="weft-log-"), "log")
    base = spark.createDataFrame([("a", 1, None), ("b", 2, None), ("c", 3, None)], SCHEMA)
    write_delta(spark.createDataFrame([("b", 20, 7), ("d", 40, 7)], SCHEMA), root, 0)
    write_delta(spark.createDataFrame([("b", 21, 8)], SCHEMA), root, 1)
    # A replay of batch 1 after a crash writes the same folder again.
    write_delta(spark.createDataFrame([("b", 22, 8), ("d", 41, 3), ("e", None, 8)], SCHEMA), root, 1)
    got = read(current_table(spark, root, "k", base, latest))
    assert got == {"a": 1, "b": 22, "c": 3, "d": 40, "e": None}
    path = compact(spark, root, "k", base, latest, 1)
    assert path.endswith("compacted/through=1")
    assert read(spark.read.parquet(path)) == got
    # A replay of the compaction rewrites it from the same inputs.
    compact(spark, root, "k", base, latest, 1)
    assert read(current_table(spark, root, "k", base, latest)) == got
    # Later batches apply on top of the compaction, which still tells late rows from new ones.
    write_delta(spark.createDataFrame([("a", 100, 1), ("b", 23, 7), ("d", 42, 9)], SCHEMA), root, 2)
    assert read(current_table(spark, root, "k", base, latest)) == {**got, "a": 100, "d": 42}
    assert read(current_table(spark, root, "k", base, latest, upto=0)) == {"a": 1, "b": 20, "c": 3, "d": 40}


def _weather_line(station: str, day: int, average: int) -> str:
    line = [" "] * 56
    for start, text in ((0, station), (24, "1999"), (28, "7"), (32, str(day)), (36, str(average)), (43, "300"), (50, "100")):
        line[start:start + len(text)] = text
    return "".join(line)


def test_an_import_keeps_no_state_and_a_late_record_loses_to_a_compacted_one(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "log")
    landing.mkdir()
    stored = spark.createDataFrame([("0000119990701", "00001", 1999, 7, 1, "19990701", 1, 1, 1),
                                    ("0000119990703", "00001", 1999, 7, 3, "19990703", 3, 3, 3)],
                                   "row_key string, station string, year int, month int, day int, ymd string, "
                                   "avg_temp int, max_temp int, min_temp int").select(*WEATHERS_COLUMNS)
    deliveries = [[(5, 1, 150), (6, 2, 160)], [(2, 1, 120), (9, 2, 190)]]  # line id, day, average; the second holds an older line
    for number, lines in enumerate(deliveries):
        rows = line_frame(spark, [_weather_line("00001", day, average) for _, day, average in lines])
        ids = {_weather_line("00001", day, average): i for i, day, average in lines}
        by_line = F.create_map(*[F.lit(part) for pair in ids.items() for part in pair])
        rows.withColumn("line_id", by_line[F.col("line")].cast("long")).coalesce(1).write.parquet(str(tmp_path / f"staged{number}"))
        next((tmp_path / f"staged{number}").glob("part-*.parquet")).rename(landing / f"{number}.parquet")
        S.await_all(S.start_weather_import(spark, str(landing), root, str(tmp_path / "checkpoint"), str(tmp_path / "bad"), stored=stored))
        assert S.compact_weathers(spark, root, stored) == number
    assert {r.day: r.avg_temp for r in S.current_weathers(spark, root, stored).collect()} == {1: 150, 2: 190, 3: 3}
    assert not (tmp_path / "checkpoint" / "import" / "state").exists()


def test_small_deltas_are_merged_without_shuffling_the_base(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="weft-log-"), "log")
    base = spark.range(1000).selectExpr("cast(id as string) as k", "cast(id as int) as v", "cast(null as int) as turn")
    write_delta(spark.createDataFrame([("5", 50, 1), ("x", 1, 1)], SCHEMA), root, 0)
    table = current_table(spark, root, "k", base, latest)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "SortMergeJoin" not in plan
    got = {r.k: r.v for r in table.collect()}
    assert len(got) == 1001 and got["5"] == 50 and got["x"] == 1 and got["6"] == 6
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        beyond = current_table(spark, root, "k", base, latest)
        assert "BroadcastExchange" not in beyond._jdf.queryExecution().executedPlan().toString()
        assert {r.k: r.v for r in beyond.collect()} == got
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
