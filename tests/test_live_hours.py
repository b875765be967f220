"""Hourly figures from a stream of made-up readings, and readings beside a reference sensor."""

from __future__ import annotations

import datetime
import random

from tests.compare import line_frame
from weft.plans.sensors import against_reference
from weft.session import new_output_dir
from weft.streaming import jobs as S

START = datetime.datetime(2019, 3, 1)


def _hours(spark, deliveries) -> dict:
    """Stream ``(arrived, ts, value)`` readings, one file and one run of the stream for each delivery."""
    work, number = new_output_dir(spark, "live-hours-test"), 0
    for delivery in deliveries:
        rows = []
        for arrived, ts, value in delivery:
            rows.append((number, "f", START + arrived, f"{number},{value},{START + ts},0,0,p,"))
            number += 1
        spark.createDataFrame(rows, line_frame(spark, ["x"]).schema).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        S.await_all(S.start_live_hours(spark, f"{work}/landing", f"{work}/hours", f"{work}/late", f"{work}/checkpoint"))
    rows = S.live_hours(spark, f"{work}/hours", f"{work}/late").collect()
    return {(r["hour"] - START).total_seconds() / 3600: tuple(r)[2:] for r in rows}


def test_hours_take_readings_for_a_day(spark):
    minutes = lambda n: datetime.timedelta(minutes=n)
    readings = [(minutes(5), minutes(5), 1.0), (minutes(65), minutes(65), 4.0), (minutes(70), minutes(10), 3.0),
                (minutes(25 * 60), minutes(20), 5.0), (minutes(25 * 60 + 1), minutes(30), 900.0), (minutes(25 * 60 + 1), minutes(5), 1.0),
                (minutes(60 * 24 * 9), minutes(60 * 24 * 2), 7.0), (minutes(60 * 24 * 90), minutes(60 * 24 * 90), 0.0)]
    want = {0: (3, 1.0, 5.0, 3.0, 2), 1: (1, 4.0, 4.0, 4.0, 0), 48: (0, None, None, None, 1)}
    assert _hours(spark, [readings]) == want
    assert _hours(spark, [readings[:2], readings[2:5], readings[5:]]) == want


def test_latest_reading_of_the_reference(spark):
    rng = random.Random(9)
    rows = {(point, START + datetime.timedelta(minutes=20 * rng.randrange(400))): float(rng.randrange(90)) for point in "rab" for _ in range(60)}
    frame = spark.createDataFrame([(*key, value) for key, value in rows.items()], "point_id string, ts timestamp_ntz, value double")
    want = []
    for (point, ts), value in rows.items():
        shown = max(((t, v) for (p, t), v in rows.items() if p == "r" and t <= ts), default=(None, None))
        if point != "r":
            age = None if shown[0] is None else int((ts - shown[0]).total_seconds())
            want.append((point, ts, value, *shown, age, None if age is None else value - shown[1]))
    assert sorted(map(str, map(tuple, against_reference(frame, "r").collect()))) == sorted(map(str, want))
    alone = against_reference(frame, "nobody")
    assert alone.count() == len(rows) and alone.where("ref_ts IS NOT NULL").count() == 0
