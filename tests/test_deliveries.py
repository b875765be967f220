"""Deliveries that come late, come again or are taken back, against plain dictionaries."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, line_frame
from weft.jobs import weather_deliveries as jobs
from weft.jobs.common import read_keyed, read_lines
from weft.plans.weather_sql import IMPORTED_WEATHERS_SQL
from weft.session import new_output_dir
from weft.sinks import deliveries as D

ROWS = "key string, value string, line bigint"


def _held(start: dict, sent: dict[str, dict]) -> set:
    rows = {key: (value, -1) for key, value in start.items()}
    for delivery in sent.values():
        for key, (value, line) in delivery.items():
            if line > rows.get(key, (None, -1))[1]:
                rows[key] = (value, line)
    return {(key, value) for key, (value, _) in rows.items()}


def test_table_is_what_its_deliveries_make_of_it(spark):
    rng = random.Random(4)
    root, bucket = new_output_dir(spark, "deliveries-test"), F.substring("key", 1, 1)
    start = {f"{b}{i}": rng.choice([None, "old"]) for b in "abcd" for i in range(5)}
    D.start_table(spark.createDataFrame(list(start.items()), "key string, value string"), root, bucket)
    sent: dict[str, dict] = {}
    read = lambda: {tuple(r) for r in D.delivered_table(spark, root).collect()}
    assert read() == _held(start, sent)
    line = 100
    for step in range(9):
        name, before = f"d{rng.randrange(3)}", {p.bucket: p.path for p in D.table_parts(spark, root) if p.kind == D.TABLE}
        touched = {key[0] for key in sent.get(name, {})}
        if step % 3 == 2:
            D.withdraw_delivery(spark, root, name, "key", bucket)
            sent.pop(name, None)
        else:
            letters = rng.sample("abce", 2)  # "e" holds no row before the first delivery
            rows = {f"{b}{rng.randrange(8)}": (rng.choice([None, f"new{step}"]), line + i) for i, b in enumerate(letters)}
            line += rng.choice([-20, 20])  # later deliveries may bring earlier lines
            D.import_delivery(spark.createDataFrame([(k, *v) for k, v in rows.items()], ROWS), root, name, "key", "line", bucket)
            sent[name] = rows
            touched |= {key[0] for key in rows}
        assert read() == _held(start, sent)
        after = {p.bucket: p.path for p in D.table_parts(spark, root) if p.kind == D.TABLE}
        assert all(after[b] == path for b, path in before.items() if b[-1] not in touched)
    parts = D.table_parts(spark, root)
    D.withdraw_delivery(spark, root, "never sent", "key", bucket)
    D.start_table(spark.createDataFrame([("x", "y")], "key string, value string"), root, bucket)
    assert D.table_parts(spark, root) == parts


def test_empty_start_and_last_delivery_withdrawn(spark):
    root, bucket = new_output_dir(spark, "deliveries-test"), F.substring("key", 1, 1)
    D.start_table(spark.createDataFrame([], "key string, value string"), root, bucket)
    D.import_delivery(spark.createDataFrame([("a", "1", 1)], ROWS), root, "only", "key", "line", bucket)
    assert D.delivered_table(spark, root).count() == 1
    D.withdraw_delivery(spark, root, "only", "key", bucket)
    assert D.delivered_table(spark, root).count() == 0


def test_all_deliveries_together_equal_one_import(spark, sf0001):
    out, lines = new_output_dir(spark, "deliveries-test"), read_lines(spark, sf0001, "weather_lines")
    for third in (2, 0, 1):
        jobs.import_weather_delivery(lines.where(F.col("line_id") % 3 == third), read_keyed(spark, sf0001, "weathers"), out, f"part {third}")
    assert_same_rows(jobs.delivered_weathers(spark, out), IMPORTED_WEATHERS_SQL, sf0001)


def _line(mean: int, month: int = 1) -> str:
    return f"07315 0219 400250000731 2010{month:4d}  1 {mean:6d} {mean + 10:6d} {mean - 10:6d} 1 4 7"


def test_report_follows_corrected_and_withdrawn_files(spark):
    out = new_output_dir(spark, "report-test")
    report = lambda: sorted(tuple(r) for r in jobs.current_monthly_report(spark, out).collect())
    jobs.update_monthly_report(line_frame(spark, [_line(5), _line(-8), "# a note"], "a").unionByName(line_frame(spark, [_line(7, 2)], "b")), out)
    assert report() == [(1, 15, -18, -1, 2), (2, 17, -3, 7, 1)]
    for _ in range(2):  # sending a file again unchanged changes nothing
        jobs.update_monthly_report(line_frame(spark, [_line(3)], "a"), out)
        assert report() == [(1, 13, -7, 3, 1), (2, 17, -3, 7, 1)]
    jobs.update_monthly_report(line_frame(spark, ["cut short"], "a"), out)
    assert report() == [(2, 17, -3, 7, 1)]
    jobs.withdraw_weather_files(jobs.reported_files(spark, out).where("file_name = 'b'"), out)
    assert report() == []
