"""Comparing Spark results with DuckDB reference SQL, and building small line tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL with every Parquet table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def assert_same_rows(spark_df, sql: str, data_dir: str, digits: int = 6, ordered: bool = False):
    """The Spark DataFrame and the SQL give the same columns and the same rows (as a multiset,
    or in order with ``ordered``); doubles are compared after rounding to ``digits``."""
    columns, expected = duck_rows(sql, data_dir)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    got = [tuple(_norm(v, digits) for v in row) for row in spark_df.collect()]
    want = [tuple(_norm(v, digits) for v in row) for row in expected]
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (
            f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}; "
            f"{len(got)} rows vs {len(want)}")
    return got


def line_frame(spark, lines: list[str], file_name: str = "f.txt"):
    """A line table with ids 0..n-1 for small hand-written inputs."""
    rows = [(i, file_name, datetime.datetime(2020, 1, 1), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, arrived timestamp_ntz, line string")


def weather_records(spark, rows: list[tuple]):
    """Typed daily records for made-up tuples of station, year, month, day, mean, maximum, minimum."""
    from weft.plans.weather import parse_daily_weather

    lines = [f"{st} 0219 400250000731 {y:4d}{m:4d}{d:3d} {a:6d} {hi:6d} {lo:6d} 1 4 7" for st, y, m, d, a, hi, lo in rows]
    records, bad = parse_daily_weather(line_frame(spark, lines))
    assert bad.count() == 0
    return records
