"""Physical-plan checks: the jobs stay in the JVM, push filters and projections into the scan,
and read their input the expected number of times."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from weft.jobs import plays, sensors, tables, text, weather
from weft.plans import weather as W
from weft.sources.lines import read_line_table

BATCH_JOBS = [
    weather.monthly_stats_by_station, weather.station_year_extremes, weather.rolling_7day_mean,
    weather.forecast_exponential_smoothing, weather.temperature_anomaly, weather.hottest_days_top_k,
    weather.weather_line_quality, weather.forecast_linear_trend, weather.station_coverage_gaps,
    sensors.sensor_gaps, sensors.sensor_flatline_runs, sensors.sensor_outliers,
    sensors.sensor_quantiles_approx, plays.user_keyword_stats, plays.keyword_daily_counts,
    plays.approx_distinct_users_per_keyword, text.tokenize_lines, text.bucket_token_counts,
    text.approx_distinct_words, tables.unpivot_cells, tables.scan_table,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_lookup_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(weather.weather_for_day(spark, sf0001, "07315", "19910101"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(row_key,0731519910101\)", plan)
    assert "ReadSchema: struct<row_key:string,station:string,ymd:string,avg_temp:int,max_temp:int,min_temp:int>" in plan


def test_projected_scan_reads_three_columns(spark, sf0001):
    plan = _plan(tables.scan_table(spark, sf0001))
    assert "ReadSchema: struct<row_key:string,max_temp:int,min_temp:int>" in plan


def test_monthly_report_reads_the_lines_once(spark, sf0001):
    records, _ = W.parse_daily_weather(read_line_table(spark, f"{sf0001}/weather_lines.parquet"))
    report = W.monthly_report(records, spark.read.parquet(f"{sf0001}/month_stats.parquet"))
    plan = _plan(report)
    assert plan.count("weather_lines.parquet") == 1


def test_parse_runs_once_under_filters(spark, sf0001):
    records, _ = W.parse_daily_weather(read_line_table(spark, f"{sf0001}/weather_lines.parquet"))
    plan = _plan(W.day_table(records).where(F.col("month") == 1))
    assert plan.count("RLIKE(") == 7


def test_latest_per_station_day_is_a_hash_aggregation(spark, sf0001):
    records, _ = W.parse_daily_weather(read_line_table(spark, f"{sf0001}/weather_lines.parquet"))
    plan = _plan(W.day_table(records))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_small_import_updates_leave_the_stored_table_in_place(spark, tmp_path):
    from weft.jobs.common import merge_rows
    stored = spark.range(5000).selectExpr("cast(id as string) as row_key", "cast(id as int) as v")
    updates = spark.createDataFrame([("7", -7), ("new", 1)], "row_key string, v int")
    merged = merge_rows(stored, updates, "row_key", str(tmp_path / "small"))
    plan = _plan(merged)
    assert "BroadcastExchange" in plan and "SortMergeJoin" not in plan
    rows = {r.row_key: r.v for r in merged.collect()}
    assert len(rows) == 5001 and rows["7"] == -7 and rows["new"] == 1 and rows["8"] == 8
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = merge_rows(stored, updates, "row_key", str(tmp_path / "large"))
        assert "SortMergeJoin" in _plan(large)
        assert {r.row_key: r.v for r in large.collect()} == rows
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
