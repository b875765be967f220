"""Sensor jobs: the cleaning rules on small lines and reference SQL over the sample tables."""

from __future__ import annotations

import datetime
import os

import pytest

from tests.compare import assert_same_rows, line_frame
from weft.jobs import sensors as jobs
from weft.plans import sensors as P
from weft.plans import sensors_sql as S

# Readings made up for the test, after the header that the export format has; the last two lines
# add a quoted repeat and a second header.
CSV = [
    "id,value,dateTime,quality,error,pointId,",
    "21,3.5,2018-04-02 08:00:10,1,0,50214,",
    "22,3.75,2018-04-02 08:15:10,1,0,50214,",
    "23,4.0,2018-04-02 08:30:12,1,0,50214,",
    "24,118.25,2018-04-03 09:01:00,1,0,50214,",
    '"31","7.5","2018-04-03 09:01:00","1","0","50214",',
    "id,value,dateTime,quality,error,pointId,",
]


def test_cleaning_and_one_value_per_key(spark):
    readings, bad = P.parse_sensor_csv(line_frame(spark, CSV))
    assert readings.count() == 5 and bad.count() == 0
    store = {r.row_key: r.value for r in P.import_sensor_readings(readings, None).collect()}
    assert len(store) == 4
    assert store["50214-QL-2018-04-03 09:01:00"] == 118.25


def test_bad_line_reasons(spark):
    # Clean and broken lines made up for the test.
    lines = ["", "   ", "\ufeffid,value,dateTime,quality,error,pointId,",
             "5,,2016-01-01 00:00:00,0,0,1,", "6,null,2016-01-01 00:00:00,0,0,1,",
             "7,1.5,2016-01-01", "  8,2.5,2016-01-01T00:00:00,0,0,1, ", "x,3,2016-01-01 00:00:01,0,0,1,"]
    classified = {r.line_id: (r.status, r.id) for r in P.classify_sensor_lines(line_frame(spark, lines)).collect()}
    assert classified == {0: ("blank", None), 1: ("blank", None), 2: ("header", None),
                          3: ("bad_value", None), 4: ("bad_value", None),
                          5: ("too_few_fields", None), 6: ("valid", 8), 7: ("valid", None)}


def test_missing_id_ranks_first(spark):
    # Three readings of one key, made up for the test.
    lines = ["9,5.0,2016-01-01 00:00:00,0,0,1,", "x,7.0,2016-01-01 00:00:00,0,0,1,",
             "1,3.0,2016-01-01 00:00:00,0,0,1,"]
    readings, _ = P.parse_sensor_csv(line_frame(spark, lines))
    assert [r.value for r in P.one_per_key(readings).collect()] == [7.0]


CASES = [
    (jobs.parse_sensor_csv, S.PARSED_SENSOR_CSV_SQL),
    (jobs.sensor_bad_lines, S.SENSOR_BAD_LINES_SQL),
    (jobs.import_sensor_readings, S.IMPORTED_SENSOR_STORE_SQL),
    (jobs.sensor_duplicate_report, S.SENSOR_DUPLICATES_SQL),
    (jobs.sensor_latest_value, S.SENSOR_LATEST_VALUE_SQL),
    (jobs.sensor_hourly_stats, S.SENSOR_HOURLY_STATS_SQL),
    (jobs.sensor_daily_stats, S.SENSOR_DAILY_STATS_SQL),
    (jobs.sensor_gaps, S.SENSOR_GAPS_SQL),
    (jobs.sensor_value_changes, S.SENSOR_VALUE_CHANGES_SQL),
    (jobs.sensor_flatline_runs, S.SENSOR_FLATLINE_RUNS_SQL),
    (jobs.sensor_outliers, S.SENSOR_OUTLIERS_SQL),
    (jobs.sensor_line_quality, S.SENSOR_LINE_QUALITY_SQL),
    (jobs.sensor_point_coverage, S.SENSOR_POINT_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, data_dir), sql, data_dir, digits=6)


def test_quantiles_are_values_within_rank_error(spark, sf001):
    table = P.reading_table(P.parse_sensor_csv(spark.read.parquet(f"{sf001}/sensor_lines.parquet"))[0])
    values: dict[str, list[float]] = {}
    for r in table.collect():
        values.setdefault(r.point_id, []).append(r.value)
    for r in P.quantiles(table).collect():
        xs = sorted(values[r.point_id])
        n = len(xs)
        assert r.n_readings == n
        for q, got in ((0.5, r.p50), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks, "quantile must be one of the values"
            assert min(abs(k - q * n) for k in range(ranks[0], ranks[-1] + 1)) <= 0.01 * n + 1e-9


def test_series_do_not_depend_on_partitioning(spark, sf001):
    table = P.reading_table(P.parse_sensor_csv(spark.read.parquet(f"{sf001}/sensor_lines.parquet"))[0])
    a = sorted(P.gaps(table, 3600).collect())
    b = sorted(P.gaps(table.repartition(3), 3600).collect())
    assert a == b


def test_value_changes_of_tables_dealt_out_by_day(spark):
    # Readings made up for the test: repeated keys, one time written in two ways, and missing ids, values and points.
    rows = [(1, 5.0, "2018-04-02 08:00:00", "7"), (1, 5.0, "2018-04-02 08:00:00", "7"), (None, 6.0, "2018-04-02 08:00:00", "7"),
            (2, 9.0, "2018-04-02 23:00:00", "7"), (3, None, "2018-04-02T23:00:00", "7"), (4, 9.0, "2018-04-04 00:00:00", "7"),
            (5, 8.0, "2018-04-04T00:00:01", "7"), (6, 8.5, "2018-04-04 00:00:01", "7"), (7, None, "2018-04-05 00:00:00", "7"),
            (8, 1.0, "2018-02-30 00:00:00", "7"), (9, 1.0, None, "7"), (9, 1.0, "2018-04-02 08:00:00", None), (1, 3.0, "2018-04-02 08:00:00", "8")]
    readings = spark.createDataFrame(rows, "id bigint, value double, date_time string, point_id string")
    got, plain = (sorted(map(tuple, P.value_changes(P.reading_table(readings, by_day)).collect())) for by_day in (True, False))
    day = datetime.datetime(2018, 4, 2, 8)
    assert got == plain == [("7", day, 6.0, None), ("7", day.replace(hour=23), 9.0, 6.0), ("7", datetime.datetime(2018, 4, 4, 0, 0, 1), 8.0, 9.0),
                            ("8", day, 3.0, None)]


def test_value_changes_shuffle_the_readings_twice(spark, sf001):
    changes = jobs.sensor_value_changes(spark, sf001)
    changes.collect()
    plan = changes._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    shuffles = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Exchange")]
    # By key, then by point and day; the others, of which a broadcast may replace one, carry a row per point and day.
    assert len(shuffles) in (3, 4)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from weft.jobs import plays as play_jobs
    from weft.plans import plays_sql
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(jobs.sensor_hourly_stats(spark, sf001), S.SENSOR_HOURLY_STATS_SQL, sf001)
        assert_same_rows(jobs.sensor_gaps(spark, sf001), S.SENSOR_GAPS_SQL, sf001)
        assert_same_rows(play_jobs.keyword_weekly_trend(spark, sf001),
                         plays_sql.KEYWORD_WEEKLY_TREND_SQL, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_fail_mode_raises_on_a_bad_line(spark):
    # A short line made up for the test.
    readings, _ = P.parse_sensor_csv(line_frame(spark, CSV + ["5,1.0,2016"]), on_error="fail")
    with pytest.raises(Exception, match="bad sensor line"):
        readings.collect()
    clean, _ = P.parse_sensor_csv(line_frame(spark, CSV), on_error="fail")
    assert clean.count() == 5


def test_a_line_break_inside_a_value_is_no_number(spark):
    # Made up for the test: a carriage return at the end of the value field.
    readings, bad = P.parse_sensor_csv(line_frame(spark, ["1,4.0\r,2018-04-02 08:00:10,1,0,50214,"]))
    assert readings.count() == 0 and bad.count() == 1
