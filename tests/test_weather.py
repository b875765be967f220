"""Daily weather jobs: small exact cases and reference SQL over the sample tables."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, line_frame, weather_records
from weft.jobs import weather as jobs
from weft.plans import weather as W
from weft.plans import weather_sql as S
from weft.sinks.versions import read_latest_version

# Daily weather lines made up for the test, in the fixed-width layout.
SAMPLE = [
    "61307 0219 400250000731 2011  2  3    -37    -12    -66 1 4 7",
    "61307 0219 400250000731 2011  2  4     -9     25    -71 1 4 7",
    "61308 0219 400250000731 2012  2  3     12     48    -17 1 4 7",
    "61307 0219 400250000731 2011 10 20    133    190     71 1 4 7",
    "61307 0219 400250000731 2011 11  2     58    111      9 1 4 7",
    "61307 0219 400250000731 2011 12 30    -14     22    -98 1 4 7",
]


def test_monthly_statistics_exact(spark):
    records, bad = W.parse_daily_weather(line_frame(spark, SAMPLE))
    got = {r.month: (r.max_temp, r.min_temp, r.avg_temp)
           for r in W.monthly_statistics(records).collect()}
    assert got == {2: (48, -71, -11), 10: (190, 71, 133), 11: (111, 9, 58), 12: (22, -98, -14)}
    assert bad.count() == 0


def test_forecast_and_import_keys(spark):
    records, _ = W.parse_daily_weather(line_frame(spark, SAMPLE))
    forecast = {r.row_key: r for r in W.forecast_temperature(records, "20210101").collect()}
    assert len(forecast) == 5
    feb = forecast["6130702"]
    assert (feb.max_temp, feb.avg_temp, feb.min_temp) == (6, -23, -68)
    assert W.import_weather(records, None).count() == 6
    stations = sorted(r.row_key for r in W.station_table(records).collect())
    assert stations == ["Ql-61307-ql", "Ql-61308-ql"]


def test_dirty_lines_are_classified(spark):
    # Dirty lines made up for the test.
    lines = SAMPLE[:1] + [
        "",                                                   # empty
        "   \t ",                                             # blank
        "61307 0219 400250000731 2011  2  3    -37    -12",   # cut short
        "61307 0219 400250000731 2011  2  3    N/A    -12    -66 1 4 7",
        "61307 0219 400250000731 2011  2  3    -37  12345    -66 1 4 7",  # five-digit maximum
        "61307 0219 400250000731 2011  2  3    -37    -12    -66 1 4 7\r",
        "# comment line, station 61307, units 0.1C, padded to be long enough ....",
    ]
    classified = {r.line_id: r.status for r in W.classify_daily_lines(line_frame(spark, lines)).collect()}
    assert classified == {0: "valid", 1: "blank", 2: "blank", 3: "bad", 4: "bad", 5: "valid",
                          6: "valid", 7: "bad"}
    records, _ = W.parse_daily_weather(line_frame(spark, lines))
    assert {r.line_id: r.max_temp for r in records.collect()}[5] == 12345


def test_fail_mode_raises(spark):
    records, _ = W.parse_daily_weather(line_frame(spark, SAMPLE + ["short line"]), on_error="fail")
    with pytest.raises(Exception, match="bad weather line"):
        records.collect()


def test_upsert_is_idempotent(spark, sf001):
    records, _ = W.parse_daily_weather(spark.read.parquet(f"{sf001}/weather_lines.parquet"))
    base = spark.read.parquet(f"{sf001}/month_stats.parquet")
    once = W.upsert_sequence(records, base)
    twice = W.upsert_sequence(records, once)
    assert sorted(once.collect()) == sorted(twice.collect())


CASES = [
    (jobs.parse_daily_weather, S.PARSED_DAILY_WEATHER_SQL),
    (jobs.monthly_max_temperature, S.MONTHLY_MAX_TEMPERATURE_SQL),
    (jobs.monthly_min_temperature, S.MONTHLY_MIN_TEMPERATURE_SQL),
    (jobs.monthly_avg_temperature, S.MONTHLY_AVG_TEMPERATURE_SQL),
    (jobs.monthly_report, S.MONTHLY_REPORT_SQL),
    (jobs.upsert_columns, S.UPSERTED_MONTH_STATS_SQL),
    (jobs.forecast_temperature, S.FORECAST_TEMPERATURE_SQL),
    (jobs.import_stations, S.STATION_TABLE_SQL),
    (jobs.import_weather, S.IMPORTED_WEATHERS_SQL),
    (jobs.weather_line_quality, S.LINE_QUALITY_SQL),
    (jobs.monthly_stats_by_station, S.MONTHLY_STATS_BY_STATION_SQL),
    (jobs.monthly_stats_by_year_month, S.MONTHLY_STATS_BY_YEAR_MONTH_SQL),
    (jobs.weather_late_corrections, S.LATE_CORRECTIONS_SQL),
    (jobs.forecast_backtest, S.FORECAST_BACKTEST_SQL),
    (jobs.station_year_extremes, S.STATION_YEAR_EXTREMES_SQL),
    (jobs.hottest_days_top_k, S.HOTTEST_DAYS_SQL),
    (jobs.temperature_anomaly, S.TEMPERATURE_ANOMALY_SQL),
    (jobs.monthly_report_dedup, S.MONTHLY_REPORT_DEDUP_SQL),
    (jobs.rolling_7day_mean, S.ROLLING_7DAY_MEAN_SQL),
    (jobs.station_coverage_gaps, S.COVERAGE_GAPS_SQL),
    (jobs.forecast_linear_trend, S.LINEAR_TREND_SQL),
    (jobs.station_yearly_coverage, S.STATION_YEARLY_COVERAGE_SQL),
    (jobs.weather_import_history, S.IMPORT_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, data_dir), sql, data_dir, digits=6)


def test_monthly_report_is_ordered(spark, sf001):
    months = [r.month for r in jobs.monthly_report(spark, sf001).collect()]
    assert months == sorted(months)


def test_exponential_smoothing_matches_recurrence(spark, sf0001):
    records, _ = W.parse_daily_weather(spark.read.parquet(f"{sf0001}/weather_lines.parquet"))
    got = {r.station: r for r in W.exponential_smoothing(records, 0.3).collect()}
    by_station: dict[str, list] = {}
    for r in W.day_table(records).collect():
        try:
            date = datetime.date(r.year, r.month, r.day)
        except ValueError:
            continue
        by_station.setdefault(r.station, []).append((date, r.avg_temp))
    assert set(got) == set(by_station)
    for station, rows in by_station.items():
        rows.sort()
        level = None
        for _, x in rows:
            level = x if level is None else 0.3 * x + 0.7 * level
        assert got[station].n_days == len(rows)
        assert got[station].level == pytest.approx(level, rel=1e-9)
        assert got[station].last_ymd == f"{rows[-1][0]:%Y%m%d}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_station_days_estimate(spark, scale):
    import os
    from tests.compare import duck_rows
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sql = S.WEATHER_RECORDS_CTE + """
    SELECT year, count(DISTINCT (station, month, day)), count(*) FROM records GROUP BY year"""
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(sql, data_dir)[1]}
    got = {r.year: (r.station_days, r.n_records) for r in jobs.approx_station_days_per_year(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for year, (days, n) in exact.items():
        assert got[year][1] == n
        assert abs(got[year][0] - days) <= 0.05 * days


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_quantiles_are_values_within_rank_error(spark, scale):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    records, _ = W.parse_daily_weather(spark.read.parquet(f"{data_dir}/weather_lines.parquet"))
    values: dict[int, list[int]] = {}
    for r in records.select("month", "avg_temp").collect():
        values.setdefault(r.month, []).append(r.avg_temp)
    for r in jobs.monthly_quantiles_approx(spark, data_dir).collect():
        xs = sorted(values[r.month])
        n = len(xs)
        assert r.n_records == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks
            assert min(abs(k - q * n) for k in range(ranks[0], ranks[-1] + 1)) <= 0.01 * n + 1e-9


def test_station_clusters_cover_every_station(spark, sf001):
    records, _ = W.parse_daily_weather(spark.read.parquet(f"{sf001}/weather_lines.parquet"))
    clusters = W.station_clusters(records, k=3).collect()
    stations = {r.station for r in records.select("station").distinct().collect()}
    assert {r.station for r in clusters} == stations
    assert {r.cluster for r in clusters} <= {0, 1, 2}
    assert all(len(r.profile) == 12 and r.distance >= 0 for r in clusters)


def test_heat_waves_cross_months_and_skip_impossible_days(spark):
    days = [(6, 29, 360), (6, 30, 371), (7, 1, 371), (7, 2, 349), (7, 3, 400), (7, 4, 400), (7, 6, 400),
            (6, 31, 900), (8, 1, 350), (8, 2, 32766), (8, 3, 350)]
    rows = [("61307", 2011, m, d, 1, hi, 0) for m, d, hi in days] + [("61307", 2011, 6, 29, 1, 355, 0)]
    found = [tuple(r) for r in W.heat_waves(weather_records(spark, rows)).collect()]
    assert found == [("61307", "20110629", "20110701", 3, 371, "20110630")]


def test_late_corrections_by_hand(spark):
    rows = [("61307", 2011, 2, 3, 1, 2, 0), ("61307", 2011, 2, 3, 1, 2, 0), ("61307", 2011, 2, 3, 1, 9, 0),
            ("61307", 2011, 2, 4, 1, 2, 0), ("61307", 2011, 2, 4, 1, 2, 0)]
    assert [tuple(r) for r in W.late_corrections(weather_records(spark, rows)).collect()] == [("6130720110203", 3, 2, 2, "f.txt")]


def test_anomaly_by_hand(spark):
    records = weather_records(spark, [("61307", 2011, 2, 3, 10, 50, -5), ("61307", 2012, 2, 3, 20, 50, -9), ("61307", 2012, 2, 3, 30, 60, -9)])
    anomalies = {r.ymd: (r.normal, r.anomaly) for r in W.temperature_anomaly(records).collect()}
    assert anomalies == {"20110203": (20.0, -10.0), "20120203": (20.0, 10.0)}


def test_monthly_jobs_fill_one_table_and_imports_rerun(spark, sf0001, tmp_path):
    out = str(tmp_path)
    for job in (jobs.monthly_max_temperature, jobs.monthly_min_temperature, jobs.monthly_avg_temperature):
        job(spark, sf0001, out=out)
    got = read_latest_version(spark, f"{out}/month_stats")
    want = jobs.monthly_report(spark, sf0001)
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    first, again = (sorted(map(str, jobs.import_weather(spark, sf0001, out=out).collect())) for _ in range(2))
    assert first == again
    assert jobs.weather_for_day(spark, sf0001, out=out).count() == 1
    stations = jobs.import_stations(spark, sf0001, out=out)
    assert jobs.import_stations(spark, sf0001, out=out).count() == stations.count()


def test_newer_text_file_wins_whatever_its_size(spark, tmp_path):
    folder = tmp_path / "weather_lines"
    folder.mkdir()
    line = "61307 0219 400250000731 2011  2  3 {:6d}    -12    -66 1 4 7\n"
    for name, times, value, age in (("b.txt", 1, 11, 1000), ("a.txt", 2000, 22, 0)):
        (folder / name).write_text(line.format(value) * times)
        os.utime(folder / name, (1_600_000_000 - age,) * 2)
    records = jobs.parse_daily_weather(spark, str(tmp_path), out=str(tmp_path / "out"))
    assert [r.avg_temp for r in W.day_table(records).collect()] == [22]


def test_a_delivery_fills_all_tables_and_can_be_rerun(spark, sf0001, tmp_path):
    out = str(tmp_path)

    def tables():
        return [sorted(map(str, read_latest_version(spark, f"{out}/{name}").collect()))
                for name in ("weathers", "stations", "month_stats", "forecast")]

    jobs.update_weather_tables(spark, sf0001, out)
    first = tables()
    jobs.update_weather_tables(spark, sf0001, out)
    assert tables() == first and all(first)
    overview = jobs.stored_forecasts(spark, out)
    assert overview.count() == len(first[3])
    assert overview.agg(F.min("n_days")).first()[0] > 0


def test_a_delivery_is_read_once_for_the_import_and_once_for_all_else(spark, sf0001, tmp_path, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def seen(month):
        read.add(1)
        return month

    records = weather_records(spark, [("61307", 2011, 1 + i % 12, 3, i, i + 9, i - 9) for i in range(60)])
    monkeypatch.setattr(jobs, "_records", lambda *_: records.withColumn("month", F.udf(seen, "int")("month")))
    assert jobs.update_weather_tables(spark, sf0001, str(tmp_path)).count() == 12
    assert read.value == 2 * 60


def test_station_months_stand_for_their_records(spark):
    records = weather_records(spark, [
        ("61307", 2011, 2, 3, -9, 5, -30), ("61307", 2011, 2, 3, -9, 5, -30), ("61307", 2012, 2, 4, -17, 32766, -9999),
        ("61308", 2011, 2, 3, 4, 8, 1), ("61308", 2011, 13, 3, 7, 7, 7)])
    without = records.select("station", "month", *[F.lit(None).cast("int").alias(m) for m in W.MEASURES]).limit(1)
    records = records.unionByName(without.withColumn("month", F.lit(5)), allowMissingColumns=True).unionByName(
        without.withColumn("station", F.lit(None).cast("string")), allowMissingColumns=True)
    months = W.station_months(records)
    for report in (W.station_table, W.monthly_statistics, lambda r: W.monthly_statistics(r, ["avg"]),
                   lambda r: W.forecast_temperature(r, "20210101")):
        want, got = report(records), report(months)
        assert got.schema == want.schema
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert months.count() == 5
    assert W.forecast_temperature(W.station_months(records.limit(0)), "20210101").count() == 0


def test_next_day_forecast_beats_repeating_the_last_value(spark, sf001, tmp_path):
    rows = jobs.next_day_forecast(spark, sf001, out=str(tmp_path)).collect()
    errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert errors.n_days == sum(r.avg_temp is not None for r in rows) > 3000
    assert errors.mean_absolute_error < errors.last_value_error
    assert all(abs(r.predicted) < 2000 for r in rows)
    assert sum(r.avg_temp is None for r in rows) == len({r.station for r in rows})
