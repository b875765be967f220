"""Every report on a few made-up lines, with answers worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from tests.compare import line_frame, weather_records
from weft.plans import plays as P
from weft.plans import sensors as S
from weft.plans import weather as W


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=lambda row: [str(v) for v in row])


def _day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def _time(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


# ---- weather: station, year, month, day, mean, maximum, minimum, made up for the tests


def test_coverage_gaps(spark):
    records = weather_records(spark, [
        ("61307", 2011, 2, 27, 1, 2, 0), ("61307", 2011, 2, 27, 5, 6, 4), ("61307", 2011, 2, 30, 1, 2, 0),
        ("61307", 2011, 3, 1, 1, 2, 0), ("61307", 2011, 3, 5, 1, 2, 0), ("61308", 2012, 2, 29, 1, 2, 0)])
    assert _rows(W.coverage_gaps(records)) == [
        ("61307", "20110227", "20110305", 3, 4, 3), ("61308", "20120229", "20120229", 1, 0, 0)]


def test_extremes_take_the_earliest_day_of_a_tie(spark):
    records = weather_records(spark, [
        ("61307", 2011, 7, 2, 1, 300, 50), ("61307", 2011, 7, 1, 1, 300, 60), ("61307", 2011, 12, 9, 1, 10, -80),
        ("61307", 2011, 12, 8, 1, 10, -80), ("61307", 2011, 12, 8, 1, 10, -80), ("61307", 2012, 1, 1, 1, 9, 3)])
    assert _rows(W.station_year_extremes(records)) == [
        ("61307", 2011, 300, "20110701", -80, "20111208", 4), ("61307", 2012, 9, "20120101", 3, "20120101", 1)]


def test_hottest_days_order_ties_by_key(spark):
    records = weather_records(spark, [
        ("61308", 2011, 7, 1, 1, 300, 0), ("61307", 2011, 7, 1, 1, 300, 0), ("61307", 2011, 7, 2, 1, 310, 0),
        ("61307", 2011, 7, 2, 1, 250, 0), ("61307", 2011, 8, 31, 1, 99, 0)])
    assert _rows(W.hottest_days(records, 2)) == [
        (7, 1, "6130720110701", "61307", 300), (7, 2, "6130820110701", "61308", 300),
        (8, 1, "6130720110831", "61307", 99)]


def test_rolling_mean_spans_seven_calendar_days(spark):
    records = weather_records(spark, [
        ("61307", 2011, 2, 26, 10, 0, 0), ("61307", 2011, 3, 1, 20, 0, 0), ("61307", 2011, 3, 4, 60, 0, 0),
        ("61307", 2011, 3, 5, 100, 0, 0), ("61307", 2011, 2, 31, 999, 0, 0)])
    assert _rows(W.rolling_mean_7day(records)) == [
        ("61307", "20110226", 10, 1, 10.0), ("61307", "20110301", 20, 2, 15.0),
        ("61307", "20110304", 60, 3, 30.0), ("61307", "20110305", 100, 3, 60.0)]


def test_backtest_truncates_towards_zero(spark):
    records = weather_records(spark, [
        ("61307", 2018, 2, 1, -3, 0, 0), ("61307", 2019, 2, 1, -4, 0, 0), ("61307", 2020, 2, 1, 5, 0, 0),
        ("61307", 2020, 2, 2, 6, 0, 0), ("61307", 2021, 2, 1, 900, 0, 0), ("61307", 2020, 3, 1, 7, 0, 0)])
    assert _rows(W.forecast_backtest(records, 2020)) == [("61307", 2, -3, 5, 8)]


def test_linear_trend_needs_three_years(spark):
    records = weather_records(spark, [
        ("61307", 2018, 2, 1, 10, 0, 0), ("61307", 2019, 2, 1, 10, 0, 0), ("61307", 2019, 2, 2, 30, 0, 0),
        ("61307", 2020, 2, 1, 30, 0, 0), ("61307", 2019, 3, 1, 1, 0, 0), ("61307", 2020, 3, 1, 1, 0, 0)])
    (row,) = W.linear_trend_forecast(records, 2021).collect()
    assert tuple(row)[:3] == ("61307", 2, 3)
    assert (row.slope, row.forecast) == (pytest.approx(10.0), pytest.approx(40.0))


def test_import_history_keeps_changes_and_changes_back(spark):
    lines = [f"61307 0219 400250000731 2011   2  3 {a:6d}      9      1 1 4 7" for a in (5, 5, 6, 5)]
    stored = spark.createDataFrame(
        [("6130720110203", 5, 9, 1), ("6130720110204", None, None, None)],
        "row_key string, avg_temp int, max_temp int, min_temp int")
    got = [(r.row_key, r.version, r.line_id, r.avg_temp, r.is_current)
           for r in W.import_history(line_frame(spark, lines), stored).collect()]
    assert sorted(got) == [("6130720110203", 1, None, 5, False), ("6130720110203", 2, 2, 6, False),
                           ("6130720110203", 3, 3, 5, True), ("6130720110204", 1, None, None, True)]


def test_forecast_of_a_station_with_one_day(spark):
    records = weather_records(spark, [("61307", 2011, 12, 31, 42, 0, 0), ("61307", 2011, 11, 31, 7, 0, 0)])
    forecast = W.next_day_forecast(W.next_day_rows(records))
    assert _rows(forecast.drop("last")) == [("61307", "20120101", None, 42.0)]


# ---- sensors: export lines made up for the tests


def _table(spark, readings: list[tuple]):
    lines = [f"{i},{value},{time},1,0,{point}," for i, (point, time, value) in enumerate(readings)]
    return S.reading_table(S.parse_sensor_csv(line_frame(spark, lines))[0])


def test_hourly_and_daily_statistics(spark):
    table = _table(spark, [("7", "2018-04-02 08:00:00", 1), ("7", "2018-04-02 08:59:59", 4), ("7", "2018-04-02 09:00:00", 0),
                           ("7", "2018-04-02 09:00:00", 50), ("7", "2018-02-30 09:00:00", 9)])
    assert _rows(S.hourly_stats(table)) == [
        ("7", _time("2018-04-02 08:00"), 2, 1.0, 4.0, 2.5), ("7", _time("2018-04-02 09:00"), 1, 0.0, 0.0, 0.0)]
    assert _rows(S.daily_stats(table)) == [("7", _day("2018-04-02"), 3, 0.0, 4.0, pytest.approx(5 / 3), 1)]


def test_outliers(spark):
    # Nineteen zeros and a 20: mean 1, deviation sqrt(19). Point 8 never changes.
    readings = [("7", f"2018-04-02 08:00:{s:02d}", 0) for s in range(19)] + [("7", "2018-04-02 09:00:00", 20)]
    readings += [("8", f"2018-04-02 08:00:{s:02d}", 5) for s in range(3)]
    (row,) = S.outliers(_table(spark, readings)).collect()
    assert (row.point_id, row.ts, row.value, row.z) == ("7", _time("2018-04-02 09:00"), 20.0, pytest.approx(19 ** 0.5))


def test_duplicate_report(spark):
    lines = ["2,5.0,2018-04-02 08:00:00,1,0,7,", "1,6.0,2018-04-02 08:00:00,1,0,7,", "1,6.0,2018-04-02 08:00:00,1,0,7,",
             "3,1.0,2018-04-02 08:00:01,1,0,7,"]
    readings, _ = S.parse_sensor_csv(line_frame(spark, lines))
    assert _rows(S.duplicate_report(readings)) == [("7-QL-2018-04-02 08:00:00", 3, 2, 6.0, 5.0, 6.0)]


def test_point_coverage_shows_points_that_went_quiet(spark):
    table = _table(spark, [
        ("7", "2018-04-02 00:00:00", 1), ("7", "2018-04-02 06:00:00", 1), ("7", "2018-04-02 12:00:00", 1),
        ("7", "2018-04-05 12:00:00", 1), ("8", "2018-04-06 00:00:00", 1)])
    assert _rows(S.point_coverage(table)) == [
        ("7", _day("2018-04-02"), 3, 21600.0, 4.0, 0.75, 2), ("7", _day("2018-04-05"), 1, 21600.0, 4.0, 0.25, 1),
        ("8", _day("2018-04-06"), 1, None, None, None, 0)]


# ---- play logs: lines made up for the tests


def _plays(spark, days: dict[str, list[str]]):
    frames = [line_frame(spark, lines, f"logs/plays/{day}/a.log") for day, lines in days.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def test_daily_and_weekly_keyword_counts(spark):
    # 2018-04-01 is a Sunday; the last folder names no real day.
    lines = _plays(spark, {"2018-04-01": ["u\tsing1 sing1"], "2018-04-02": ["u\tsing1"], "2018-04-16": ["u\tsing1"],
                           "2018-04-31": ["u\tsing1"]})
    assert _rows(P.daily_counts(lines)) == [
        (_day("2018-04-01"), "sing1", 2), (_day("2018-04-02"), "sing1", 1), (_day("2018-04-16"), "sing1", 1), (None, "sing1", 1)]
    assert _rows(P.weekly_trend(lines)) == [
        ("sing1", _day("2018-03-26"), 2, 0, 2), ("sing1", _day("2018-04-02"), 1, 2, -1), ("sing1", _day("2018-04-16"), 1, 0, 1)]


def test_keyword_pairs(spark):
    lines = line_frame(spark, ["u\tsing2 sing1 sing2", "u\tsing1 sing2 x", "no user sing1", "u\tsing1", "u\tSing3 sing4"])
    assert _rows(P.keyword_pairs(P.keyword_sets(lines), 4)) == [("sing1", "sing2", 2, pytest.approx(2 * 4 / (3 * 2)))]


def test_listener_retention(spark):
    lines = _plays(spark, {"2018-12-30": ["a\tsing1", "a\tsing1", "b\tsing1", "c\tnothing", "sing1"],
                           "2019-02-01": ["a\tsing1", "c\tsing1"]})
    assert _rows(P.listener_retention(lines)) == [
        (_day("2018-12-01"), 0, 2, 2, 1.0), (_day("2018-12-01"), 2, 1, 2, 0.5), (_day("2019-02-01"), 0, 1, 1, 1.0)]


def test_line_quality_reports(spark):
    plays = line_frame(spark, ["", "u\tsing1", "u\tsing1", "no tab", "u\ta\tsing2 sing3"])
    assert _rows(P.line_quality(plays)) == [("f.txt", 5, 1, 1, 1, 4, 1)]
    sensors = line_frame(spark, [" ", "id,value,dateTime,quality,error,pointId,", "1,2", "1,x,2018-04-02 08:00:00,1,0,7,",
                                 *["1,2,2018-04-02 08:00:00,1,0,7,"] * 3])
    assert _rows(S.line_quality(sensors)) == [("f.txt", 7, 1, 1, 2, 3, 2)]
    good = "61307 0219 400250000731 2011   2  3      5      9      1 1 4 7"
    assert _rows(W.line_quality(line_frame(spark, ["", good, good, good[:30], good.replace("5 ", "* ")]))) == [
        ("f.txt", 5, 1, 2, 2, 1)]
