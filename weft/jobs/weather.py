"""Runnable daily-weather jobs. Each takes a session and a folder of input tables, writes its
outputs to a fresh folder under the session's shared folder and returns its result."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.jobs.common import (materialize, merge_rows, output_dir, over_stored, read_keyed, read_lines,
                              stage_parsed, stored_table)
from weft.plans import climate
from weft.plans import weather as W
from weft.sinks.sorted_tables import rows_for_keys, write_sorted
from weft.sinks.versions import path_exists, read_latest_version, write_new_version

DEFAULT_RUN_DATE = "20210101"
DEFAULT_LOOKUP_STATION = "07315"


def _records(spark: SparkSession, data_dir: str, out: str | None) -> DataFrame:
    """Records of the raw daily lines. With ``out``, the lines are parsed once into typed
    records and quarantined bad lines under ``out/parsed`` and the records are read from there;
    without it (no quarantine wanted) the records are computed straight from the lines."""
    lines = read_lines(spark, data_dir, "weather_lines")
    if out is None:
        records, _ = W.parse_daily_weather(lines, "drop")
        return records
    return stage_parsed(W.classify_daily_lines(lines), out)


def parse_daily_weather(spark: SparkSession, data_dir: str, on_error: str = "drop",
                        out: str | None = None) -> DataFrame:
    """Typed daily records. One pass over the lines writes the records and the quarantined bad
    lines side by side (``part=valid`` / ``part=bad``); the records are read back from there.
    With ``on_error='fail'`` the job fails on the first bad line instead."""
    if on_error == "fail":
        records, _ = W.parse_daily_weather(read_lines(spark, data_dir, "weather_lines"), "fail")
        return records
    return _records(spark, data_dir, out or output_dir(spark, "parse_daily_weather"))


def import_weather(spark: SparkSession, data_dir: str, out: str | None = None,
                   records: DataFrame | None = None) -> DataFrame:
    """Merge the daily lines into the stored ``weathers`` table and write it as a new version of
    ``out/weathers``. A rerun into the same folder gives the same table. Like the other jobs that
    fill stored tables, it takes ``records`` that are parsed already."""
    out = out or output_dir(spark, "import_weather")
    records = _records(spark, data_dir, out) if records is None else records
    stored = stored_table(spark, data_dir, "weathers", out).select(*W.WEATHERS_COLUMNS)
    merged = merge_rows(stored, W.latest_weather_rows(records), "row_key", out)
    write_new_version(merged, f"{out}/weathers")
    return read_latest_version(spark, f"{out}/weathers")


def import_stations(spark: SparkSession, data_dir: str, out: str | None = None,
                    records: DataFrame | None = None) -> DataFrame:
    """Write the distinct stations of the daily lines into the keyed station table
    ``out/stations``; stations stored there by an earlier run stay."""
    out = out or output_dir(spark, "import_stations")
    stations = W.station_table(_records(spark, data_dir, out) if records is None else records)
    write_new_version(over_stored(spark, f"{out}/stations", stations, "row_key"), f"{out}/stations")
    return read_latest_version(spark, f"{out}/stations")


def _monthly_cell(spark: SparkSession, data_dir: str, stat: str, column: str, out: str | None,
                  records: DataFrame | None) -> DataFrame:
    out = out or output_dir(spark, f"monthly_{stat}_temperature")
    records = _records(spark, data_dir, out) if records is None else records
    computed = materialize(W.monthly_statistics(records, [stat]))
    merged = W.upsert_columns(stored_table(spark, data_dir, "month_stats", out), [computed], "month")
    write_new_version(merged, f"{out}/month_stats")
    return computed.select("month", column)


def monthly_max_temperature(spark: SparkSession, data_dir: str, out: str | None = None,
                            records: DataFrame | None = None) -> DataFrame:
    """Highest daily maximum per month over all raw records; upserted into ``month_stats``."""
    return _monthly_cell(spark, data_dir, "max", "max_temp", out, records)


def monthly_min_temperature(spark: SparkSession, data_dir: str, out: str | None = None,
                            records: DataFrame | None = None) -> DataFrame:
    """Lowest daily minimum per month over all raw records; upserted into ``month_stats``."""
    return _monthly_cell(spark, data_dir, "min", "min_temp", out, records)


def monthly_avg_temperature(spark: SparkSession, data_dir: str, out: str | None = None,
                            records: DataFrame | None = None) -> DataFrame:
    """Truncated mean of the daily means per month; upserted into ``month_stats``."""
    return _monthly_cell(spark, data_dir, "avg", "avg_temp", out, records)


def monthly_report(spark: SparkSession, data_dir: str,
                   stats: tuple[str, ...] = ("max", "min", "avg"), out: str | None = None) -> DataFrame:
    """All monthly statistics from one read of the records, merged into ``month_stats``,
    written as a new version and listed in month order."""
    out = out or output_dir(spark, "monthly_report")
    records = _records(spark, data_dir, out)
    merged = W.monthly_report(records, stored_table(spark, data_dir, "month_stats", out), stats)
    write_new_version(merged, f"{out}/month_stats")
    return read_latest_version(spark, f"{out}/month_stats").orderBy("month")


def forecast_temperature(spark: SparkSession, data_dir: str,
                         run_date: str | None = DEFAULT_RUN_DATE, out: str | None = None,
                         records: DataFrame | None = None) -> DataFrame:
    """Per station-month truncated historical means, written as the keyed forecast table."""
    run_date = run_date or datetime.date.today().strftime("%Y%m%d")
    out = out or output_dir(spark, "forecast_temperature")
    forecast = W.forecast_temperature(_records(spark, data_dir, out) if records is None else records, run_date)
    write_new_version(over_stored(spark, f"{out}/forecast", forecast, "row_key"), f"{out}/forecast")
    return read_latest_version(spark, f"{out}/forecast")


def weather_for_day(spark: SparkSession, data_dir: str, station: str = DEFAULT_LOOKUP_STATION,
                    ymd: str | None = None, out: str | None = None) -> DataFrame:
    """One station's stored weather on one date, from the table that ``import_weather`` wrote to
    ``out`` if given. Without ``ymd``, the date of the station's
    first stored day is used (found with a pushed-down prefix filter and a min)."""
    weathers = stored_table(spark, data_dir, "weathers", out) if out else read_keyed(spark, data_dir, "weathers")
    if ymd is None:
        first_key = (weathers.where(F.col("row_key").startswith(station))
                             .agg(F.min("row_key")).first()[0])
        if first_key is None:
            return W.weather_for_day(weathers, station, "")
        ymd = first_key[len(station):]
    return W.weather_for_day(weathers, station, ymd)


def weather_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: blank, bad, valid and repeated line counts."""
    return W.line_quality(read_lines(spark, data_dir, "weather_lines"))


def monthly_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly median and 90th percentile of the daily mean."""
    return W.monthly_quantiles(_records(spark, data_dir, None))


def approx_station_days_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct station-days per year."""
    return W.station_days_per_year(_records(spark, data_dir, None))


def forecast_linear_trend(spark: SparkSession, data_dir: str, target_year: int = 2021) -> DataFrame:
    """Least-squares trend forecast of each station-month's mean for ``target_year``."""
    return W.linear_trend_forecast(_records(spark, data_dir, None), target_year)


def forecast_exponential_smoothing(spark: SparkSession, data_dir: str,
                                   alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed level of each station's daily mean."""
    return W.exponential_smoothing(_records(spark, data_dir, None), alpha)


def forecast_backtest(spark: SparkSession, data_dir: str, cutoff_year: int = 2020) -> DataFrame:
    """Historical-mean forecast against the actual means of ``cutoff_year``."""
    return W.forecast_backtest(_records(spark, data_dir, None), cutoff_year)


def weather_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days sent more than once with differing values."""
    return W.late_corrections(_records(spark, data_dir, None))


def stale_weather_days(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Station-days whose correction has not reached the stored weathers table. The stored rows are
    looked up by key in a sorted copy of the table, which ``out`` keeps for further lookups."""
    path = f"{out or output_dir(spark, 'stale_weather_days')}/weathers-by-key"
    if not path_exists(spark, f"{path}/starts/_SUCCESS"):
        write_sorted(read_keyed(spark, data_dir, "weathers"), path, "row_key")
    corrected = materialize(W.corrected_days(_records(spark, data_dir, None)))
    return W.stale_days(corrected, rows_for_keys(spark, path, corrected, "row_key"))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more consecutive days with a maximum of at least 35 degrees, by station."""
    return W.heat_waves(_records(spark, data_dir, None))


def monthly_stats_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly extremes and truncated mean per station."""
    return W.monthly_statistics_by_station(_records(spark, data_dir, None))


def monthly_stats_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extremes, truncated mean and station count per year and month."""
    return W.monthly_statistics_by_year_month(_records(spark, data_dir, None))


def station_year_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hottest and coldest day per station and year over the day table."""
    return W.station_year_extremes(_records(spark, data_dir, None))


def station_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported span, missing days and longest gap per station."""
    return W.coverage_gaps(_records(spark, data_dir, None))


def hottest_days_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k hottest station-days of each month."""
    return W.hottest_days(_records(spark, data_dir, None), k)


def rolling_7day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean of each station's daily mean."""
    return W.rolling_mean_7day(_records(spark, data_dir, None))


def temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station-day's distance from the station's normal for that month."""
    return W.temperature_anomaly(_records(spark, data_dir, None))


def monthly_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statistics over one record per station-day."""
    return W.monthly_statistics_dedup(_records(spark, data_dir, None))


def upsert_columns(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply three partial monthly updates to ``month_stats`` and write it as a new version."""
    out = out or output_dir(spark, "upsert_columns")
    records = _records(spark, data_dir, None)
    merged = W.upsert_sequence(records, read_keyed(spark, data_dir, "month_stats"))
    write_new_version(merged, f"{out}/month_stats")
    return read_latest_version(spark, f"{out}/month_stats")


def station_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Climate clusters of stations by their twelve monthly mean temperatures."""
    return W.station_clusters(_records(spark, data_dir, None), k)


def station_yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported days against calendar days per station and year."""
    return W.yearly_coverage(_records(spark, data_dir, None))


def weather_import_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that a station-day's temperatures took, from the stored table to the last line."""
    return W.import_history(read_lines(spark, data_dir, "weather_lines"), read_keyed(spark, data_dir, "weathers"))


def next_day_forecast(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Predict each station's mean temperature of tomorrow and of the latest fifth of its days,
    which the model has not seen. The errors over those days are logged and written to
    ``out/errors``."""
    out = out or output_dir(spark, "next_day_forecast")
    rows = materialize(W.next_day_rows(_records(spark, data_dir, None)))
    forecast = materialize(W.next_day_forecast(rows))
    errors = W.forecast_errors(forecast).first()
    spark.createDataFrame([errors], "n_days bigint, mean_absolute_error double, last_value_error double").write.mode(
        "overwrite").parquet(f"{out}/errors")
    logging.getLogger("weft").info("next-day forecast: %s", errors)
    return forecast.drop("last")


def climate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each station's temperatures shifted for good, and by how much."""
    return climate.climate_shifts(W.measured_days(_records(spark, data_dir, None)))


def update_weather_tables(spark: SparkSession, data_dir: str, out: str,
                          run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Take one delivery of daily lines through all stored tables of ``out``: the imported days,
    the stations, the monthly statistics and the forecast, which is returned. The lines are parsed
    once; all jobs after the import work on the records summed up by station and month. A rerun
    after a stop gives the same tables."""
    records = _records(spark, data_dir, out)
    import_weather(spark, data_dir, out=out, records=records)
    months = materialize(W.station_months(records))
    for job in (import_stations, monthly_max_temperature, monthly_min_temperature, monthly_avg_temperature):
        job(spark, data_dir, out=out, records=months)
    return forecast_temperature(spark, data_dir, run_date, out=out, records=months)


def stored_forecasts(spark: SparkSession, out: str) -> DataFrame:
    """The forecasts stored in ``out`` beside the monthly statistics and imported days there."""
    return W.forecast_overview(*[read_latest_version(spark, f"{out}/{name}")
                                 for name in ("forecast", "month_stats", "weathers")])
