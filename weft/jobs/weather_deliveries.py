"""Weather tables that follow their deliveries: files may come late, come again corrected, or be
taken back, and only what they touch is worked out anew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.jobs.common import stage_parsed
from weft.plans import weather as W
from weft.sinks.deliveries import delivered_table, import_delivery, start_table, withdraw_delivery
from weft.sinks.versions import latest_version_path, read_latest_version, write_new_version


def year_of_key() -> Column:
    """The year in a row key, which ends in yyyyMMdd. As buckets years suit deliveries, which mostly
    bring recent days."""
    return F.substring("row_key", -8, 4)


def import_weather_delivery(lines: DataFrame, stored: DataFrame, out: str, name: str) -> None:
    """Import the daily ``lines`` as delivery ``name`` into ``out/weathers``, which starts as ``stored``.
    Of all deliveries' records for a station-day, the one with the highest line id counts."""
    root = f"{out}/weathers"
    start_table(stored.select(*W.WEATHERS_COLUMNS), root, year_of_key())
    records = stage_parsed(W.classify_daily_lines(lines), out)
    import_delivery(W.latest_weather_rows(records, "line_id"), root, name, "row_key", "line_id", year_of_key())


def withdraw_weather_delivery(spark: SparkSession, out: str, name: str) -> None:
    """Take delivery ``name`` back out of ``out/weathers``; later deliveries stay."""
    withdraw_delivery(spark, f"{out}/weathers", name, "row_key", year_of_key())


def delivered_weathers(spark: SparkSession, out: str) -> DataFrame:
    """The weathers table as its deliveries leave it."""
    return delivered_table(spark, f"{out}/weathers").select(*W.WEATHERS_COLUMNS)


def update_monthly_report(lines: DataFrame, out: str) -> None:
    """Bring the monthly report up to date with the files in ``lines``, each whole.

    ``out/file_months`` holds the partial sums of every file by month. The given files' sums replace
    what was stored for them; a file that has no valid line left loses its own.
    """
    sums = W.monthly_sums_by_file(stage_parsed(W.classify_daily_lines(lines), out))
    _replace_files(sums, lines.select("file_name").distinct(), out)


def withdraw_weather_files(files: DataFrame, out: str) -> None:
    """Take the files named in the column ``file_name`` out of the monthly report."""
    _replace_files(None, files.select("file_name").distinct(), out)


def _replace_files(sums: DataFrame | None, files: DataFrame, out: str) -> None:
    spark, root = files.sparkSession, f"{out}/file_months"
    if latest_version_path(spark, root):
        kept = read_latest_version(spark, root).join(files, "file_name", "left_anti")
        sums = kept if sums is None else kept.unionByName(sums)
    if sums is not None:
        write_new_version(sums, root)


def current_monthly_report(spark: SparkSession, out: str) -> DataFrame:
    """``month, max_temp, min_temp, avg_temp, n_records`` over the files in force."""
    return W.monthly_report_of_sums(read_latest_version(spark, f"{out}/file_months"))


def reported_files(spark: SparkSession, out: str) -> DataFrame:
    """The names of the files that the report covers."""
    return read_latest_version(spark, f"{out}/file_months").select("file_name").distinct()
