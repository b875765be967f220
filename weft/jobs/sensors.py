"""Runnable sensor jobs over the CSV line table and the stored ``sensor_store``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.jobs.common import merge_rows, output_dir, read_lines, stage_parsed, stored_table
from weft.plans import sensors as P
from weft.sinks.versions import read_latest_version, write_new_version


def _readings(spark: SparkSession, data_dir: str, out: str | None) -> DataFrame:
    """Readings of the CSV lines; with ``out`` parsed once into typed readings and quarantined
    bad lines under ``out/parsed``, and read back from there."""
    lines = read_lines(spark, data_dir, "sensor_lines")
    if out is None:
        readings, _ = P.parse_sensor_csv(lines)
        return readings
    staged = stage_parsed(P.classify_sensor_lines(lines), out, bad=("too_few_fields", "bad_value"))
    return staged.select("line_id", "id", "value", "date_time", "point_id")


def _table(spark: SparkSession, data_dir: str, by_day: bool = False) -> DataFrame:
    return P.reading_table(_readings(spark, data_dir, None), by_day)


def parse_sensor_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed readings. One pass writes readings and quarantined bad lines side by side
    (``part=valid`` / ``part=bad``); the readings are read back from there."""
    return _readings(spark, data_dir, out or output_dir(spark, "parse_sensor_csv"))


def import_sensor_readings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the cleaned readings into ``sensor_store`` and write it as a new version."""
    out = out or output_dir(spark, "import_sensor_readings")
    stored = stored_table(spark, data_dir, "sensor_store", out).select(*P.STORE_COLUMNS)
    latest = P.one_per_key(_readings(spark, data_dir, out)).select(*P.STORE_COLUMNS)
    merged = merge_rows(stored, latest, "row_key", out)
    write_new_version(merged, f"{out}/sensor_store")
    return read_latest_version(spark, f"{out}/sensor_store")


def sensor_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that is neither blank, header nor a valid reading, with the reason."""
    _, bad = P.parse_sensor_csv(read_lines(spark, data_dir, "sensor_lines"))
    return bad


def sensor_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys read more than once and whether their readings disagree."""
    return P.duplicate_report(_readings(spark, data_dir, None))


def sensor_latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading of every point."""
    return P.latest_value(_table(spark, data_dir))


def sensor_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point and hour: count, min, max, mean."""
    return P.hourly_stats(_table(spark, data_dir))


def sensor_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point and day: count, min, max, mean, zero readings."""
    return P.daily_stats(_table(spark, data_dir))


def sensor_gaps(spark: SparkSession, data_dir: str, limit_seconds: int = 3600) -> DataFrame:
    """Longest silence and long silences per point."""
    return P.gaps(_table(spark, data_dir), limit_seconds)


def sensor_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log of every point."""
    return P.value_changes(_table(spark, data_dir, by_day=True))


def sensor_flatline_runs(spark: SparkSession, data_dir: str, min_run: int = 5) -> DataFrame:
    """Runs of at least ``min_run`` zero readings."""
    return P.flatline_runs(_table(spark, data_dir), min_run)


def sensor_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their point's mean."""
    return P.outliers(_table(spark, data_dir), 3.0)


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile per point."""
    return P.quantiles(_table(spark, data_dir))


def sensor_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file: blank, header, bad, valid and repeated line counts."""
    return P.line_quality(read_lines(spark, data_dir, "sensor_lines"))


def sensor_point_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per point and day against what its usual interval leads one to expect."""
    return P.point_coverage(_table(spark, data_dir))


def sensor_reference_check(spark: SparkSession, data_dir: str, reference: str = "77001") -> DataFrame:
    """Every reading beside what the reference sensor showed at that moment."""
    return P.against_reference(_table(spark, data_dir), reference)
