"""Sensor CSV exports: cleaning, the keyed ``sensor_store`` table and per-point reports.

A data line is ``id,value,dateTime,quality,error,pointId,`` with a trailing comma, sometimes
with every field in double quotes. Cleaning removes characters up to U+0020 at both ends and
every double quote, then splits on commas, dropping empty fields at the end. A line whose
first field contains ``id`` is a header. A reading needs six fields and a decimal ``value``.

The *reading table* is one reading per key ``<point_id>-QL-<date_time>`` (the smallest id wins,
then the smaller value; a missing id ranks first), with ``date_time`` parsed to a timestamp
(space or ``T`` separator) and, should two keys of a point share a time, the smaller value
kept. Time-series reports work per point in ``ts`` order; they split each point's history by
calendar day so that a point holding a large share of all readings is still spread over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.functions.dates import parse_date_time
from weft.functions.numbers import decimal_or_null, int64_or_null
from weft.functions.text import trim_control
from weft.operators.once import select_once
from weft.operators.ranking import keep_one_per_key
from weft.operators.series import flag_runs, with_previous
from weft.operators.upsert import replace_rows
from weft.session import materialize

STORE_COLUMNS = ["row_key", "point_id", "date_time", "value"]
MIN_FIELDS = 6


def classify_sensor_lines(lines: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every line with its ``extra`` columns, ``status`` ('blank', 'header', 'too_few_fields', 'bad_value', 'valid')
    and, for readings, ``id, value, date_time, point_id``. Each line is cleaned and split once,
    even under later filters; no shuffle."""
    cleaned = F.regexp_replace(trim_control("line"), '"', "")
    fields = F.split(F.regexp_replace(cleaned, ",+\\z", ""), ",", -1)
    given = ["line_id", "file_name", "line", *extra]
    with_fields = lines.select(*given, cleaned.alias("_clean"),
                               fields.alias("_f"))
    n_fields = F.when(F.col("_clean") == "", F.lit(0)).otherwise(F.size("_f"))
    field0 = F.get(F.col("_f"), 0)
    value = decimal_or_null(F.get(F.col("_f"), 1))
    status = (F.when(F.col("_clean") == "", F.lit("blank"))
               .when(field0.contains("id"), F.lit("header"))
               .when(n_fields < MIN_FIELDS, F.lit("too_few_fields"))
               .when(value.isNull(), F.lit("bad_value"))
               .otherwise(F.lit("valid")))
    classified = with_fields.select(*given, "_f", status.alias("status"))
    valid = F.col("status") == "valid"
    typed = classified.select(
        *given, "status",
        F.when(valid, int64_or_null(F.get(F.col("_f"), 0))).alias("id"),
        F.when(valid, decimal_or_null(F.get(F.col("_f"), 1))).alias("value"),
        F.when(valid, F.get(F.col("_f"), 2)).alias("date_time"),
        F.when(valid, F.get(F.col("_f"), 5)).alias("point_id"),
    )
    return select_once(typed, given,
                       ["status", "id", "value", "date_time", "point_id"])


def parse_sensor_csv(lines: DataFrame, on_error: str = "drop") -> tuple[DataFrame, DataFrame]:
    """``(readings, bad)``: readings are ``line_id, id, value, date_time, point_id`` (repeats
    included); bad lines are ``line_id, file_name, line, reason``. With ``on_error='fail'``
    evaluating ``readings`` fails on the first bad line instead."""
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    classified = classify_sensor_lines(lines)
    status = F.col("status")
    keep = status == "valid"
    if on_error == "fail":
        keep = F.when(status.isin("too_few_fields", "bad_value"),
                      F.raise_error(F.concat(F.lit("bad sensor line "), F.col("line_id").cast("string"),
                                             F.lit(" in "), F.col("file_name"), F.lit(": "), status))
                      ).otherwise(keep)
    readings = classified.where(keep).select(
        "line_id", "id", "value", "date_time", "point_id")
    bad = classified.where(F.col("status").isin("too_few_fields", "bad_value")).select(
        "line_id", "file_name", "line", F.col("status").alias("reason"))
    return readings, bad


def keyed(readings: DataFrame) -> DataFrame:
    """Add ``row_key`` = point_id + '-QL-' + date_time."""
    return readings.withColumn("row_key", F.concat("point_id", F.lit("-QL-"), "date_time"))


def one_per_key(readings: DataFrame) -> DataFrame:
    """The kept reading of every key: smallest id (a missing id first), then smallest value.

    Columns: ``row_key, point_id, date_time, value, id``.
    """
    k = keyed(readings).select("row_key", "id", "value", "point_id", "date_time")
    kept = keep_one_per_key(k, ["row_key"], [F.col("id").isNotNull(), F.col("id"), F.col("value")],
                            keep="min")
    return kept.select("row_key", "point_id", "date_time", "value", "id")


def import_sensor_readings(readings: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The merged ``sensor_store``: a key read from the lines replaces the stored row; other
    stored rows stay unchanged."""
    latest = one_per_key(readings).select(*STORE_COLUMNS)
    if stored is None:
        return latest
    return replace_rows(stored.select(*STORE_COLUMNS), latest, "row_key")


def duplicate_report(readings: DataFrame) -> DataFrame:
    """Keys read at least twice: how often, how many distinct values, the kept value and the
    value range."""
    k = keyed(readings)
    kept = F.min(F.struct(F.col("id").isNotNull().alias("has_id"), F.col("id"), F.col("value")))
    agg = k.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("value").alias("n_values"),
        kept.alias("_kept"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).where(F.col("n_readings") >= 2)
    return agg.select("row_key", "n_readings", "n_values", F.col("_kept.value").alias("kept_value"),
                      "min_value", "max_value")


def reading_table(readings: DataFrame, by_day: bool = False) -> DataFrame:
    """``point_id, ts, value``: one reading per key, parsed times only, one value per point and
    time (the smaller).

    With ``by_day`` it also has ``day``, and each point's day lies in one task, so that reports which
    work through a point's history day by day need not shuffle the readings again.
    """
    per_key = one_per_key(readings).select("point_id", parse_date_time("date_time").alias("ts"), "value")
    timed = per_key.where(F.col("ts").isNotNull())
    if by_day:
        dealt = timed.withColumn("day", F.to_date("ts")).repartition("point_id", "day")
        # Two order columns make this a sort-based aggregation; what follows needs the same order anyway.
        return keep_one_per_key(dealt, ["point_id", "day", "ts"], [F.col("value").isNull(), "value"], keep="min")
    return keep_one_per_key(timed, ["point_id", "ts"], ["value"], keep="min")


def latest_value(table: DataFrame) -> DataFrame:
    """Per point: time and value of its latest reading, and its number of readings."""
    return table.groupBy("point_id").agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value"),
                                         F.count(F.lit(1)).alias("n_readings"))


def clock_hour(ts: Column) -> Column:
    """The start of the hour, built from the parts of the local timestamp, so no time zone is involved."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_stats(table: DataFrame) -> DataFrame:
    """Per point and clock hour: count, minimum, maximum and mean."""
    return table.groupBy("point_id", clock_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("mean_value"))


def daily_stats(table: DataFrame) -> DataFrame:
    """Per point and day: count, minimum, maximum, mean and readings equal to zero."""
    return table.groupBy("point_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("mean_value"),
        F.count(F.when(F.col("value") == 0, F.lit(1))).alias("n_zero"))


def _by_day(table: DataFrame):
    return F.col("day") if "day" in table.columns else F.to_date(F.col("ts"))


def gaps(table: DataFrame, limit_seconds: int) -> DataFrame:
    """Per point: readings, longest silence between consecutive readings (0 with one reading)
    and silences longer than ``limit_seconds``."""
    prev = with_previous(table, "point_id", "ts", [], _by_day(table))
    gap = F.timestamp_diff("SECOND", F.col("prev_ts"), F.col("ts"))
    return prev.groupBy("point_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.coalesce(F.max(gap), F.lit(0)).cast("bigint").alias("max_gap_seconds"),
        F.count(F.when(gap > limit_seconds, F.lit(1))).alias("n_gaps_over_limit"),
    )


def value_changes(table: DataFrame) -> DataFrame:
    """Each point's first reading and every reading whose value differs from the previous one."""
    prev = with_previous(table, "point_id", "ts", ["value"], _by_day(table))
    changed = F.col("prev_ts").isNull() | (F.col("value") != F.col("prev_value"))
    return prev.where(changed).select("point_id", "ts", "value", "prev_value")


def flatline_runs(table: DataFrame, min_run: int) -> DataFrame:
    """Runs of at least ``min_run`` consecutive zero readings of one point."""
    runs = flag_runs(table, "point_id", "ts", F.col("value") == 0, _by_day(table))
    per_run = runs.where(F.col("run_start").isNotNull()).groupBy("point_id", "run_start").agg(
        F.max("ts").alias("run_end"), F.count(F.lit(1)).alias("n_readings"))
    return per_run.where(F.col("n_readings") >= min_run).select(
        "point_id", "run_start", "run_end", "n_readings")


def outliers(table: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from their point's mean.
    Per-point statistics (one row per point) are computed first and joined back."""
    stats = table.groupBy("point_id").agg(F.avg("value").alias("mu"),
                                          F.stddev_pop("value").alias("sigma"))
    joined = table.join(stats, on="point_id", how="inner")
    z = (F.col("value") - F.col("mu")) / F.col("sigma")
    return joined.where((F.col("sigma") > 0) &
                        (F.abs(F.col("value") - F.col("mu")) > F.lit(threshold) * F.col("sigma"))) \
                 .select("point_id", "ts", "value", z.alias("z"))


def quantiles(table: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per point: approximate median and 99th percentile (each one of the values) and the exact
    count."""
    q = F.percentile_approx("value", [0.5, 0.99], accuracy)
    agg = table.groupBy("point_id").agg(q.alias("_q"), F.count(F.lit(1)).alias("n_readings"))
    return agg.select("point_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"),
                      "n_readings")


def line_quality(lines: DataFrame) -> DataFrame:
    """Per CSV file: lines, blank, header, bad and valid lines, and valid lines repeating an
    earlier line of the same file. Identical lines of a file are counted together first."""
    classified = classify_sensor_lines(lines).select(
        "file_name", F.sha2("line", 256).alias("line"), "status")
    per_text = classified.groupBy("file_name", "line", "status").agg(F.count(F.lit(1)).alias("n"))
    status, n = F.col("status"), F.col("n")
    return per_text.groupBy("file_name").agg(
        F.sum(n).alias("n_lines"),
        F.sum(F.when(status == "blank", n).otherwise(0)).alias("n_blank"),
        F.sum(F.when(status == "header", n).otherwise(0)).alias("n_header"),
        F.sum(F.when(status.isin("too_few_fields", "bad_value"), n).otherwise(0)).alias("n_bad"),
        F.sum(F.when(status == "valid", n).otherwise(0)).alias("n_valid"),
        F.sum(F.when(status == "valid", n - 1).otherwise(0)).alias("n_repeated"),
    )


def point_coverage(table: DataFrame) -> DataFrame:
    """Per point and day with readings: the number of readings, the point's usual interval (the
    median time between its readings, NULL with a single one), how many readings that interval
    leads one to expect in a day, their ratio, and the days without a reading that follow.

    After a point's last day, quiet days run up to the latest day on which any point reported, so
    a point that stopped for good shows. Readings are counted per point, day and time since the
    reading before; the medians and the days both come from these counts.
    """
    previous = with_previous(table, "point_id", "ts", [], _by_day(table))
    gap = F.timestamp_diff("SECOND", F.col("prev_ts"), F.col("ts"))
    steps = materialize(previous.groupBy("point_id", F.to_date("ts").alias("day"), gap.alias("gap"))
                        .agg(F.count(F.lit(1)).alias("n")))
    latest = steps.agg(F.max("day")).first()[0]
    usual = steps.where(F.col("gap").isNotNull()).groupBy("point_id").agg(
        F.percentile("gap", 0.5, F.col("n")).alias("interval_seconds"))
    days = steps.groupBy("point_id", "day").agg(F.sum("n").alias("n_readings"))
    following = F.lead("day").over(Window.partitionBy("point_id").orderBy("day"))
    quiet = F.coalesce(F.date_diff(following, "day") - 1, F.date_diff(F.lit(latest).cast("date"), "day"))
    expected = F.lit(86400.0) / F.col("interval_seconds")
    return (days.withColumn("quiet_days", quiet.cast("bigint")).join(usual, "point_id", "left")
            .select("point_id", "day", "n_readings", "interval_seconds", expected.alias("n_expected"),
                    (F.col("n_readings") / expected).alias("coverage"), "quiet_days"))


def against_reference(table: DataFrame, reference: str) -> DataFrame:
    """Every reading of the other points beside the latest one of point ``reference`` at or before it.

    Readings are compared within their clock hour. What the reference showed before an hour comes
    from a summary with one row per hour, so no task holds more than one hour of readings.
    """
    shown = F.when(F.col("point_id") == reference, F.struct(F.col("ts").alias("ref_ts"), F.col("value").alias("ref_value")))
    rows = table.select("*", clock_hour(F.col("ts")).alias("hour"), shown.alias("shown"))
    hours = rows.groupBy("hour").agg(F.max("shown").alias("last_shown"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("hour", F.last("last_shown", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("hour").orderBy("ts", F.col("shown").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    beside = rows.withColumn("latest", F.last("shown", ignorenulls=True).over(so_far)).where("shown IS NULL").join(carried, "hour")
    return beside.withColumn("latest", F.coalesce("latest", "carried")).select(
        "point_id", "ts", "value", "latest.ref_ts", "latest.ref_value",
        F.timestamp_diff("SECOND", F.col("latest.ref_ts"), F.col("ts")).alias("age_seconds"),
        (F.col("value") - F.col("latest.ref_value")).alias("difference"))
