"""Daily weather: fixed-width records, the keyed ``weathers`` table and the reports built on them.

Line layout (0-based, half-open slices, each trimmed of characters up to U+0020):

    station [0,5)  year [24,28)  month [28,32)  day [32,35)
    avg_temp [36,42)  max_temp [43,49)  min_temp [50,56)

A record needs at least 56 characters; later characters are flags and are never read.
Temperatures are signed integers in tenths of a degree, taken as stored: codes such as 32766 or
-9999 are numbers like any other. Statistics over "records" use every parsed line, repeats
included; the "day table" keeps one record per station-day, the one from the latest line.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.functions.dates import calendar_date, ymd_text
from weft.functions.numbers import int32_or_null, truncated_mean
from weft.functions.text import is_blank, trim_control
from weft.operators.once import select_once
from weft.operators.ranking import keep_one_per_key, rank_top_k
from weft.operators.upsert import replace_rows, upsert_columns
from weft.session import materialize

# Slices of the daily layout: name, start, end (0-based, end exclusive).
STATION_SLICE = ("station", 0, 5)
NUMBER_SLICES = [
    ("year", 24, 28),
    ("month", 28, 32),
    ("day", 32, 35),
    ("avg_temp", 36, 42),
    ("max_temp", 43, 49),
    ("min_temp", 50, 56),
]
MIN_RECORD_LENGTH = 56

WEATHERS_COLUMNS = ["row_key", "station", "year", "month", "day", "ymd",
                    "avg_temp", "max_temp", "min_temp"]
MEASURES = ["avg_temp", "max_temp", "min_temp"]


def _slice(line: Column, start: int, end: int) -> Column:
    return trim_control(F.substring(line, start + 1, end - start))


def classify_daily_lines(lines: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every line with its ``status`` ('blank', 'bad' or 'valid') and, for valid lines, the typed
    fields: ``line_id, file_name, line``, the ``extra`` columns of ``lines``, ``status, station,
    year, month, day, avg_temp, max_temp, min_temp``. Every slice is cut and parsed once per
    line, even under later filters; no shuffle."""
    line = F.col("line")
    given = ["line_id", "file_name", "line", *extra]
    names = [n for n, _, _ in NUMBER_SLICES]
    sliced = lines.select(
        *given,
        is_blank(line).alias("_blank"),
        (F.length(line) >= MIN_RECORD_LENGTH).alias("_long"),
        _slice(line, STATION_SLICE[1], STATION_SLICE[2]).alias("_station"),
        *[_slice(line, a, b).alias(f"_{n}") for n, a, b in NUMBER_SLICES],
    )
    parsed = sliced.select(
        *given, "_blank", "_long", "_station",
        int32_or_null("_station").isNotNull().alias("_station_ok"),
        *[int32_or_null(f"_{n}").alias(n) for n in names],
    )
    all_numbers = F.col("_station_ok")
    for n in names:
        all_numbers = all_numbers & F.col(n).isNotNull()
    status = (F.when(F.col("_blank"), F.lit("blank"))
               .when(F.col("_long") & all_numbers, F.lit("valid"))
               .otherwise(F.lit("bad")))
    with_status = parsed.withColumn("status", status)
    valid = F.col("status") == "valid"
    typed = with_status.select(
        *given, "status",
        F.when(valid, F.col("_station")).alias("station"),
        *[F.when(valid, F.col(n)).alias(n) for n in names],
    )
    return select_once(typed, given, ["status", "station", *names])


def parse_daily_weather(lines: DataFrame, on_error: str = "drop") -> tuple[DataFrame, DataFrame]:
    """Typed records and bad lines: ``(records, bad)``.

    ``records``: ``line_id, file_name, station, year, month, day, avg_temp, max_temp,
    min_temp``, one row per valid line (repeats included). ``bad``: ``line_id, file_name, line``
    for lines that are neither blank nor valid. With ``on_error='fail'`` evaluating ``records``
    fails on the first bad line instead.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    classified = classify_daily_lines(lines)
    status = F.col("status")
    if on_error == "fail":
        keep = (F.when(status == "bad",
                       F.raise_error(F.concat(F.lit("bad weather line "), F.col("line_id").cast("string"),
                                              F.lit(" in "), F.col("file_name"))))
                 .otherwise(status == "valid"))
    else:
        keep = status == "valid"
    records = classified.where(keep).select(
        "line_id", "file_name", "station", *[n for n, _, _ in NUMBER_SLICES])
    bad = classified.where(status == "bad").select("line_id", "file_name", "line")
    return records, bad


def with_keys(records: DataFrame) -> DataFrame:
    """Add ``ymd`` (yyyyMMdd) and ``row_key`` (station + ymd)."""
    ymd = ymd_text("year", "month", "day")
    return records.withColumn("ymd", ymd).withColumn("row_key", F.concat("station", "ymd"))


def day_table(records: DataFrame) -> DataFrame:
    """One record per station-day (station, year, month, day): the one with the highest line_id.

    Columns: ``station, year, month, day, line_id, avg_temp, max_temp, min_temp, ymd, row_key``.
    """
    kept = keep_one_per_key(records.select("station", "year", "month", "day", "line_id", *MEASURES),
                            ["station", "year", "month", "day"], ["line_id"], keep="max")
    return with_keys(kept)


def import_weather(records: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The merged ``weathers`` table: per row_key the latest line's record replaces all cells of
    the stored row; stored rows with other keys stay as they are."""
    latest = latest_weather_rows(records)
    if stored is None:
        return latest
    return replace_rows(stored.select(*WEATHERS_COLUMNS), latest, "row_key")


def latest_weather_rows(records: DataFrame, *kept: str) -> DataFrame:
    """One ``weathers`` row per row_key: the record of the key's latest line, with the ``kept``
    numbers (such as ``line_id``).

    A hash aggregation of fixed-width columns; the station text is the row key without the
    record's own yyyyMMdd suffix, so no string travels in the aggregation buffer.
    """
    keyed = with_keys(records).select("row_key", "line_id", "year", "month", "day", *MEASURES)
    latest = keep_one_per_key(keyed, ["row_key"], ["line_id"], keep="max")
    ymd = ymd_text("year", "month", "day")
    station = F.expr("substring(row_key, 1, length(row_key) - length(format_string('%04d%02d%02d', year, month, day)))")
    return latest.select("row_key", station.alias("station"), "year", "month", "day",
                         ymd.alias("ymd"), *MEASURES, *kept)


def station_table(records: DataFrame) -> DataFrame:
    """``row_key, station``: one row per distinct station text, keyed ``Ql-<station>-ql``."""
    stations = records.select("station").distinct()
    return stations.select(F.concat(F.lit("Ql-"), F.col("station"), F.lit("-ql")).alias("row_key"),
                           "station")


def station_months(records: DataFrame) -> DataFrame:
    """The records in short, one row per station and calendar month. :func:`station_table`,
    :func:`monthly_statistics` and :func:`forecast_temperature` take it in place of the records and
    give the same results."""
    return records.groupBy("station", "month").agg(
        F.max("max_temp").alias("max_temp"), F.min("min_temp").alias("min_temp"),
        *[F.sum(F.col(m).cast("bigint")).alias(f"{m}_sum") for m in MEASURES],
        *[F.count(m).alias(f"{m}_count") for m in MEASURES])


def _mean(records: DataFrame, measure: str) -> Column:
    """Truncated mean of ``measure`` over records or their :func:`station_months`."""
    return truncated_mean(measure, summed=f"{measure}_sum" in records.columns).alias(measure)


_STAT_EXPRESSIONS = {
    "max": lambda records: F.max("max_temp").alias("max_temp"),
    "min": lambda records: F.min("min_temp").alias("min_temp"),
    "avg": lambda records: _mean(records, "avg_temp"),
}


def monthly_statistics(records: DataFrame, stats: Sequence[str] = ("max", "min", "avg")) -> DataFrame:
    """Per calendar month, pooling all stations and years: the chosen statistics among highest
    max_temp, lowest min_temp and the truncated mean of avg_temp, all from one aggregation."""
    unknown = set(stats) - set(_STAT_EXPRESSIONS)
    if unknown or not stats:
        raise ValueError(f"stats must be a non-empty subset of {sorted(_STAT_EXPRESSIONS)}")
    ordered = [s for s in ("max", "min", "avg") if s in stats]
    return records.groupBy("month").agg(*[_STAT_EXPRESSIONS[s](records) for s in ordered])


def monthly_report(records: DataFrame, month_stats: DataFrame,
                   stats: Sequence[str] = ("max", "min", "avg")) -> DataFrame:
    """``month_stats`` after a column-level upsert of the chosen monthly statistics, in month
    order."""
    computed = monthly_statistics(records, stats)
    merged = upsert_columns(month_stats, [computed], "month")
    return merged.orderBy("month")


def monthly_sums_by_file(records: DataFrame) -> DataFrame:
    """Per file and month, what the monthly statistics of any set of files can be made from."""
    return records.groupBy("file_name", "month").agg(
        F.max("max_temp").alias("max_temp"), F.min("min_temp").alias("min_temp"),
        F.sum(F.col("avg_temp").cast("long")).alias("avg_sum"), F.count("*").alias("n_records"))


def monthly_report_of_sums(sums: DataFrame) -> DataFrame:
    """``month, max_temp, min_temp, avg_temp, n_records`` from the result of ``monthly_sums_by_file``."""
    merged = sums.groupBy("month").agg(F.max("max_temp").alias("max_temp"), F.min("min_temp").alias("min_temp"),
                                       F.sum("avg_sum").alias("avg_sum"), F.sum("n_records").alias("n_records"))
    return merged.select("month", "max_temp", "min_temp", F.expr("int(avg_sum div n_records)").alias("avg_temp"), "n_records")


def forecast_temperature(records: DataFrame, run_date: str) -> DataFrame:
    """Per station and calendar month over all years: truncated means of the three measures,
    keyed station + two-digit month and stamped with ``run_date``."""
    means = records.groupBy("station", "month").agg(*[_mean(records, m) for m in MEASURES])
    return means.select(
        F.concat(F.col("station"), F.format_string("%02d", F.col("month"))).alias("row_key"),
        "station", "month", "max_temp", "avg_temp", "min_temp",
        F.lit(run_date).alias("run_date"),
    )


def weather_for_day(weathers: DataFrame, station: str, ymd: str) -> DataFrame:
    """The stored row whose key is ``station + ymd`` (zero or one row), as stored."""
    return (weathers.where(F.col("row_key") == F.lit(station + ymd))
                    .select("station", "ymd", "avg_temp", "max_temp", "min_temp"))


def line_quality(lines: DataFrame) -> DataFrame:
    """Per source file: all, blank, bad and valid lines, and valid lines repeating an earlier
    line of the same file. Identical lines are counted together first, told apart by a
    digest, so no line's text is shuffled."""
    classified = classify_daily_lines(lines).select(
        "file_name", F.sha2("line", 256).alias("line"), "status")
    per_text = classified.groupBy("file_name", "line", "status").agg(F.count(F.lit(1)).alias("n"))
    status = F.col("status")
    return per_text.groupBy("file_name").agg(
        F.sum("n").alias("n_lines"),
        F.sum(F.when(status == "blank", F.col("n")).otherwise(0)).alias("n_blank"),
        F.sum(F.when(status == "bad", F.col("n")).otherwise(0)).alias("n_bad"),
        F.sum(F.when(status == "valid", F.col("n")).otherwise(0)).alias("n_valid"),
        F.sum(F.when(status == "valid", F.col("n") - 1).otherwise(0)).alias("n_repeated"),
    )


def monthly_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: approximate median and 90th percentile of avg_temp (rank error at most
    n/accuracy, each result one of the values) and the exact record count."""
    q = F.percentile_approx("avg_temp", [0.5, 0.9], accuracy)
    return records.groupBy("month").agg(q.alias("_q"), F.count(F.lit(1)).alias("n_records")).select(
        "month", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        "n_records")


def station_days_per_year(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per year: HyperLogLog estimate of distinct (station, month, day), from sketches of
    2^lg_k buckets merged per year (relative standard error about 0.8%), and the exact record
    count."""
    station_day = F.xxhash64("station", "month", "day")
    return records.groupBy("year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(station_day, lg_k)).alias("station_days"),
        F.count(F.lit(1)).alias("n_records"),
    )


def linear_trend_forecast(records: DataFrame, target_year: int, min_years: int = 3) -> DataFrame:
    """Per (station, month) with at least ``min_years`` yearly means: least-squares line through
    (year, mean avg_temp of that station-month-year over the day table), its slope and its value
    at ``target_year``."""
    days = day_table(records)
    yearly = days.groupBy("station", "month", "year").agg(F.avg("avg_temp").alias("m"))
    fit = yearly.groupBy("station", "month").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.covar_pop("year", "m").alias("_cov"),
        F.var_pop("year").alias("_var"),
        F.avg("year").alias("_xbar"),
        F.avg("m").alias("_ybar"),
    ).where(F.col("n_years") >= min_years)
    slope = F.col("_cov") / F.col("_var")
    return fit.select(
        "station", "month", F.col("n_years").cast("int").alias("n_years"), slope.alias("slope"),
        (F.col("_ybar") + slope * (F.lit(float(target_year)) - F.col("_xbar"))).alias("forecast"),
    )


def exponential_smoothing(records: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Per station: the exponentially smoothed level of avg_temp at its latest real date.

    With s1 = x1 and s_t = alpha*x_t + (1-alpha)*s_(t-1), the final level equals the weighted
    sum sum_t w_t*x_t with w_t = alpha*(1-alpha)^(n-t) for t > 1 and w_1 = (1-alpha)^(n-1), so
    the level is an ordinary aggregation once each row knows how many rows follow it. A
    station's rows are bounded by the calendar (one per day), which bounds the window.
    """
    days = day_table(records).withColumn("date", calendar_date("year", "month", "day")) \
                             .where(F.col("date").isNotNull())
    w = Window.partitionBy("station").orderBy(F.col("date").desc())
    ranked = days.select("station", "date", "ymd", "avg_temp",
                         (F.row_number().over(w) - 1).alias("after"),
                         F.count(F.lit(1)).over(Window.partitionBy("station")).alias("n"))
    decay = F.lit(1.0 - alpha)
    first = F.col("after") == F.col("n") - 1
    weight = F.when(first, F.pow(decay, F.col("after"))).otherwise(
        F.lit(alpha) * F.pow(decay, F.col("after")))
    return ranked.groupBy("station").agg(
        F.date_format(F.max("date"), "yyyyMMdd").alias("last_ymd"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum(weight * F.col("avg_temp")).alias("level"),
    )


def forecast_backtest(records: DataFrame, cutoff_year: int) -> DataFrame:
    """Per (station, month) with records on both sides of ``cutoff_year``: the truncated mean of
    avg_temp before it (the forecast), in it (the actual) and actual - forecast."""
    side = F.when(F.col("year") < cutoff_year, F.lit("forecast")) \
            .when(F.col("year") == cutoff_year, F.lit("actual"))
    scoped = records.where(F.col("year") <= cutoff_year).withColumn("side", side)
    before = F.col("side") == "forecast"
    sums = scoped.groupBy("station", "month").agg(
        F.sum(F.when(before, F.col("avg_temp").cast("bigint"))).alias("_fs"),
        F.count(F.when(before, F.lit(1))).alias("_fn"),
        F.sum(F.when(~before, F.col("avg_temp").cast("bigint"))).alias("_as"),
        F.count(F.when(~before, F.lit(1))).alias("_an"),
    ).where((F.col("_fn") > 0) & (F.col("_an") > 0))
    forecast = F.expr("CAST(_fs div _fn AS INT)")
    actual = F.expr("CAST(_as div _an AS INT)")
    return sums.select("station", "month", forecast.alias("forecast_avg"),
                       actual.alias("actual_avg"), (actual - forecast).alias("error"))


def late_corrections(records: DataFrame) -> DataFrame:
    """Station-days sent with at least two different measure triples: record and version counts
    and the latest line (id and file).

    The file's name travels with the highest line id, so the lines are read once.
    """
    keyed = with_keys(records)
    per_version = keyed.groupBy("row_key", *MEASURES).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("line_id", "file_name")).alias("last"))
    per_key = per_version.groupBy("row_key").agg(
        F.sum("n").alias("n_records"),
        F.count(F.lit(1)).alias("n_versions"),
        F.max("last").alias("last"),
    ).where(F.col("n_versions") >= 2)
    return per_key.select("row_key", "n_records", "n_versions", F.col("last.line_id").alias("last_line_id"),
                          F.col("last.file_name").alias("last_file_name"))


def corrected_days(records: DataFrame) -> DataFrame:
    """Station-days sent with at least two different measure triples, with the values sent last."""
    lines = with_keys(records).groupBy("row_key", *MEASURES).agg(F.max("line_id").alias("line_id"))
    last = F.max(F.struct("line_id", *MEASURES))
    per_key = lines.groupBy("row_key").agg(F.count(F.lit(1)).alias("n_versions"), last.alias("last"))
    return per_key.where("n_versions >= 2").select("row_key", *[F.col(f"last.{m}").alias(f"sent_{m}") for m in MEASURES])


def stale_days(corrected: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``corrected_days`` that ``stored`` lacks or holds with other values; ``is_stored`` tells which."""
    kept = stored.select("row_key", F.lit(True).alias("is_stored"), *[F.col(m).alias(f"stored_{m}") for m in MEASURES])
    differs = [~F.col(f"sent_{m}").eqNullSafe(F.col(f"stored_{m}")) for m in MEASURES]
    return corrected.join(kept, "row_key", "left").where(differs[0] | differs[1] | differs[2]).select(
        "row_key", F.coalesce("is_stored", F.lit(False)).alias("is_stored"),
        *[f"sent_{m}" for m in MEASURES], *[f"stored_{m}" for m in MEASURES])


def monthly_statistics_by_station(records: DataFrame) -> DataFrame:
    """Per (station, month) over all years: highest max, lowest min, truncated mean, count."""
    return records.groupBy("station", "month").agg(
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
        truncated_mean("avg_temp").alias("avg_temp"),
        F.count(F.lit(1)).alias("n_records"),
    )


def monthly_statistics_by_year_month(records: DataFrame) -> DataFrame:
    """Per (year, month) over all stations: highest max, lowest min, truncated mean and the
    number of distinct stations."""
    return records.groupBy("year", "month").agg(
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
        truncated_mean("avg_temp").alias("avg_temp"),
        F.count_distinct("station").alias("n_stations"),
    )


def station_year_extremes(records: DataFrame) -> DataFrame:
    """Per (station, year) of the day table: hottest maximum and its earliest day, coldest
    minimum and its earliest day, number of days. One aggregation over ordered structs."""
    days = day_table(records)
    hottest = F.min(F.struct((-F.col("max_temp").cast("bigint")).alias("neg"),
                             F.col("month"), F.col("day"), F.col("ymd")))
    coldest = F.min(F.struct(F.col("min_temp"), F.col("month"), F.col("day"), F.col("ymd")))
    agg = days.groupBy("station", "year").agg(hottest.alias("h"), coldest.alias("c"),
                                              F.count(F.lit(1)).alias("n_days"))
    return agg.select("station", "year", (-F.col("h.neg")).cast("int").alias("max_temp"),
                      F.col("h.ymd").alias("max_ymd"), F.col("c.min_temp").alias("min_temp"),
                      F.col("c.ymd").alias("min_ymd"), "n_days")


def coverage_gaps(records: DataFrame) -> DataFrame:
    """Per station over its real calendar dates: first and last day, days present, days missing
    in between and the longest run of missing days. The lag window sorts one station's dates,
    which the calendar bounds."""
    days = (day_table(records).withColumn("date", calendar_date("year", "month", "day"))
                              .where(F.col("date").isNotNull()).select("station", "date"))
    w = Window.partitionBy("station").orderBy("date")
    gaps = days.withColumn("_gap", F.date_diff(F.col("date"), F.lag("date").over(w)) - 1)
    agg = gaps.groupBy("station").agg(
        F.min("date").alias("first"), F.max("date").alias("last"),
        F.count(F.lit(1)).alias("n_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )
    span = F.date_diff(F.col("last"), F.col("first")) + 1
    return agg.select("station", F.date_format("first", "yyyyMMdd").alias("first_ymd"),
                      F.date_format("last", "yyyyMMdd").alias("last_ymd"), "n_days",
                      (span - F.col("n_days")).cast("bigint").alias("n_missing"), "longest_gap")


def hottest_days(records: DataFrame, k: int) -> DataFrame:
    """Per month value: the k station-days of the day table with the highest max_temp
    (ties by row_key)."""
    days = day_table(records).select("month", "row_key", "station", "max_temp")
    ranked = rank_top_k(days, ["month"], [F.col("max_temp").desc(), F.col("row_key").asc()], k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "row_key", "station",
                         "max_temp")


def rolling_mean_7day(records: DataFrame) -> DataFrame:
    """Per station-day with a real date: mean avg_temp over that day and the six before it (rows
    that exist), and how many rows that is. A range window over the day number."""
    days = (day_table(records).withColumn("date", calendar_date("year", "month", "day"))
                              .where(F.col("date").isNotNull()))
    w = (Window.partitionBy("station").orderBy(F.unix_date("date")).rangeBetween(-6, 0))
    return days.select(
        "station", "ymd", "avg_temp",
        F.count(F.lit(1)).over(w).cast("int").alias("n_window"),
        F.avg("avg_temp").over(w).alias("mean_7d"),
    )


def temperature_anomaly(records: DataFrame) -> DataFrame:
    """Per station-day: avg_temp minus the station's mean avg_temp for that month value over
    all years. One window per (station, month), whose rows the calendar bounds (at most 31 per
    year), so the day table is read once."""
    days = day_table(records).select("station", "month", "ymd", "avg_temp")
    normal = F.avg("avg_temp").over(Window.partitionBy("station", "month"))
    with_normal = days.withColumn("normal", normal)
    return with_normal.select("station", "ymd", "avg_temp", "normal",
                              (F.col("avg_temp") - F.col("normal")).alias("anomaly"))


def monthly_statistics_dedup(records: DataFrame) -> DataFrame:
    """Monthly highest max, lowest min, truncated mean and day count over the day table."""
    days = day_table(records)
    return days.groupBy("month").agg(
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
        truncated_mean("avg_temp").alias("avg_temp"),
        F.count(F.lit(1)).alias("n_days"),
    )


def upsert_sequence(records: DataFrame, month_stats: DataFrame) -> DataFrame:
    """``month_stats`` after three partial updates in order: monthly highest max_temp, monthly
    lowest min_temp, then monthly highest max_temp among lines with an even line_id."""
    computed = materialize(records.groupBy("month").agg(
        F.max("max_temp").alias("highest"), F.min("min_temp").alias("lowest"),
        F.max(F.when(F.col("line_id") % 2 == 0, F.col("max_temp"))).alias("highest_even")))
    updates = [computed.select("month", F.col(c).alias(name)) for c, name in (
        ("highest", "max_temp"), ("lowest", "min_temp"), ("highest_even", "max_temp"))]
    return upsert_columns(month_stats, updates, "month")


def heat_waves(records: DataFrame, threshold: int = 350, min_days: int = 3) -> DataFrame:
    """Per station, every run of at least ``min_days`` consecutive calendar days whose maximum is
    at least ``threshold`` tenths of a degree: first and last day, length, and the highest maximum
    with its earliest day. Days without a real date or with a missing maximum do not count.

    Consecutive days differ from their rank by the same number, which tells the runs apart.
    """
    days = day_table(records).withColumn("date", calendar_date("year", "month", "day"))
    hot = days.where(F.col("date").isNotNull() & (F.col("max_temp") != MISSING_TEMPERATURE_CODES[0])
                     & (F.col("max_temp") >= threshold))
    rank = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    runs = hot.withColumn("run", F.date_sub("date", rank)).groupBy("station", "run").agg(
        F.min("ymd").alias("start_ymd"), F.max("ymd").alias("end_ymd"), F.count("*").alias("n_days"),
        F.max("max_temp").alias("peak_temp"),
        F.min_by("ymd", F.struct(-F.col("max_temp"), "ymd")).alias("peak_ymd"))
    return runs.where(F.col("n_days") >= min_days).drop("run")


# Temperatures that stand for "no measurement" in the daily files; climate profiles skip them.
MISSING_TEMPERATURE_CODES = (32766, -9999)


def station_profiles(records: DataFrame,
                     missing_codes: Sequence[int] = MISSING_TEMPERATURE_CODES) -> DataFrame:
    """Per station: the mean avg_temp of each calendar month 1..12 over the day table, as the
    array ``profile``; a month without data takes the mean of the station's other months.
    Missing-value codes are left out. Columns ``station, n_months, profile``."""
    days = day_table(records).where(F.col("month").between(1, 12) &
                                    ~F.col("avg_temp").isin(*missing_codes))
    monthly = days.groupBy("station", "month").agg(F.avg("avg_temp").alias("m"))
    per_station = monthly.groupBy("station").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "m"))).alias("_by_month"),
        F.avg("m").alias("_fill"),
        F.count(F.lit(1)).alias("n_months"),
    )
    profile = F.array(*[F.coalesce(F.col("_by_month")[m], F.col("_fill")) for m in range(1, 13)])
    return per_station.select("station", F.col("n_months").cast("int").alias("n_months"),
                              profile.alias("profile"))


def station_clusters(records: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Climate clusters: k-means over the stations' twelve monthly means (Spark ML, distributed;
    only the k centres travel to the driver). ``station, cluster, n_months, distance, profile``,
    where distance is the Euclidean distance to the cluster centre in tenths of a degree."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    # One row per station: written once to the checkpoint folder so that the k-means iterations
    # read the profiles instead of re-parsing every line on each pass.
    profiles = materialize(station_profiles(records).withColumn("features", array_to_vector("profile")))
    n = profiles.count()
    if n == 0:
        return profiles.select("station", F.lit(0).alias("cluster"), "n_months",
                               F.lit(0.0).alias("distance"), "profile")
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    centres = model.clusterCenters()
    assigned = model.transform(profiles)
    centre_arrays = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    centre = F.element_at(centre_arrays, F.col("cluster") + 1)
    distance = F.sqrt(F.aggregate(
        F.zip_with(vector_to_array("features"), centre, lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    return assigned.select("station", F.col("cluster").cast("int").alias("cluster"), "n_months",
                           distance.alias("distance"), "profile")


def yearly_coverage(records: DataFrame) -> DataFrame:
    """Per station and year: reported real calendar days against the days of that year, to show
    stations that stopped or started reporting. ``station, year, n_days, days_in_year,
    coverage, first_ymd, last_ymd``."""
    days = (day_table(records).withColumn("date", calendar_date("year", "month", "day"))
                              .where(F.col("date").isNotNull()))
    per_year = days.groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("date").alias("_first"), F.max("date").alias("_last"))
    days_in_year = F.dayofyear(calendar_date(F.col("year"), F.lit(12), F.lit(31))).cast("int")
    return per_year.select(
        "station", "year", "n_days", days_in_year.alias("days_in_year"),
        (F.col("n_days") / days_in_year).alias("coverage"),
        F.date_format("_first", "yyyyMMdd").alias("first_ymd"),
        F.date_format("_last", "yyyyMMdd").alias("last_ymd"),
    )


def import_history(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Every version that a station-day's temperatures took: first its row in ``stored``, then its
    records in line order. Entries equal to the one just before are no version of their own.

    ``row_key, version, line_id, file_name, arrived, avg_temp, max_temp, min_temp, is_current``;
    the line columns are NULL for the stored row. One shuffle, by station-day.
    """
    records = with_keys(classify_daily_lines(lines, ["arrived"]).where(F.col("status") == "valid"))
    source = ["line_id", "file_name", "arrived"]
    types = {f.name: f.dataType for f in records.schema.fields}
    earlier = stored.select("row_key", *[F.lit(None).cast(types[c]).alias(c) for c in source], *MEASURES)
    entries = earlier.unionByName(records.select("row_key", *source, *MEASURES))
    in_order = Window.partitionBy("row_key").orderBy(F.col("line_id").asc_nulls_first())
    temperatures = F.struct(*MEASURES)
    is_new = (F.row_number().over(in_order) == 1) | ~temperatures.eqNullSafe(F.lag(temperatures).over(in_order))
    versions = entries.withColumn("_new", is_new).where("_new")
    return versions.select("row_key", F.row_number().over(in_order).alias("version"), *source, *MEASURES,
                           F.lead("row_key").over(in_order).isNull().alias("is_current"))


FORECAST_FEATURES = ["last", "week", "month_so_far", "fortnight_so_far", "so_far", "sine", "cosine"]


def measured_days(records: DataFrame) -> DataFrame:
    """``station, date, avg_temp`` of every station-day with a real date and a measured mean."""
    days = day_table(records).withColumn("date", calendar_date("year", "month", "day"))
    measured = F.col("date").isNotNull() & ~F.col("avg_temp").isin(*MISSING_TEMPERATURE_CODES)
    return days.where(measured).select("station", "date", "avg_temp")


def next_day_rows(records: DataFrame) -> DataFrame:
    """The rows that a next-day forecast learns from and answers: one per station-day with a real
    date and a measured mean, and one per station for the day after its latest, without
    ``avg_temp``. ``held_back`` marks the latest fifth of a station's days.

    Every feature uses earlier dates only: the last value, the means of the last seven values, of
    earlier days in the same month and the same fortnight of any year, and of the whole past, and
    the place in the year. A station's rows are bounded by the calendar, which bounds the windows.
    """
    days = materialize(measured_days(records))
    tomorrow = days.groupBy("station").agg(F.date_add(F.max("date"), 1).alias("date")).withColumn(
        "avg_temp", F.lit(None).cast("int"))
    station = Window.partitionBy("station")
    by_date = station.orderBy("date")
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    angle = F.dayofyear("date") * (2 * math.pi / 365.25)
    fortnight = F.floor(F.dayofyear("date") / 14)
    same_month = Window.partitionBy("station", F.month("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    same_fortnight = Window.partitionBy("station", fortnight).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    n_days = F.count("avg_temp").over(station)
    so_far = F.avg("avg_temp").over(before)
    return days.unionByName(tomorrow).select(
        "station", "date", "avg_temp",
        (F.col("avg_temp").isNotNull() & (n_days - F.row_number().over(by_date) < F.floor(n_days / 5))).alias("held_back"),
        F.lag("avg_temp").over(by_date).cast("double").alias("last"),
        F.avg("avg_temp").over(by_date.rowsBetween(-7, -1)).alias("week"),
        F.coalesce(F.avg("avg_temp").over(same_month), so_far).alias("month_so_far"),
        F.coalesce(F.avg("avg_temp").over(same_fortnight), F.avg("avg_temp").over(same_month), so_far).alias("fortnight_so_far"),
        so_far.alias("so_far"), F.sin(angle).alias("sine"), F.cos(angle).alias("cosine"))


def next_day_forecast(rows: DataFrame) -> DataFrame:
    """``station, ymd, avg_temp, predicted, last`` for the held-back days and tomorrow.

    A linear regression (Spark ML, distributed; only its few weights reach the driver) learns from
    the days that are not held back. ``rows`` comes from :func:`next_day_rows` and is read several
    times. Where there is nothing to learn from, the last value is the forecast.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    known = rows.where(F.col("last").isNotNull())
    asked = known.where(F.col("held_back") | F.col("avg_temp").isNull())
    training = known.where(~F.col("held_back") & F.col("avg_temp").isNotNull())
    if training.isEmpty():
        predicted = asked.withColumn("predicted", F.col("last"))
    else:
        features = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
        model = LinearRegression(featuresCol="features", labelCol="avg_temp", predictionCol="predicted", regParam=0.01)
        predicted = model.fit(features.transform(training)).transform(features.transform(asked))
    return predicted.select("station", F.date_format("date", "yyyyMMdd").alias("ymd"), "avg_temp", "predicted", "last")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: the number of held-back days, the mean absolute error of the forecast over them,
    and that of repeating each station's last value."""
    return forecast.where(F.col("avg_temp").isNotNull()).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.abs(F.col("predicted") - F.col("avg_temp"))).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("last") - F.col("avg_temp"))).alias("last_value_error"))


def forecast_overview(forecast: DataFrame, month_stats: DataFrame, weathers: DataFrame) -> DataFrame:
    """The stored forecast with its month's statistics and the number and mean of the stored days
    of its station and month, which are read from the row keys (station, then yyyyMMdd)."""
    key = F.col("row_key")
    days = weathers.groupBy(
        F.substr(key, F.lit(1), F.length(key) - 8).alias("station"),
        F.substr(key, F.length(key) - 3, F.lit(2)).alias("_month")).agg(
        F.count(F.lit(1)).alias("_days"), F.avg("avg_temp").alias("day_avg"))
    months = month_stats.select("month", F.col("max_temp").alias("month_max"), F.col("min_temp").alias("month_min"),
                                F.col("avg_temp").alias("month_avg"))
    return (forecast.withColumn("_month", F.format_string("%02d", "month"))
            .join(months, "month", "left").join(days, ["station", "_month"], "left")
            .select("station", "month", "run_date", *[F.col(c) for c in ("max_temp", "avg_temp", "min_temp")],
                    "month_max", "month_min", "month_avg", F.coalesce("_days", F.lit(0)).cast("bigint").alias("n_days"),
                    "day_avg"))
