"""Streaming jobs over line files arriving in a landing folder.

Every job reads the folder as a stream of Parquet line files (the common line layout), oldest
first, and keeps its result current in a keyed delta log:

* running counts (``word_count_stream``, ``keyword_stream_count``) write the counts of each
  micro-batch, which readers add up;
* imports (``weather_stream_import``, ``sensor_stream_import``) write the winning record per row
  key of each micro-batch with what it won by (highest line id for weather, smallest id then value
  for sensors), and readers choose among them in the same way. Bad lines go to a quarantine file sink.

None of these streams keeps state between micro-batches: memory does not grow with the keys seen,
and a record counts however late it comes. The log is folded by a compaction from time to time.

Progress lives in the checkpoint folder; a restarted job resumes with the next unprocessed file,
and a micro-batch that was cut short is replayed and overwrites its own delta folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weft.functions.dates import parse_date_time
from weft.operators.ranking import keep_one_per_key
from weft.plans import plays as plays_plan
from weft.plans import sensors as sensors_plan
from weft.plans import text as text_plan
from weft.plans import weather as weather_plan
from weft.sources.lines import LINE_SCHEMA
from weft.streaming.delta_log import Merge, batch_writer, compact_log, current_table

# Spark's file source ignores files older than the newest one by more than this.
NO_AGE_LIMIT = "100000d"


def line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 64,
                archive_dir: str | None = None) -> DataFrame:
    """Line files of ``landing_dir`` as a stream, oldest file first. No file is too old to count.
    With ``archive_dir``, files are moved there once processed, which keeps listings short."""
    reader = (spark.readStream.schema(LINE_SCHEMA)
                   .option("maxFilesPerTrigger", max_files_per_trigger)
                   .option("maxFileAge", NO_AGE_LIMIT))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.parquet(landing_dir)


def _start(df: DataFrame, checkpoint: str, foreach, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(foreach) \
               .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _start_files(rows: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("path", path) \
                .option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("token").agg(F.sum("n").alias("n"))


def start_running_counts(spark: SparkSession, landing_dir: str, state_root: str, checkpoint: str,
                         counts: Merge, available_now: bool = True, max_files_per_trigger: int = 64,
                         compact_every: int | None = None) -> list[StreamingQuery]:
    """Start a running count: ``counts`` maps lines to rows of ``token, n``."""
    writer = batch_writer(state_root, "token", None, _added_up, counts, compact_every)
    return [_start(line_stream(spark, landing_dir, max_files_per_trigger), f"{checkpoint}/counts", writer, available_now)]


def start_word_count_stream(spark: SparkSession, landing_dir: str, state_root: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int = 64,
                            compact_every: int | None = None) -> list[StreamingQuery]:
    """Running token counts of arriving text files."""
    return start_running_counts(spark, landing_dir, state_root, checkpoint, text_plan.word_count,
                                available_now, max_files_per_trigger, compact_every)


def start_keyword_stream_count(spark: SparkSession, landing_dir: str, state_root: str,
                               checkpoint: str, available_now: bool = True,
                               max_files_per_trigger: int = 64,
                               compact_every: int | None = None) -> list[StreamingQuery]:
    """Running keyword play counts of arriving play-log files."""
    return start_running_counts(spark, landing_dir, state_root, checkpoint, plays_plan.keyword_counts,
                                available_now, max_files_per_trigger, compact_every)


def current_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """``token, n``: the totals after the last completed micro-batch."""
    return current_table(spark, state_root, "token", None, _added_up).select("token", "n")


def compact_counts(spark: SparkSession, state_root: str, remove_folded: bool = False) -> int | None:
    """Fold the log of a running count into a new base version; see ``compact_log``."""
    return compact_log(spark, state_root, "token", None, _added_up, remove_folded)


def _weather_winners(rows: DataFrame) -> DataFrame:
    """The record with the highest line id per key; stored rows have none and lose to any record."""
    return keep_one_per_key(rows, ["row_key"], ["line_id"], keep="max")


def _weather_log_rows(records: DataFrame) -> DataFrame:
    return weather_plan.with_keys(records).select(*weather_plan.WEATHERS_COLUMNS, "line_id")


def _weather_base(stored: DataFrame | None) -> DataFrame | None:
    return None if stored is None else stored.select(*weather_plan.WEATHERS_COLUMNS, F.lit(None).cast("long").alias("line_id"))


def start_weather_import(spark: SparkSession, landing_dir: str, state_root: str, checkpoint: str,
                         quarantine: str, available_now: bool = True,
                         max_files_per_trigger: int = 64, stored: DataFrame | None = None,
                         compact_every: int | None = None) -> list[StreamingQuery]:
    """Keep the weathers table current from arriving daily-weather files; ``stored`` is the
    table the stream starts from (used when compacting)."""
    records, bad = weather_plan.parse_daily_weather(line_stream(spark, landing_dir, max_files_per_trigger))
    write = batch_writer(state_root, "row_key", _weather_base(stored), _weather_winners, _weather_log_rows, compact_every)
    return [_start(records, f"{checkpoint}/import", write, available_now),
            _start_files(bad, quarantine, f"{checkpoint}/quarantine", available_now)]


def current_weathers(spark: SparkSession, state_root: str, stored: DataFrame | None) -> DataFrame:
    """The weathers table after the last completed micro-batch."""
    table = current_table(spark, state_root, "row_key", _weather_base(stored), _weather_winners)
    return table.select(*weather_plan.WEATHERS_COLUMNS)


def compact_weathers(spark: SparkSession, state_root: str, stored: DataFrame | None, remove_folded: bool = False) -> int | None:
    """Fold the import's log into a new base version; see ``compact_log``."""
    return compact_log(spark, state_root, "row_key", _weather_base(stored), _weather_winners, remove_folded)


def _sensor_winners(rows: DataFrame) -> DataFrame:
    return keep_one_per_key(rows, ["row_key"], ["turn", "id", "value"], keep="min")


def _sensor_log_rows(readings: DataFrame) -> DataFrame:
    """Readings without an id have the first ``turn``; stored rows have the last."""
    return sensors_plan.keyed(readings).select(*sensors_plan.STORE_COLUMNS, "id", F.col("id").isNotNull().cast("int").alias("turn"))


def _sensor_base(stored: DataFrame | None) -> DataFrame | None:
    return None if stored is None else stored.select(
        *sensors_plan.STORE_COLUMNS, F.lit(None).cast("long").alias("id"), F.lit(2).alias("turn"))


def start_sensor_import(spark: SparkSession, landing_dir: str, state_root: str, checkpoint: str,
                        quarantine: str, available_now: bool = True,
                        max_files_per_trigger: int = 64, stored: DataFrame | None = None,
                        compact_every: int | None = None) -> list[StreamingQuery]:
    """Keep the sensor store current from arriving CSV exports; ``stored`` is the table the
    stream starts from (used when compacting)."""
    readings, bad = sensors_plan.parse_sensor_csv(line_stream(spark, landing_dir, max_files_per_trigger))
    write = batch_writer(state_root, "row_key", _sensor_base(stored), _sensor_winners, _sensor_log_rows, compact_every)
    return [_start(readings, f"{checkpoint}/import", write, available_now),
            _start_files(bad, quarantine, f"{checkpoint}/quarantine", available_now)]


def current_sensor_store(spark: SparkSession, state_root: str, stored: DataFrame | None) -> DataFrame:
    """The sensor store after the last completed micro-batch."""
    table = current_table(spark, state_root, "row_key", _sensor_base(stored), _sensor_winners)
    return table.select(*sensors_plan.STORE_COLUMNS)


def compact_sensor_store(spark: SparkSession, state_root: str, stored: DataFrame | None, remove_folded: bool = False) -> int | None:
    """Fold the import's log into a new base version; see ``compact_log``."""
    return compact_log(spark, state_root, "row_key", _sensor_base(stored), _sensor_winners, remove_folded)


def start_live_hours(spark: SparkSession, landing_dir: str, hours_dir: str, late_dir: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int = 64, wait_hours: int = 24) -> list[StreamingQuery]:
    """Publish hourly figures per sensor point into ``hours_dir``, each hour once, as soon as it is complete.

    Files must come in the order in which their lines ``arrived``. An hour takes readings that arrive up to
    ``wait_hours`` after its end; later ones go to ``late_dir`` and change nothing. Whether a reading is
    late depends on its own times only, never on how the stream was cut into batches.

    An hour ``closes`` when it takes no more readings. Readings in time arrive less than
    ``wait_hours + 1`` hours before their own hour closes, so once one closing that much later has been
    seen, nothing more can come: the watermark then publishes the hour and drops it from the state.
    """
    classified = sensors_plan.classify_sensor_lines(line_stream(spark, landing_dir, max_files_per_trigger), ["arrived"])
    timed = classified.where("status = 'valid'").select(
        "line_id", "arrived", "id", "value", "point_id", "date_time", parse_date_time("date_time").alias("ts")).where("ts IS NOT NULL")
    hour = sensors_plan.clock_hour(F.col("ts"))
    closes = hour + F.make_dt_interval(hours=F.lit(wait_hours + 1))
    placed = timed.select("*", hour.alias("hour"), closes.alias("last_arrival"))
    # Watermarks need an instant; seconds since 1970 make one without a time zone.
    instant = F.timestamp_seconds(F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("last_arrival")))
    in_time = placed.where("arrived <= last_arrival").withColumn("closes", instant).withWatermark(
        "closes", f"{(wait_hours + 1) * 3600 + 1} seconds")
    first = F.min(F.struct(F.col("id").isNotNull().alias("has_id"), "id", "value"))
    per_key = in_time.groupBy("closes", "point_id", "hour", "ts", "date_time").agg(first.alias("first"))
    per_time = per_key.groupBy("closes", "point_id", "hour", "ts").agg(F.min("first.value").alias("value"))
    figures = per_time.groupBy("closes", "point_id", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value")).drop("closes")
    late = placed.where("arrived > last_arrival").select("line_id", "point_id", "hour", "ts", "value", "arrived")
    return [_start_files(figures, hours_dir, f"{checkpoint}/hours", available_now),
            _start_files(late, late_dir, f"{checkpoint}/late", available_now)]


def live_hours(spark: SparkSession, hours_dir: str, late_dir: str) -> DataFrame:
    """The hours published so far, with the number of readings that came too late for them. Hours
    with late readings only have no figures."""
    late = spark.read.parquet(late_dir).groupBy("point_id", "hour").agg(F.count(F.lit(1)).alias("n_late"))
    none = F.lit(0).cast("long")
    return spark.read.parquet(hours_dir).join(late, ["point_id", "hour"], "full_outer").select(
        "point_id", "hour", F.coalesce("n", none).alias("n"), "min_value", "max_value", "mean_value",
        F.coalesce("n_late", none).alias("n_late"))


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
