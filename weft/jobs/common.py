"""Helpers shared by the runnable jobs: locating input tables and output folders."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.upsert import replace_rows, replace_stored_rows
from weft.session import materialize, new_output_dir, shared_dir
from weft.sinks.versions import latest_version_path, path_exists
from weft.sources.lines import read_line_table, read_text_files

__all__ = ["materialize", "merge_rows", "output_dir", "over_stored", "read_keyed", "read_lines",
           "shared_dir", "stage_parsed", "stored_table", "table_path"]


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables (``<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The lines ``name`` of ``data_dir``: the line table ``<name>.parquet``, or else the raw text
    files in the folder ``<name>``."""
    folder = f"{data_dir.rstrip('/')}/{name}"
    if not path_exists(spark, table_path(data_dir, name)) and path_exists(spark, folder):
        return read_text_files(spark, folder)
    return read_line_table(spark, table_path(data_dir, name))


def stored_table(spark: SparkSession, data_dir: str, name: str, out: str) -> DataFrame:
    """The keyed table ``name`` as the last job left it in ``out``; before the first, the one of
    ``data_dir``. Jobs that get the same ``out`` thus fill one table."""
    path = latest_version_path(spark, f"{out}/{name}")
    return spark.read.parquet(path) if path else read_keyed(spark, data_dir, name)


def over_stored(spark: SparkSession, root: str, rows: DataFrame, key: str) -> DataFrame:
    """``rows``, and the rows with other keys in the newest version of the table at ``root``."""
    path = latest_version_path(spark, root)
    return replace_rows(spark.read.parquet(path).select(*rows.columns), rows, key) if path else rows


def _attempt(out: str, step: str) -> str:
    """A fresh folder for one run of a step, so that a rerun never meets what a stopped one left."""
    return f"{out}/{step}/run={uuid.uuid4().hex[:12]}"


def read_keyed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The keyed table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's shared folder (used when the
    caller names none); the folder is logged so the outputs can be found."""
    folder = new_output_dir(spark, job)
    logging.getLogger("weft").info("%s writes to %s", job, folder)
    return folder


def stage_parsed(classified: DataFrame, out: str, valid: str = "valid",
                 bad: tuple[str, ...] = ("bad",)) -> DataFrame:
    """Parse once, keep both outcomes: typed records and quarantined lines.

    ``classified`` carries ``line_id, file_name, line, status`` and typed columns. Lines whose
    status is ``valid`` (typed columns kept, raw text dropped) and lines whose status is in
    ``bad`` (raw text kept, with the status as ``reason``) are written in one pass to
    ``part=valid`` and ``part=bad`` of a new folder in ``out/parsed``; other lines (blank, headers) are
    skipped. The records are returned as read back from ``part=valid``, so later steps read
    only the typed columns they use and never parse the lines again.
    """
    status = F.col("status")
    typed = [c for c in classified.columns if c not in ("line_id", "file_name", "line", "status")]
    staged = classified.where(status.isin(valid, *bad)).select(
        "line_id", "file_name",
        F.when(status != valid, F.col("line")).alias("line"),
        F.when(status != valid, status).alias("reason"),
        *typed,
        F.when(status == valid, F.lit("valid")).otherwise(F.lit("bad")).alias("part"),
    )
    path = _attempt(out, "parsed")
    staged.write.mode("errorifexists").partitionBy("part").parquet(path)
    # Given the schema, input without a single valid line reads as no records.
    written = classified.sparkSession.read.schema(staged.schema).parquet(path)
    return written.where("part = 'valid'").select("line_id", "file_name", *typed)


def merge_rows(stored: DataFrame, updates: DataFrame, key: str, out: str) -> DataFrame:
    """Row-level upsert of ``updates`` (one row per key) into ``stored``.

    The updates are written once to a new folder in ``out/updates``, so their size is known when
    Spark chooses how to join their keys with the stored table.
    """
    spark = stored.sparkSession
    path = _attempt(out, "updates")
    updates.select(*stored.columns).write.mode("errorifexists").parquet(path)
    staged = spark.read.parquet(path)
    return replace_stored_rows(stored, staged, key)
