"""Runnable keyed-table jobs and the yearly-readings jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.jobs.common import materialize, output_dir, read_keyed, read_lines, stage_parsed
from weft.plans import tables as K
from weft.plans import yearly as Y
from weft.sinks.files import write_tsv

WEATHER_CELLS = ["station", "year", "month", "day", "ymd", "avg_temp", "max_temp", "min_temp"]


def export_cells(spark: SparkSession, data_dir: str, family: str = "info",
                 columns: tuple[str, ...] = ("name", "gender"), out: str | None = None) -> DataFrame:
    """Every stored cell of the music table as ``cell_key<TAB>text`` lines in key order."""
    out = out or output_dir(spark, "export_cells")
    lines = materialize(K.cell_export_lines(read_keyed(spark, data_dir, "music"), columns, family))
    write_tsv(lines, f"{out}/cells", ["cell_key", "text"], order_by=[F.col("cell_key").asc()])
    return lines.orderBy("cell_key")


def unpivot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weathers table in long form, one row per stored cell."""
    return K.unpivot_cells(read_keyed(spark, data_dir, "weathers"), WEATHER_CELLS, "info")


def scan_table(spark: SparkSession, data_dir: str,
               columns: tuple[str, ...] = ("max_temp", "min_temp")) -> DataFrame:
    """Projected scan of weathers in key order, rows without any chosen cell left out."""
    return K.scan_sorted(read_keyed(spark, data_dir, "weathers"), columns)


def filter_by_column(spark: SparkSession, data_dir: str, column: str = "ymd",
                     value: str = "20100701", keep_missing: bool = True) -> DataFrame:
    """Weathers rows whose ``column`` equals ``value``, plus rows lacking that cell."""
    return K.filter_by_column(read_keyed(spark, data_dir, "weathers"), column, value, keep_missing)


def parse_yearly_readings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed readings of the second layout. One pass writes readings and quarantined bad lines
    side by side; the readings are read back."""
    out = out or output_dir(spark, "parse_yearly_readings")
    classified = Y.classify_yearly_lines(read_lines(spark, data_dir, "yearly_lines"))
    return stage_parsed(classified, out).select("line_id", "year", "temp")


def yearly_min_temperature(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Lowest reading per year, written as ``year<TAB>min`` lines in year order."""
    out = out or output_dir(spark, "yearly_min_temperature")
    readings = stage_parsed(Y.classify_yearly_lines(read_lines(spark, data_dir, "yearly_lines")), out)
    mins = materialize(Y.yearly_minimum(readings))
    write_tsv(mins, f"{out}/yearly_min", ["year", "min_temp"], order_by=[F.col("year").asc()])
    return mins.orderBy("year")
