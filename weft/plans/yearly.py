"""Readings of the second fixed-width layout: year as text at [15,19), temperature at [43,49) as
a sign and five digits (``+00123``, ``-00045``; the missing code ``+09999`` is kept as 9999)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.text import is_blank
from weft.operators.once import select_once

YEAR_SLICE = (15, 19)
TEMP_SLICE = (43, 49)
TEMP_PATTERN = "^[+-][0-9]{5}$"


def classify_yearly_lines(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, line, status, year, temp`` for every line."""
    line = F.col("line")
    temp_text = F.substring(line, TEMP_SLICE[0] + 1, TEMP_SLICE[1] - TEMP_SLICE[0])
    ok = (F.length(line) >= TEMP_SLICE[1]) & temp_text.rlike(TEMP_PATTERN)
    status = F.when(is_blank(line), F.lit("blank")).when(ok, F.lit("valid")).otherwise(F.lit("bad"))
    with_status = lines.select("line_id", "file_name", "line", status.alias("status"))
    valid = F.col("status") == "valid"
    typed = with_status.select(
        "line_id", "file_name", "line", "status",
        F.when(valid, F.substring(line, YEAR_SLICE[0] + 1, YEAR_SLICE[1] - YEAR_SLICE[0])).alias("year"),
        F.when(valid, temp_text.cast("int")).alias("temp"),
    )
    return select_once(typed, ["line_id", "file_name", "line"], ["status", "year", "temp"])


def parse_yearly_readings(lines: DataFrame, on_error: str = "drop") -> tuple[DataFrame, DataFrame]:
    """``(readings, bad)``: ``line_id, year, temp`` per reading; ``line_id, file_name, line``
    per bad line. With ``on_error='fail'`` evaluating ``readings`` fails on the first bad line
    instead."""
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    classified = classify_yearly_lines(lines)
    status = F.col("status")
    keep = status == "valid"
    if on_error == "fail":
        keep = F.when(status == "bad",
                      F.raise_error(F.concat(F.lit("bad reading line "), F.col("line_id").cast("string"),
                                             F.lit(" in "), F.col("file_name")))).otherwise(keep)
    readings = classified.where(keep).select("line_id", "year", "temp")
    bad = classified.where(F.col("status") == "bad").select("line_id", "file_name", "line")
    return readings, bad


def yearly_minimum(readings: DataFrame) -> DataFrame:
    """``year, min_temp``: the lowest reading of every year text."""
    return readings.groupBy("year").agg(F.min("temp").alias("min_temp"))
