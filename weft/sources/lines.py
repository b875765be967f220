"""Line sources.

Every job consumes lines as a DataFrame with the columns of :data:`LINE_SCHEMA`:
``line_id`` orders lines within and across files, ``file_name`` is the source file and
``arrived`` is when that file landed. Lines come either from a line table (Parquet with those
columns) or straight from text files via :func:`read_text_files`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions.text import split_key_value, strip_final_cr

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])


def read_line_table(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read one or more line tables (Parquet files or folders) as one bag of lines."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.parquet(*paths).select(*LINE_SCHEMA.fieldNames())


def read_text_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read raw text files or folders as lines in the common line layout.

    ``line_id`` follows the files' modification time, then their path, then the place of the line
    in its file, so "latest line wins" rules prefer newer files however Spark splits them;
    ``arrived`` is the modification time. A missing path fails the read.

    Spark numbers lines by task, and tasks take file blocks in order of size. The blocks are
    therefore ranked first, in a pass that returns one row per block; within a block, the task's
    numbering is in file order.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
    order = Window.orderBy("arrived", "file_name", "block")
    blocks = raw.select("arrived", "file_name", "block").distinct().select(
        "file_name", "block", F.row_number().over(order).cast("long").alias("rank"))
    ranked = raw.join(blocks, ["file_name", "block"])
    return ranked.withColumn("line_id", F.shiftleft("rank", 33) + F.col("place")).select(*LINE_SCHEMA.fieldNames())


def read_key_value_lines(lines: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Split each line at its first tab, after dropping one final carriage return.

    Returns ``line_id, key, value, has_tab`` plus the ``extra`` columns of ``lines``; later
    tabs stay in ``value`` and a line without a tab has ``key`` = the line and ``value`` = ''.
    """
    key, value, has_tab = split_key_value(strip_final_cr("line"))
    return lines.select("line_id", key.alias("key"), value.alias("value"), has_tab.alias("has_tab"),
                        *extra)
