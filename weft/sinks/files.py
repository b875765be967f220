"""File sinks. Each writer creates its folder and fails if the folder already exists, so a job
never mixes its output with an earlier run's."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INT32_MAX = 2**31 - 1


def write_tsv(df: DataFrame, path: str, columns: Sequence[str] | None = None,
              order_by: Sequence[Column | str] | None = None) -> None:
    """Write ``col1<TAB>col2...`` lines as text.

    With ``order_by`` the output is totally ordered: a range-partitioned sort, so part files
    read in name order give the rows in order, and no single task sorts everything.
    """
    columns = list(columns or df.columns)
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    text = out.select(F.concat_ws("\t", *[F.col(c).cast("string") for c in columns]).alias("value"))
    text.write.mode("errorifexists").text(path)


def read_tsv_counts(spark: SparkSession, path: str, key: str, count: str) -> DataFrame:
    """Read ``key<TAB>count`` lines back; the key is everything before the last tab."""
    raw = spark.read.text(path)
    pos = F.length("value") - F.instr(F.reverse("value"), "\t") + 1
    return raw.select(
        F.col("value").substr(F.lit(1), pos - 1).alias(key),
        F.substr("value", pos + 1).cast("bigint").alias(count),
    )


def write_routed_text(df: DataFrame, path: str, bucket: str, text: str) -> None:
    """Write ``text`` into one sub-folder per value of ``bucket`` (``<bucket>=a/``...).

    Only buckets that hold rows get a folder. The ``rebalance`` hint clusters rows by bucket so
    each task writes few files, and lets adaptive execution split a bucket that holds a large
    share of the rows over several tasks instead of one.
    """
    (df.select(F.col(bucket), F.col(text).alias("value"))
       .hint("rebalance", bucket)
       .write.mode("errorifexists").partitionBy(bucket).text(path))


def write_sequence_file(df: DataFrame, path: str, key: str, value: str,
                        order_by: Sequence[Column | str] | None = None) -> None:
    """Write ``(key, value)`` pairs as a binary SequenceFile of text keys and 32-bit values.

    A value outside 32 bits fails the job with a clear message instead of a writer error.
    Ordered output uses a range-partitioned sort, as in :func:`write_tsv`.
    """
    out = df.orderBy(*order_by) if order_by else df
    fits = F.col(value).between(-INT32_MAX - 1, INT32_MAX)
    failure = F.raise_error(F.concat(F.lit("count does not fit 32 bits: "), F.col(key),
                                     F.lit("="), F.col(value).cast("string")))
    checked = out.select(F.col(key).cast("string").alias("k"),
                         F.when(fits, F.col(value).cast("int")).otherwise(failure).alias("v"))
    checked.rdd.map(tuple).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read such a SequenceFile back as ``key string, value bigint``."""
    rdd = spark.sparkContext.sequenceFile(path)
    return spark.createDataFrame(rdd, f"{key} string, {value} bigint")


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Write set-aside lines (with their ``line_id`` and ``file_name``) as Parquet."""
    bad.write.mode("errorifexists").parquet(path)
