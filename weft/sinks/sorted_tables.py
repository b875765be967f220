"""Keyed tables sorted by their key, for looking up many rows without scanning the table.

Every part of such a table holds one range of keys, and a small list says where each part starts.
A lookup first finds out which parts its keys fall into and reads only those. The files also carry
Bloom filters (or dictionaries, where keys are few), with which Parquet skips blocks that cannot
hold any of a few wanted keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Up to this many values Spark hands a list of wanted keys on to Parquet (its default).
FEW_KEYS = 10


def _rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows with their ``part``. The columns are kept apart from them, so that no part is opened to learn them."""
    columns = spark.read.parquet(f"{path}/columns").schema
    return spark.read.schema(columns.add("part", "integer")).parquet(f"{path}/rows")


def write_sorted(table: DataFrame, path: str, key: str, parts: int = 64) -> None:
    """Write ``table`` to the new folder ``path`` in at most ``parts`` ranges of ``key``. Rows with the
    same key lie in the same part."""
    ranged = table.repartitionByRange(parts, key).withColumn("part", F.spark_partition_id())
    (ranged.sortWithinPartitions("part", key).write.partitionBy("part")
     .option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(f"{path}/rows"))
    table.limit(0).write.parquet(f"{path}/columns")
    starts = _rows(table.sparkSession, path).groupBy("part").agg(F.min(key).alias("start"))
    starts.where("start IS NOT NULL").coalesce(1).write.parquet(f"{path}/starts")


def rows_for_keys(spark: SparkSession, path: str, keys: DataFrame, key: str) -> DataFrame:
    """The rows of the sorted table at ``path`` whose ``key`` is in ``keys``, in the table's columns.

    ``keys`` is read twice and may be large or hold keys that repeat, are null or match nothing. Only
    numbers of parts, and at most ``FEW_KEYS`` keys, are brought to the driver.
    """
    wanted = keys.select(key).where(F.col(key).isNotNull())
    starts = spark.read.parquet(f"{path}/starts").orderBy("start").collect()
    earlier = F.filter(F.array(*[F.lit(row["start"]) for row in starts]), lambda start: start <= F.col(key))
    part = F.get(F.array(*[F.lit(row["part"]) for row in starts]), F.size(earlier) - 1)
    touched = [row["part"] for row in wanted.select(part.alias("part")).where("part IS NOT NULL").distinct().collect()] if starts else []
    rows = _rows(spark, path).where(F.col("part").isin(touched)).drop("part")
    few = [row[key] for row in wanted.limit(FEW_KEYS + 1).collect()]
    if len(few) <= FEW_KEYS:
        return rows.where(F.col(key).isin(few))
    return rows.join(wanted, key, "left_semi")
