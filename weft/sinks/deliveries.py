"""A keyed table that is always what its deliveries make of it, so that one can be taken back.

The table lies in buckets, folders that each hold the keys of, say, one year. Every delivery's rows
are kept beside it in the same buckets. Per bucket, a row's value is the one with the highest
``order`` among the deliveries in force, or else what the table held at the start. Importing or
withdrawing a delivery works that out anew for the buckets that the delivery touches; the files of
all others stay as they are, and nobody needs the raw input again.

Which folder holds which bucket is a small table of its own, written last. A job that stops
half-way therefore changes nothing, and a reader keeps the files it began with.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.ranking import keep_one_per_key
from weft.sinks.versions import file_system, latest_version_path, write_new_version

ORDER = "_order"
BUCKET = "_bucket"
TABLE, START, DELIVERY = "table", "start", "delivery"


class Part(NamedTuple):
    """The folder with one bucket of the table, of its start, or of a delivery."""

    kind: str
    name: str
    bucket: str
    path: str


PART_SCHEMA = "kind string, name string, bucket string, path string"


def table_parts(spark: SparkSession, root: str) -> list[Part]:
    """The parts now in force: one per bucket of the table and of each delivery."""
    path = latest_version_path(spark, f"{root}/parts")
    return [Part(*row) for row in spark.read.schema(PART_SCHEMA).parquet(path).collect()] if path else []


def _read(spark: SparkSession, root: str, parts: Iterable[Part]) -> DataFrame:
    schema, paths = spark.read.parquet(f"{root}/schema").schema, [p.path for p in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _write(rows: DataFrame, root: str, kind: str, name: str, bucket: Column) -> list[Part]:
    """Write ``rows`` to a new folder; Spark splits large buckets over several files."""
    path = f"{root}/data/{uuid.uuid4().hex[:12]}"
    rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
    fs, folder = file_system(rows.sparkSession, path)
    found = [s.getPath() for s in fs.listStatus(folder) if s.isDirectory()]
    return [Part(kind, name, p.getName(), p.toString()) for p in found]


def _commit(spark: SparkSession, root: str, parts: list[Part]) -> None:
    write_new_version(spark.createDataFrame(parts, PART_SCHEMA).coalesce(1), f"{root}/parts")


def start_table(rows: DataFrame, root: str, bucket: Column) -> None:
    """Fill the table at ``root`` with ``rows``; does nothing if it has been started."""
    spark = rows.sparkSession
    if not table_parts(spark, root):
        rows = rows.withColumn(ORDER, F.lit(None).cast("long"))
        rows.limit(0).write.mode("overwrite").parquet(f"{root}/schema")
        start = _write(rows, root, START, "", bucket)
        _commit(spark, root, start + [p._replace(kind=TABLE) for p in start])


def _settle(spark: SparkSession, root: str, parts: list[Part], touched: set[str], key: str, bucket: Column) -> None:
    """Work out the ``touched`` buckets from the start and the deliveries in ``parts``."""
    sources = [p for p in parts if p.kind != TABLE]
    rows = _read(spark, root, [p for p in sources if p.bucket in touched])
    kept = keep_one_per_key(rows, [key], [F.col(ORDER).isNotNull(), F.col(ORDER)]).select(*rows.columns)
    untouched = [p for p in parts if p.kind == TABLE and p.bucket not in touched]
    _commit(spark, root, sources + untouched + _write(kept, root, TABLE, "", bucket))


def import_delivery(rows: DataFrame, root: str, name: str, key: str, order: str, bucket: Column) -> None:
    """Take ``rows`` (one per key, with the column ``order``) into the table as delivery ``name``.

    A delivery of the same name is replaced, so a rerun changes nothing and a corrected delivery can
    be sent again.
    """
    spark = rows.sparkSession
    parts = table_parts(spark, root)
    columns = spark.read.parquet(f"{root}/schema").columns
    new = _write(rows.withColumnRenamed(order, ORDER).select(*columns), root, DELIVERY, name, bucket)
    old = [p for p in parts if (p.kind, p.name) == (DELIVERY, name)]
    _settle(spark, root, [p for p in parts if p not in old] + new, {p.bucket for p in old + new}, key, bucket)


def withdraw_delivery(spark: SparkSession, root: str, name: str, key: str, bucket: Column) -> None:
    """Take delivery ``name`` back out: its keys get what they would hold without it. Nothing
    happens if there is no such delivery, or none any more."""
    parts = table_parts(spark, root)
    old = [p for p in parts if (p.kind, p.name) == (DELIVERY, name)]
    if old:
        _settle(spark, root, [p for p in parts if p not in old], {p.bucket for p in old}, key, bucket)


def delivered_table(spark: SparkSession, root: str) -> DataFrame:
    """The table as the deliveries in force leave it."""
    return _read(spark, root, [p for p in table_parts(spark, root) if p.kind == TABLE]).drop(ORDER)
