"""Versioned keyed tables on plain Parquet.

A table is a folder of ``version=<n>`` sub-folders; each is a complete copy written by one job.
A version counts only once its ``_SUCCESS`` marker exists, so a job that stops half-way leaves
no visible version and simply writes the same number again when rerun. Readers never see a
table change under them, and a job never overwrites the folder it is reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = file_system(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("version=") and name[8:].isdigit():
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name[8:]))
    return sorted(found)


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version, or None for a table with no version yet."""
    versions = _versions(spark, root)
    return f"{root.rstrip('/')}/version={versions[-1]}" if versions else None


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Read the newest complete version of a table."""
    path = latest_version_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(path)


def write_new_version(df: DataFrame, root: str, version: int | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its path.

    ``version`` pins the number, which makes a retried step (for example a streaming micro-batch
    replayed after a restart) overwrite its own unfinished attempt instead of adding a version.
    """
    spark = df.sparkSession
    if version is None:
        versions = _versions(spark, root)
        version = (versions[-1] + 1) if versions else 1
    path = f"{root.rstrip('/')}/version={version}"
    df.write.mode("overwrite").parquet(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)
