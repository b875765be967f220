"""Per-key time series operators that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(ts)`` sorts a whole key's history in one task. These
operators split each key's timeline into chunks (for example calendar days), work inside each
(key, chunk) with ordinary windows, and stitch neighbouring chunks together through a summary
with one row per (key, chunk), which is small next to the rows. The summary is aggregated from
the same windowed rows, so the rows are shuffled once and read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"
_RN = "_rn_in_chunk"


def _last_by(c: str, ts: str) -> Column:
    return F.max(ts) if c == ts else F.max_by(c, ts)


def with_previous(df: DataFrame, key: str, ts: str, columns: Sequence[str], chunk: Column,
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for ``ts`` and each of ``columns``: the key's previous row by ``ts``.

    ``ts`` must be unique within a key; the first row of each key gets NULLs. ``chunk`` is an
    expression of the row that does not decrease with ``ts`` (such as its date); it bounds the
    rows one task sorts.
    """
    cols = [ts, *[c for c in columns if c != ts]]
    w = Window.partitionBy(key, _CHUNK).orderBy(ts)
    # The join below drops rows without key or chunk. Dropped here, they are missing from both of its
    # sides, which lets Spark use one shuffle of the rows for both.
    placed = df.withColumn(_CHUNK, chunk).where(F.col(key).isNotNull() & F.col(_CHUNK).isNotNull())
    local = placed.select(
        "*",
        F.row_number().over(w).alias(_RN),
        *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in cols],
    )
    last_of_chunk = local.groupBy(key, _CHUNK).agg(
        *[_last_by(c, ts).alias(f"_last_{c}") for c in cols])
    wc = Window.partitionBy(key).orderBy(_CHUNK)
    carried = last_of_chunk.select(key, _CHUNK, *[
        F.lag(f"_last_{c}").over(wc).alias(f"_carry_{c}") for c in cols])
    joined = local.join(carried, on=[key, _CHUNK], how="inner")
    first = F.col(_RN) == 1
    return joined.select(
        *df.columns,
        *[F.when(first, F.col(f"_carry_{c}")).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
          for c in cols],
    )


def flag_runs(df: DataFrame, key: str, ts: str, in_run: Column, chunk: Column) -> DataFrame:
    """Label maximal runs of consecutive rows (by ``ts`` within ``key``) where ``in_run`` holds.

    Adds ``run_start``: the ``ts`` of the first row of the row's run, NULL outside runs. Rows of
    one run share ``run_start``, so a grouped aggregation by (key, run_start) measures runs.

    A run starts at an in-run row whose previous row is not in a run. Inside a chunk the
    previous row is a ``lag``; for a chunk's first row it is the previous chunk's last row,
    taken from the chunk summary. Start times only grow, so a row's run start is the largest
    start at or before it: the running maximum inside its chunk, or else the largest start of
    all earlier chunks.
    """
    w = Window.partitionBy(key, _CHUNK).orderBy(ts)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    flagged = df.withColumn(_CHUNK, chunk).withColumn("_in", F.coalesce(in_run, F.lit(False)))
    stepped = flagged.select("*", F.row_number().over(w).alias(_RN),
                             F.lag("_in").over(w).alias("_prev_in"))
    local_start = F.col("_in") & ~F.coalesce(F.col("_prev_in"), F.lit(True))
    local = stepped.withColumn("_local_start", F.max(F.when(local_start, F.col(ts))).over(upto))
    summary = local.groupBy(key, _CHUNK).agg(
        F.max_by("_in", _RN).alias("_last_in"),
        F.min_by("_in", _RN).alias("_first_in"),
        F.min(ts).alias("_first_ts"),
        F.max("_local_start").alias("_chunk_local_start"),
    )
    wc = Window.partitionBy(key).orderBy(_CHUNK)
    prev_last_in = F.coalesce(F.lag("_last_in").over(wc), F.lit(False))
    with_first = summary.select(
        key, _CHUNK,
        F.when(F.col("_first_in") & ~prev_last_in, F.col("_first_ts")).alias("_first_start"),
        "_chunk_local_start",
    )
    chunk_start = F.greatest("_first_start", "_chunk_local_start")
    carried = with_first.select(
        key, _CHUNK, "_first_start",
        F.max(chunk_start).over(wc.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"),
    )
    joined = local.join(carried, on=[key, _CHUNK], how="inner")
    start = F.greatest("_local_start", "_first_start", "_carried")
    return joined.select(*df.columns, F.when(F.col("_in"), start).alias("run_start"))
