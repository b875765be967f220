"""A keyed table kept as a base table plus one delta folder per streaming micro-batch.

Each micro-batch writes what it alone found out to ``<root>/deltas/batch=<id>``, overwriting
that folder, so a batch replayed after a restart rewrites its own output instead of adding to
it. Readers fold the rows of a key into one with the log's ``merge``, such as the sum of partial
counts or the choice of a winning record, and take keys that no batch touched from the base table.
``merge`` gives the same row whatever the order of the batches and however often some of them were
folded before, so a stream needs no memory of earlier batches, and late records still count.

Compaction writes the current table after batch ``b`` to ``<root>/compacted/through=<b>``; it
then serves as the base, and readers skip delta folders up to ``b`` by partition pruning, so
the work of a read stays bounded however long the stream runs. A compaction counts once its
``_SUCCESS`` marker exists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weft.sinks.versions import file_system

# Folds log rows into one row per key, with the same columns.
Merge = Callable[[DataFrame], DataFrame]

# Delta folders that this process has written; only these does it ever remove.
_written: set[tuple[str, int]] = set()


def delta_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/deltas/batch={batch_id}"


def compaction_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/compacted/through={batch_id}"


def write_delta(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites them."""
    df.write.mode("overwrite").parquet(delta_path(root, batch_id))
    _written.add((root, batch_id))


def latest_compaction(spark: SparkSession, root: str, upto: int | None = None) -> int | None:
    """Batch number of the newest complete compaction (at most ``upto``), or None."""
    fs, p = file_system(spark, f"{root.rstrip('/')}/compacted")
    if not fs.exists(p):
        return None
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("through=") and name[8:].isdigit() and \
                fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(name[8:]))
    found = [b for b in found if upto is None or b <= upto]
    return max(found) if found else None


def complete_batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the micro-batches whose delta was written to the end, ascending."""
    fs, p = file_system(spark, f"{root.rstrip('/')}/deltas")
    if not fs.exists(p):
        return []
    paths = [status.getPath() for status in fs.listStatus(p)]
    return sorted(int(path.getName()[6:]) for path in paths
                  if path.getName().startswith("batch=") and path.getName()[6:].isdigit()
                  and fs.exists(path.suffix("/_SUCCESS")))


def read_deltas(spark: SparkSession, root: str, after: int | None = None,
                upto: int | None = None) -> DataFrame | None:
    """Delta rows with their ``batch`` number (only complete batches after ``after``
    and up to ``upto``), or None where there are none."""
    batches = [b for b in complete_batches(spark, root)
               if (after is None or b > after) and (upto is None or b <= upto)]
    if not batches:
        return None
    return (spark.read.option("basePath", f"{root.rstrip('/')}/deltas")
                 .parquet(*[delta_path(root, b) for b in batches]))


def current_table(spark: SparkSession, root: str, key: str, base: DataFrame | None, merge: Merge,
                  upto: int | None = None, base_upto: int | None = None) -> DataFrame:
    """The table after batch ``upto`` (default: the last written batch): the newest compaction
    up to ``base_upto`` (default ``upto``), or ``base``, merged with the rows of later batches.
    ``base`` has the columns of the log."""
    compacted = latest_compaction(spark, root, upto if base_upto is None else base_upto)
    if compacted is not None:
        base = spark.read.parquet(compaction_path(root, compacted))
    deltas = read_deltas(spark, root, after=compacted, upto=upto)
    if deltas is None:
        if base is None:
            raise FileNotFoundError(f"no batches under {root} and no base table")
        return base
    deltas = deltas.drop("batch")
    if base is None:
        return merge(deltas)
    # Only rows with changed keys are merged. Since the last compaction these keys are usually few
    # enough for Spark to broadcast, and the stored table is then not shuffled.
    touched = deltas.select(key)
    kept = base.join(touched, on=key, how="left_anti")
    changed = base.join(touched, on=key, how="left_semi")
    return kept.unionByName(merge(deltas.unionByName(changed)).select(*base.columns))


def compact(spark: SparkSession, root: str, key: str, base: DataFrame | None, merge: Merge, batch_id: int) -> str:
    """Write the table after ``batch_id`` as a compaction and return its path. It builds on an
    earlier compaction only, so rerunning it for the same batch rewrites the same folder from
    the same inputs."""
    path = compaction_path(root, batch_id)
    table = current_table(spark, root, key, base, merge, upto=batch_id, base_upto=batch_id - 1)
    table.write.mode("overwrite").parquet(path)
    return path


def compact_log(spark: SparkSession, root: str, key: str, base: DataFrame | None, merge: Merge,
                remove_folded: bool = False) -> int | None:
    """Fold all complete batches into a new base version and return the last one's number.

    Meant for a scheduled job beside the stream: readers see the same table before and after, a
    second run finds nothing to do, and a stopped one leaves no visible version. The new base keeps
    all that ``merge`` looks at, so later batches have the effect they would have had.

    With ``remove_folded``, delta folders that this process wrote and that are now part of the
    base are removed; use it where no reader still holds a table read before.
    """
    folded, batches = latest_compaction(spark, root), complete_batches(spark, root)
    if batches and (folded is None or folded < batches[-1]):
        compact(spark, root, key, base, merge, batches[-1])
        folded = batches[-1]
    if remove_folded and folded is not None:
        for log, batch in sorted(_written):
            if log == root and batch <= folded:
                fs, path = file_system(spark, delta_path(log, batch))
                fs.delete(path, True)
                _written.discard((log, batch))
    return folded


def batch_writer(root: str, key: str, base: DataFrame | None, merge: Merge, prepare: Merge,
                 compact_every: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: writes the log rows that ``prepare`` makes of a micro-batch as a
    delta of the log at ``root`` and compacts after every ``compact_every`` batches."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_delta(merge(prepare(batch)), root, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, root, key, base, merge, batch_id)
    return write
