"""Comparing rows that share a posting of an inverted index, without forming all their pairs as
rows.

Postings with one row need no comparison. The others are cut into chunks of bounded size, and a
cell holds two chunks of a posting, so that any two rows of a posting meet in one cell. Nearly all
postings are a single cell; one that holds a large part of all rows is spread over many tasks.
Inside a cell numpy compares the rows, and only the groups they form leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 1024
CELL = ["posting", "low", "high"]


def busy_postings(index: DataFrame) -> DataFrame:
    """The rows of ``index`` (``posting, member``) whose posting has others, with the chunk each
    falls into and the number of chunks."""
    shared = index.groupBy("posting").agg(F.count("*").alias("rows")).where("rows > 1")
    chunks = F.ceil(F.col("rows") / CHUNK_ROWS).cast("int")
    return index.join(shared, "posting").select(
        "posting", "member", chunks.alias("chunks"), F.pmod(F.xxhash64("member"), chunks).cast("int").alias("chunk"))


def in_cells(busy: DataFrame) -> DataFrame:
    """Send every row to the cells of its chunk, each cell's rows side by side in one task."""
    other = busy.select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    return (other.withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other"))
            .drop("other", "chunks").repartition(*CELL).sortWithinPartitions(*CELL))


def complete_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole cells and the row numbers at which cells begin, with the end of the last;
    a cell that runs over the end of a batch waits for the next one."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if (starts := _starts(table))[-1] > 0:
            yield table.slice(0, starts[-1]).combine_chunks(), starts
        rest = table.slice(starts[-1])
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks(), np.append(_starts(rest), rest.num_rows)


def _starts(table: pa.Table) -> np.ndarray:
    keys = [table.column(c).to_numpy() for c in CELL]
    changed = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.concatenate([[0], np.flatnonzero(changed) + 1])


def lowest_linked(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row that each row reaches over them."""
    n = len(linked)
    label = np.arange(n)
    while True:
        new = np.minimum(label, np.where(linked, label[None, :], n).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new
