"""Balanced shards by a minimax contiguous partition, in DataFrame operations only.

Documents with equal texts belong together. Groups of equal texts are ordered by a hash of the
text; groups that share the top 16 bits of that hash travel as one cell, so there are at most
65,536 ordered cells whatever the size of the corpus. A binary search finds the smallest capacity
at which filling the shards greedily in cell order places every cell, and the cuts are made there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weft.llm.common import staged

CELL_BITS = 16


def _reach(ends: Column, limit: Column) -> Column:
    """The last cell end that is at most ``limit``, or 0."""
    return F.coalesce(F.array_max(F.filter(ends, lambda end: end <= limit)), F.lit(0).cast("long"))


def _filled(ends: Column, capacity: Column, shards: int) -> Column:
    """The running size after each shard when each takes whole cells up to ``capacity``."""
    start = F.array(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, lambda cuts, _: F.concat(
        cuts, F.array(_reach(ends, F.element_at(cuts, -1) + capacity))))


def shard_ends(cells: DataFrame, shards: int) -> list[int]:
    """The running sizes at which the shards end, from the table ``cell, size`` of at most 65,536
    cells with sizes above 0. Only the capacity and these ends come back to the driver."""
    running = F.sum("size").over(Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, 0))
    whole = cells.select("size", running.alias("end")).agg(
        F.sort_array(F.collect_list("end")).alias("ends"), F.max("size").alias("largest"), F.sum("size").alias("total"))
    low = F.greatest("largest", F.ceil(F.col("total") / shards))
    bounds = F.struct(low.alias("low"), (low + F.col("largest")).alias("high"))

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2)
        fits = F.element_at(_filled(F.col("ends"), middle, shards), -1) == F.col("total")
        return F.when(state["low"] >= state["high"], state).when(
            fits, F.struct(state["low"].alias("low"), middle.alias("high"))).otherwise(
            F.struct((middle + 1).alias("low"), state["high"].alias("high")))

    search = F.aggregate(F.sequence(F.lit(1), F.lit(63)), bounds, halve, lambda state: state["high"])
    capacity = whole.select(search).first()[0]
    if capacity is None:
        return []
    return whole.select(_filled(F.col("ends"), F.lit(capacity), shards)).first()[0][1:]


def assign_shards(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text",
                  slot_runs: int = 256) -> DataFrame:
    """``id, size, text_crc32, shard, slot`` for every row.

    ``size`` is the UTF-8 length of the text plus 1, shards have nearly equal total sizes, equal
    texts share a shard, and ``slot`` numbers the rows of a shard without gaps from 0. To number
    them without sorting a shard in one task, its rows are dealt into ``slot_runs`` runs by a hash
    of the id, and each run starts where the one before ends.

    A null text counts as empty. Repeated rows each get a slot; an empty table gives an empty
    result; with fewer groups than shards some shards stay empty. Other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = staged(docs.select(
        F.col(id_column), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).alias("cell"),
        F.pmod(F.xxhash64(F.lit("slot"), F.col(id_column)), F.lit(slot_runs)).alias("run")), "shard-rows")
    cells = staged(rows.groupBy("cell").agg(F.sum("size").alias("size")), "shard-cells")
    ends = F.sum("size").over(Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, 0))
    last_cells = cells.select("cell", ends.alias("end")).where(F.col("end").isin(shard_ends(cells, shards)))
    bounds = sorted(row["cell"] for row in last_cells.select("cell").collect())[:-1]
    shard = sum([(F.col("cell") > bound).cast("int") for bound in bounds], F.lit(0))
    placed = rows.withColumn("shard", shard)
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("shard", "run").count().select(
        "shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "run").orderBy(id_column, "text_crc32", "size")
    return (placed.withColumn("within", F.row_number().over(within)).join(runs, ["shard", "run"])
            .select(id_column, "size", "text_crc32", "shard",
                    (F.col("first") + F.col("within") - 1).cast("long").alias("slot")))
