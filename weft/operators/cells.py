"""Long-form views of keyed tables: one row per stored cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_cells(table: DataFrame, columns: Sequence[str], family: str,
                  key: str = "row_key") -> DataFrame:
    """``row_key, family, qualifier, value``: one row per non-NULL cell of ``columns``.

    Values become text (integers in plain decimal); NULL cells give no row, so a row whose
    cells are all NULL disappears. Empty text is a stored cell and stays.
    """
    columns = list(columns)
    as_text = table.select(key, *[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot(key, columns, "qualifier", "value")
    return (long.where(F.col("value").isNotNull())
                .select(F.col(key).alias("row_key"), F.lit(family).alias("family"),
                        "qualifier", "value"))


def cell_lines(cells: DataFrame) -> DataFrame:
    """``cell_key, text`` for export: ``row/family:qualifier`` and a readable description."""
    cell_key = F.concat(F.col("row_key"), F.lit("/"), F.col("family"), F.lit(":"), F.col("qualifier"))
    text = F.concat(F.lit("RowKey:"), F.col("row_key"), F.lit(" Family:"), F.col("family"),
                    F.lit(" Qualifier:"), F.col("qualifier"), F.lit(" cellValue:"), F.col("value"))
    return cells.select(cell_key.alias("cell_key"), text.alias("text"))
