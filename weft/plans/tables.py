"""Generic keyed-table queries: projected scans, lookups by column, cells and their export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators.cells import cell_lines, unpivot_cells
from weft.sources.tables import filter_by_column, scan_table

__all__ = ["cell_export_lines", "filter_by_column", "scan_sorted", "unpivot_cells"]


def scan_sorted(table: DataFrame, columns: Sequence[str], key: str = "row_key") -> DataFrame:
    """Projected scan in ascending key order (UTF-8 byte order)."""
    return scan_table(table, columns, key).orderBy(F.col(key).asc())


def cell_export_lines(table: DataFrame, columns: Sequence[str], family: str) -> DataFrame:
    """``cell_key, text`` for every stored cell of ``columns``."""
    return cell_lines(unpivot_cells(table, columns, family))
