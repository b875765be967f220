"""The keyed music catalogue (``row_key, name, gender``): song counts by first word."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.text import first_word
from weft.operators.cells import unpivot_cells

DEFAULT_NEEDLE = "song"
FAMILY = "info"


def song_play_count(music: DataFrame, columns: Sequence[str] = ("name", "gender"),
                    needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """``song, n``: every stored cell of ``columns`` (empty text included) counts under its first
    word when that word contains ``needle`` (case-sensitive)."""
    cells = unpivot_cells(music, list(columns), FAMILY)
    words = cells.select(first_word("value").alias("song")).where(F.col("song").contains(needle))
    return words.groupBy("song").agg(F.count(F.lit(1)).alias("n"))


def song_plays_by_gender(music: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """``song, gender, n``: rows by the first word of ``name`` (when it contains ``needle``) and
    the stored gender cell as is; a missing gender is its own group."""
    songs = music.where(F.col("name").isNotNull()).select(
        first_word("name").alias("song"), "gender").where(F.col("song").contains(needle))
    return songs.groupBy("song", "gender").agg(F.count(F.lit(1)).alias("n"))
