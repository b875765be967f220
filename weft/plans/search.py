"""Substring search over text lines through an index of three-character pieces.

At every position of a line starts a piece of three characters, shorter at its end. A line that
contains a term holds all pieces of the term; a term of one or two characters begins some piece.
The index lists the lines of every piece, sorted by piece, so that a search reads a small part of it, and
then only those lines that hold all pieces of a term. They are searched in full, as pieces may
also stand apart. Characters are compared as exact code points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 3


def line_pieces(line: Column) -> Column:
    """The distinct pieces of a line, in time proportional to its length."""
    characters = F.array(F.regexp_extract_all(line, F.lit("(?s)."), F.lit(0)))
    # A one-element array hands the characters to the inner function ready made.
    return F.transform(characters, lambda c: F.array_distinct(F.transform(c, lambda first, i: F.concat(
        first, *[F.coalesce(F.get(c, i + n), F.lit("")) for n in range(1, PIECE)]))))[0]


def piece_index(lines: DataFrame) -> DataFrame:
    """``piece, part, line_id`` of every line. Sorted over all tasks by piece and line, so a piece
    that most lines hold is spread as well."""
    pieces = lines.select(F.explode(line_pieces(F.col("line"))).alias("piece"), "part", "line_id")
    return pieces.repartitionByRange("piece", "line_id").sortWithinPartitions("piece", "line_id")


def candidate_lines(index: DataFrame, terms: Sequence[str]) -> DataFrame:
    """``term, part, line_id``: the lines that hold every piece of a term."""
    if not all(terms):
        raise ValueError("a search term needs at least one character")
    needs = {t: {t[i:i + PIECE] for i in range(max(1, len(t) - PIECE + 1))} for t in terms}
    short = sorted({t for t in terms if len(t) < PIECE})
    wanted = F.col("piece").isin(sorted(set().union(*needs.values())))
    for term in short:
        wanted = wanted | F.col("piece").startswith(term)
    rows = index.sparkSession.createDataFrame([(t, p, len(own)) for t, own in needs.items() for p in sorted(own)],
                                              "term string, needed string, n_needed int")
    begun = F.array_distinct(F.array("piece", *[F.substring("piece", 1, n) for n in range(1, PIECE)]))
    held = index.where(wanted).select("part", "line_id", F.explode(begun).alias("needed")).join(F.broadcast(rows), "needed")
    return (held.groupBy("term", "part", "line_id", "n_needed").agg(F.count_distinct("needed").alias("n"))
            .where("n = n_needed").select("term", "part", "line_id"))


def search_lines(lines: DataFrame, index: DataFrame, terms: Sequence[str]) -> DataFrame:
    """``term, line_id, file_name, pos, n_matches`` for every line that contains a term: where it first
    stands (from 1) and how often, overlapping occurrences included. Only the parts of ``lines`` with
    candidates are read."""
    found = candidate_lines(index, terms).join(lines, ["part", "line_id"])
    quoted = F.concat(F.lit("(?=\\Q"), F.replace("term", F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E)"))
    return found.where(F.contains("line", "term")).select(
        "term", "line_id", "file_name", F.instr("line", F.col("term")).alias("pos"),
        F.regexp_count("line", quoted).cast("long").alias("n_matches"))
