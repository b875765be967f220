"""Runs of periodically repeated words, such as a phrase said over and over.

A run with period ``q`` is a stretch in which every word equals the one ``q`` words on; it counts
when it holds at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words. Texts are first split by
frequency: a run holds each of its words at least ``MIN_REPEATS`` times, so a word that occurs less
often within its segment lies in no run and splits the segment. Rarer words appear in the smaller
segments, and splitting repeats until nothing changes, which leaves little or nothing of ordinary
prose. What survives is scanned lag by lag. A run of period ``q`` covers ``MIN_REPEATS - 1`` equal
words at multiples of ``q``, so each lag looks at every ``q``-th word only, and a segment of ``n``
words takes about ``n log n`` comparisons, however long it is.

Each text is read whole by one task, which keeps its word numbers in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.common import utf8_batches

MIN_REPEATS = 4
MIN_WORDS = 6


def frequency_segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches ``start, end`` of ``words`` (numbers) in which every word occurs at least
    ``MIN_REPEATS`` times and which are long enough for a run; every run lies within one of them."""
    waiting = [(0, len(words))]
    while waiting:
        start, end = waiting.pop()
        if end - start < MIN_WORDS:
            continue
        _, word, count = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(count[word] < MIN_REPEATS)
        if not len(rare):
            yield start, end
            continue
        edges = np.concatenate([[-1], rare, [end - start]])
        long = np.flatnonzero(np.diff(edges) > MIN_WORDS)
        waiting += [(start + int(edges[i]) + 1, start + int(edges[i + 1])) for i in long]


def _reach(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How far the equality of words ``lag`` apart holds from ``at`` in direction ``step``: the number
    of equal pairs, looked at in stretches that double in length."""
    found, width = 0, 16
    while True:
        first = at + found * step
        if step > 0:
            one, other = words[first:min(first + width, len(words) - lag)], words[first + lag:first + lag + width]
        else:
            low = max(0, first - width + 1)
            one, other = words[low:first + 1][::-1], words[low + lag:first + lag + 1][::-1]
        differ = np.flatnonzero(one != other)
        if len(differ):
            return found + int(differ[0])
        found += len(one)
        if len(one) < width:
            return found
        width *= 2


def lag_scan(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of one segment as ``start, end, period``, each with its smallest period."""
    runs, long = [], []
    for lag in range(1, len(words) // MIN_REPEATS + 1):
        anchors = words[::lag]
        equal = anchors[1:] == anchors[:-1]
        # A run covers so many anchors that at least MIN_REPEATS - 1 neighbouring pairs agree.
        hits = equal[2:] & equal[1:-1] & equal[:-2]
        long = [run for run in long if run[1] - run[0] > lag]
        for start, end, period in long:
            if lag % period == 0:  # seen already, at its smallest period
                hits[-(-start // lag):(end - 1) // lag] = False
        done = 0
        for at in (np.flatnonzero(hits) * lag).tolist():
            if at < done:
                continue
            start = at - (_reach(words, at - 1, lag, -1) if at else 0)
            done = at + _reach(words, at, lag, 1)
            if done + lag - start >= max(MIN_WORDS, MIN_REPEATS * lag):
                runs.append((start, done + lag, lag))
                long.append(runs[-1])
    return runs


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Equal words get equal numbers."""
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs of a text's words as ``start, length, period``, by start, then period."""
    numbers = word_numbers(words)
    found = [(start + first, last - first, period) for start, end in frequency_segments(numbers)
             for first, last, period in lag_scan(numbers[start:end])]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, each run cut down to its first period."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    keep = np.cumsum(change[:-1]) == 0
    return b" ".join([words[i] for i in np.flatnonzero(keep).tolist()])


RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])


def find_periodic_runs(docs: DataFrame, *kept: Column | str, text_column: str = "text") -> DataFrame:
    """``kept`` columns with ``runs``, an array of ``(start, length, period)`` in words by start, then
    period, and ``collapsed``, the text with every run cut down to its first period.

    Words are parted by ASCII white space and compared byte by byte. Null, empty and blank texts have no runs
    and collapse to an empty text. Every row gives one row, repeated ones too; an empty table gives
    an empty result. Other columns are not read.
    """
    rows = docs.select(F.struct(*kept).alias("kept"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([rows.schema["kept"], T.StructField("runs", T.ArrayType(RUN, False)),
                           T.StructField("collapsed", T.StringType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in utf8_batches(batches, "text"):
            ends, texts, sizes, found = offsets.tolist(), [], [0], []
            for a, b in zip(ends, ends[1:]):
                words = data[a:b].tobytes().split()
                runs = periodic_runs(words)
                texts.append(collapsed(words, runs))
                found += runs
                sizes.append(len(found))
            numbers = np.array(found, np.int64).reshape(-1, 3)
            structs = pa.StructArray.from_arrays([pa.array(numbers[:, i]) for i in range(3)], names=RUN.names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), structs),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=schema.names)

    return rows.mapInArrow(scan, schema).select("kept.*", "runs", "collapsed")


def run_lines(runs: Column) -> Column:
    """Runs as text, one line ``start,length,period`` each."""
    line = lambda r: F.concat(F.concat_ws(",", *[r[name].cast("string") for name in RUN.names]), F.lit("\n"))
    return F.array_join(F.transform(runs, line), "")


def longest_run(runs: Column) -> Column:
    """The longest run, null if there is none; ties go to the smallest start, then period."""
    order = F.transform(runs, lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"),
                                                 r["period"].alias("period"), r["length"].alias("length")))
    return F.array_min(order)


def run_report(found: DataFrame, *kept: str) -> DataFrame:
    """``kept`` columns of a result of ``find_periodic_runs`` with the number of runs, the longest
    one, and digests of all runs and of the collapsed text."""
    best = longest_run(F.col("runs"))
    return found.select(
        *kept, F.size("runs").cast("long").alias("n_runs"), *[best[name].alias(name) for name in RUN.names],
        F.floor(1000 * best["length"] / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(run_lines(F.col("runs")), 256).alias("runs_sha256"), F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"))
