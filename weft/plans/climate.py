"""Lasting shifts in a station's temperatures, such as after a move or a new instrument."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIODS = "station string, start_month date, end_month date, n_months bigint, level double, change double"


def monthly_anomalies(days: DataFrame) -> DataFrame:
    """``station, month, anomaly``: how far the mean of a month (given by its first day) lies above the station's
    mean for that calendar month. ``days`` holds ``station, date, avg_temp``."""
    months = days.groupBy("station", F.trunc("date", "month").alias("month")).agg(
        F.sum("avg_temp").alias("total"), F.count("avg_temp").alias("n"))
    all_years = Window.partitionBy("station", F.month("month"))
    usual = F.sum("total").over(all_years) / F.sum("n").over(all_years)
    return months.select("station", "month", (F.col("total") / F.col("n") - usual).alias("anomaly"))


def period_starts(values: np.ndarray, shortest: int = 12, price: float = 6.0) -> list[int]:
    """Where the periods of a series begin, the first at 0. They have at least ``shortest`` values each and
    minimise the squares around their means plus, for every cut, ``price`` times the noise times the
    logarithm of the number of values. The noise is half the mean square of steps between neighbours, which a
    few shifts hardly change.
    """
    m = len(values)
    if m < 2 * shortest:
        return [0]
    x = values - values[0]  # equal values become exact zeros
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    cut = price * np.mean(np.diff(x) ** 2) / 2 * np.log(m)
    cost, cuts, back = np.full(m + 1, np.inf), np.zeros(m + 1, int), np.zeros(m + 1, int)
    cost[0] = -cut
    for end in range(shortest, m + 1):
        start = np.arange(end - shortest + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + spread + cut
        best = np.lexsort((cuts[start], total))[0]  # if equal, fewer cuts
        cost[end], cuts[end], back[end] = total[best], cuts[best] + 1, best
    starts = [int(back[m])]
    while starts[-1]:
        starts.append(int(back[starts[-1]]))
    return starts[::-1]


def _station_periods(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("month", ignore_index=True)
    values = months["anomaly"].to_numpy()
    starts = period_starts(values)
    ends = [*starts[1:], len(values)]
    levels = pd.Series([values[a:b].mean() for a, b in zip(starts, ends, strict=True)])
    return pd.DataFrame({
        "station": months["station"][0], "start_month": months["month"][starts].to_numpy(),
        "end_month": months["month"][[e - 1 for e in ends]].to_numpy(), "n_months": np.subtract(ends, starts),
        "level": levels, "change": levels.diff().astype(object).where(levels.index > 0, None)})


def climate_shifts(days: DataFrame) -> DataFrame:
    """The periods between lasting shifts: ``station, start_month, end_month, n_months, level, change``, where ``level``
    is the mean anomaly and ``change`` its difference from the period before.

    The days are reduced to months first; a station has at most twelve a year, and only these meet
    in one task.
    """
    return monthly_anomalies(days).groupBy("station").applyInPandas(_station_periods, PERIODS)
