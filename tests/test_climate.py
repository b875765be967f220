"""Shifts in station temperatures against an exhaustive search, and on series with known shifts."""

from __future__ import annotations

import datetime
import math
import random
from itertools import combinations

import numpy as np
import pytest

from weft.plans.climate import climate_shifts, period_starts


def _cost(values: list[float], starts: tuple[int, ...], price: float) -> float:
    edges = [*starts, len(values)]
    parts = [values[a:b] for a, b in zip(edges, edges[1:])]
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (len(values) - 1) / 2
    spread = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts)
    return spread + price * noise * math.log(len(values)) * (len(parts) - 1)


@pytest.mark.parametrize("seed", range(12))
def test_periods_are_the_cheapest(seed):
    rng = random.Random(seed)
    values = [rng.gauss(0, 1) + 3 * (i > 5) * (seed % 3) - 4 * (i > 11) for i in range(rng.choice([6, 13, 17]))]
    options = [(0, *cuts) for n in range(5) for cuts in combinations(range(3, len(values)), n)
               if all(b - a >= 3 for a, b in zip((0, *cuts), (*cuts, len(values))))]
    best = min(options, key=lambda starts: _cost(values, starts, 2))
    assert tuple(period_starts(np.array(values), shortest=3, price=2)) == best


def test_equal_values_are_one_period():
    assert period_starts(np.full(100, 0.1)) == period_starts(np.array([0.3])) == [0]


def test_shifts_of_stations(spark):
    rng = random.Random(1)
    days = []
    for month in range(120):
        date = datetime.date(2000 + month // 12, month % 12 + 1, 1)
        season = round(100 * math.sin(month / 12 * 2 * math.pi))
        for day in (0, 9, 20):
            at = date + datetime.timedelta(day)
            days += [("steady", at, season + rng.randrange(-20, 20)), ("moved", at, season + rng.randrange(-20, 20) + 60 * (month >= 47))]
    days.append(("single", datetime.date(2001, 5, 3), 7))
    rows = climate_shifts(spark.createDataFrame(days, "station string, date date, avg_temp int")).orderBy("station", "start_month").collect()
    assert [(r.station, r.start_month.isoformat(), r.end_month.isoformat(), r.n_months) for r in rows] == [
        ("moved", "2000-01-01", "2003-11-01", 47), ("moved", "2003-12-01", "2009-12-01", 73),
        ("single", "2001-05-01", "2001-05-01", 1), ("steady", "2000-01-01", "2009-12-01", 120)]
    assert rows[1].change == pytest.approx(rows[1].level - rows[0].level) and 50 < rows[1].change < 70
    assert [r.change for r in (rows[0], rows[2], rows[3])] == [None] * 3
