"""Level shifts cost as little as the best of all divisions, and planted shifts are found."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from shelfwise.plans.shifts import level_runs, sales_level_shifts

from .rows import d, frame


def cost_of(points, ends):
    n = len(points)
    noise = sum((b - a) ** 2 for a, b in zip(points, points[1:])) / (n - 1) / 2 if n > 1 else 0.0
    runs = [points[a:b] for a, b in zip([0, *ends], ends)]
    return sum(sum((x - sum(run) / len(run)) ** 2 for x in run) for run in runs) + 2 * noise * math.log(n) * len(runs)


def test_no_division_of_a_short_series_is_cheaper():
    rnd = random.Random(5)
    several = 0
    for _ in range(150):
        n = rnd.randint(1, 10)
        level = rnd.choice([0, 3])
        points = [math.log1p(rnd.randint(0, 2) + (level * 20 if i > n // 2 else 0)) for i in range(n)]
        ends, cost = level_runs(np.array(points))
        every = [(cost_of(points, [*cuts, n]), len(cuts) + 1) for k in range(n) for cuts in combinations(range(1, n), k)]
        least = min(c for c, _ in every)
        assert cost == pytest.approx(least, abs=1e-9) == cost_of(points, ends)
        assert len(ends) == min(runs for c, runs in every if c < least + 1e-9)
        several += len(ends) > 1
    assert several > 10


def test_planted_shifts_are_dated(spark):
    # Made-up sales: product 1 goes from about 10 to about 40 on 15 February, with one very good day before;
    # product 2 never changes; product 3 has one day, and a day without units.
    rnd = random.Random(2)
    units = [rnd.randint(9, 11) if n < 15 else rnd.randint(38, 42) for n in range(1, 29)]
    units[6] = 25
    rows = [(d(n), 1, units[n - 1]) for n in range(1, 29)] + [(d(n), 2, 4) for n in range(1, 20)] + [(d(3), 3, -2), (d(4), 3, None)]
    found = sales_level_shifts(frame(spark, "unit_sales", rows)).orderBy("product_id", "run").collect()
    first = [r for r in found if r.product_id == 1]
    assert d(15) in [r.first_day for r in first] and first[0].first_day == d(1) and first[-1].last_day == d(28)
    assert first[-1].mean_units == pytest.approx(sum(units[14:]) / 14)
    assert [tuple(r)[1:] for r in found if r.product_id > 1] == [(1, d(1), d(19), 4.0, 0.0), (1, d(3), d(3), 0.0, 0.0)]
    assert sales_level_shifts(frame(spark, "unit_sales", [])).count() == 0
