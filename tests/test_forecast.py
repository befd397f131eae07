"""Forecasts name the cell that most often came next. The rows are made up."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

from wayfarer.plans.forecast import next_area_forecast
from wayfarer.sources.tables import FIX_SCHEMA

UNTIL = datetime(2009, 7, 1)


def forecast(fixes):
    paths, began = defaultdict(list), {}
    for id, time, x, y in sorted({(f[0], f[4], f[2], f[3]) for f in fixes if f[2] <= -309375}):
        began.setdefault(id, time)
        cell = int(x // 1000), int(y // 1000)
        if paths[id][-1:] != [cell]:
            paths[id].append(cell)
    followed = defaultdict(Counter)
    for id, path in paths.items():
        if began[id] < UNTIL:
            for a, b in zip(path, path[1:]):
                followed[a][b] += 1
    out = []
    for id, path in paths.items():
        for n, (a, b) in enumerate(zip(path, path[1:]) if began[id] >= UNTIL else ()):
            straight = (2 * a[0] - path[n - 1][0], 2 * a[1] - path[n - 1][1]) if n else (None, None)
            guess = min(followed[a], key=lambda c: (-followed[a][c], c)) if followed[a] else straight
            out.append((id, n + 1, *a, *b, *guess))
    return sorted(out)


def test_forecasts_equal_a_plain_count(spark):
    draw, rows = Random(4), []
    for id in range(60):
        x, y = -320_000.0 + draw.randint(0, 4000), 4_460_000.0 + draw.randint(0, 4000)
        time = UNTIL + timedelta(minutes=draw.randint(-9000, 9000))
        for _ in range(draw.randint(1, 60)):
            rows.append((id, id, x, y, time, time))
            x, y, time = x + draw.randint(-500, 700), y + draw.randint(-600, 600), time + timedelta(minutes=draw.randint(0, 9))
    found = next_area_forecast(spark.createDataFrame(rows + rows[:50] + [(1, 1, None, 0.0, UNTIL, UNTIL)], FIX_SCHEMA))
    assert sorted(tuple(r) for r in found.collect()) == forecast(rows)
    assert next_area_forecast(spark.createDataFrame([], FIX_SCHEMA)).count() == 0
