"""Chosen sites and released places equal plain recomputations. The rows are made up."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest

from wayfarer.plans import siting
from wayfarer.plans.anonymity import anonymous_presence, anonymous_presence_job
from wayfarer.plans.siting import poi_site_selection, poi_site_selection_job
from wayfarer.session import materialize
from wayfarer.sources.tables import FIX_SCHEMA, POI_SCHEMA, read_fixes, read_pois

X, Y, START = -320_000.0, 4_460_000.0, datetime(2009, 5, 5, 8)


def chosen(pois, fixes, sites):
    reach = defaultdict(set)
    for poi, _, x, y in pois:
        for id, oid, u, v, *_ in fixes:
            if None not in (x, y, u, v) and (x - u) ** 2 + (y - v) ** 2 <= 10_000:
                reach[poi].add((id, oid))
    out, seen = [], set()
    while len(out) < sites:
        best = min(reach, key=lambda p: (-len(reach[p] - seen), p), default=None)
        if best is None or not reach[best] - seen:
            break
        added = len(reach[best] - seen)
        seen |= reach[best]
        out.append((len(out) + 1, best, len(reach[best]), added, len(seen)))
    return out


def released(fixes):
    left, out = {f[:5] for f in fixes if None not in f[2:5] and f[2] == f[2]}, []
    for size in (250 << n for n in range(8)):
        cells = defaultdict(set)
        for fix in left:
            cells[fix[4].hour, size, int(fix[2] // size), int(fix[3] // size)].add(fix)
        for cell, held in cells.items():
            if len({f[1] for f in held}) >= 5:
                out.append((*cell, len({f[1] for f in held}), len(held)))
                left -= held
    return sorted(out)


def made_up(n, spread, seed):
    draw = Random(seed)
    rows = []
    for _ in range(n):
        oid = min(draw.randint(1, 30), draw.randint(1, 30))
        rows.append((oid * 10 + draw.randint(0, 2), oid, X + round(draw.gauss(0, spread)), Y + round(draw.gauss(0, spread)), START + timedelta(hours=draw.randint(0, 3)), START))
    return rows + rows[:50] + [(1, 1, None, Y, START, START), (999, 99, X, Y, None, START)]


def test_sites_add_the_most_new_trajectories(spark):
    fixes, draw = made_up(300, 600, 1), Random(2)
    pois = [(n, None, X + draw.randint(-900, 900), Y + draw.randint(-900, 900)) for n in range(60, 0, -1)]
    pois += [(100 + n, None, *poi[2:]) for n, poi in enumerate(pois[:9])] + [(0, None, None, Y)]
    tables = spark.createDataFrame(pois, POI_SCHEMA), spark.createDataFrame(fixes, FIX_SCHEMA)
    assert sorted(tuple(r) for r in poi_site_selection(*tables, sites=6).collect()) == chosen(pois, fixes, 6)
    few = tables[0].where("id in (1, 2, 3)")
    assert sorted(tuple(r) for r in poi_site_selection(few, tables[1]).collect()) == chosen([p for p in pois if p[0] in (1, 2, 3)], fixes, 20)
    assert poi_site_selection(tables[0].limit(0), tables[1]).count() == 0


def test_a_choice_stores_counts_and_not_what_is_left_to_reach(spark, monkeypatch):
    stored = []

    def kept(df):
        stored.append((df := materialize(df)).count())
        return df

    monkeypatch.setattr(siting, "materialize", kept)
    pois = [(n, None, X + 300 * (n % 2) + n, Y) for n in range(4)]
    fixes = [(n, n, X + 300 * (n % 2), Y, START, START) for n in range(40)]
    poi_site_selection(spark.createDataFrame(pois, POI_SCHEMA), spark.createDataFrame(fixes, FIX_SCHEMA))
    assert len(stored) == 5 and stored[-3:] == [4, 4, 4]


def test_places_are_released_once_enough_objects_share_them(spark):
    fixes = made_up(900, 2500, 3)
    found = sorted(tuple(r) for r in anonymous_presence(spark.createDataFrame(fixes, FIX_SCHEMA)).collect())
    assert found == released(fixes) and len({row[1] for row in found}) > 3
    assert anonymous_presence(spark.createDataFrame(fixes[:4], FIX_SCHEMA)).count() == 0


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_jobs_on_tables(spark, data_root, table):
    folder = f"{data_root}/{table}"
    fixes = [tuple(r) for r in read_fixes(spark, folder).where("abs(lon) < 1e300 and abs(lat) < 1e300").collect()]
    city = [f for f in fixes if -339220 <= f[2] <= -309375 and 4444725 <= f[3] <= 4478070]
    assert sorted(tuple(r) for r in anonymous_presence_job(spark, folder).collect()) == released(city)
    pois = [tuple(r) for r in read_pois(spark, folder).where("abs(lon) < 1e300 and abs(lat) < 1e300").collect()]
    assert sorted(tuple(r) for r in poi_site_selection_job(spark, folder).collect()) == chosen(pois, fixes, 20)
