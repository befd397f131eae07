"""The lasting tiled store: loads add up, whatever is repeated or interrupted. The rows are made up."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest

from wayfarer.operators.tiling import find_cuts
from wayfarer.plans import store as module
from wayfarer.plans.store import TiledStore
from wayfarer.sources.tables import FIX_SCHEMA

DAY = datetime(2010, 1, 1)


def made_fixes(spark, days, rows=300):
    draw = Random(8)
    out = [(n, 1, draw.gauss(0, 500), draw.gauss(0, 500), None, DAY + timedelta(hours=draw.randrange(24 * 5))) for n in range(rows)]
    out += out[:20] + [(900, 1, None, 1.0, None, DAY), (901, 1, float("nan"), 1.0, None, DAY)]
    return spark.createDataFrame([r for r in out if r[5] < DAY + timedelta(days=days)], FIX_SCHEMA)


def rows_of(table):
    return sorted(map(tuple, table.select(*FIX_SCHEMA.names).collect()))


def test_loads_add_up_and_repeats_add_nothing(spark, scratch):
    path = f"{scratch}/store"
    fixes = made_fixes(spark, 3)
    points = made_fixes(spark, 5).where("lon IS NOT NULL AND NOT isnan(lon)")
    assert TiledStore(spark, path).load(fixes, before=DAY + timedelta(days=1))
    assert TiledStore(spark, path).load(fixes)
    for _ in range(2):  # a rerun, and a session that knows only the path
        again = TiledStore(spark.newSession(), path)
        assert not again.load(fixes) and not again.load(fixes, before=DAY + timedelta(days=1))
    assert TiledStore(spark, path).load(made_fixes(spark, 5))
    store = TiledStore(spark, path)
    assert rows_of(store.read()) == rows_of(points)
    first = points.where("received < '2010-01-02'")
    tiles = find_cuts(first, 64).tile()
    assert sorted(store.read().select("id", "tile").collect()) == sorted(points.select("id", tiles.alias("tile")).collect())
    fill = store.fill().collect()
    assert sum(r.first_rows for r in fill) == first.count() and sum(r.first_rows + r.added_rows for r in fill) == points.count()


def test_an_interrupted_load_is_not_read(spark, scratch, monkeypatch):
    store, fixes = TiledStore(spark, f"{scratch}/store"), made_fixes(spark, 5)
    store.load(fixes, before=DAY + timedelta(days=1))
    write = module.write_by_tile

    def stopped(*args, **options):
        write(*args, **options)
        raise KeyboardInterrupt

    monkeypatch.setattr(module, "write_by_tile", stopped)
    with pytest.raises(KeyboardInterrupt):
        store.load(fixes)
    monkeypatch.undo()
    before = store.read().count()
    assert before == fixes.where("received < '2010-01-02' AND lon IS NOT NULL AND NOT isnan(lon)").count()
    assert store.load(fixes) and store.read().count() == fixes.where("lon IS NOT NULL AND NOT isnan(lon)").count()


def test_without_a_first_load_there_is_one_tile(spark, scratch):
    store, fixes = TiledStore(spark, f"{scratch}/store"), made_fixes(spark, 2)
    assert store.read().count() == 0 and store.fill().count() == 0
    store.load(fixes, before=DAY - timedelta(days=1))
    store.load(fixes)
    assert [(r.tile, r.first_rows) for r in store.fill().collect()] == [(0, 0)]
