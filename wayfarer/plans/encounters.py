"""Encounters: pairs of moving objects that were at the same place within an hour of each other.

Two fixes of different objects meet when they lie close in space and time, and the earlier of them
gives the time. Fixes are grouped by blocks of space and the hour of the earlier fix. A group only
answers when two objects first and last met in it, not how often, so it needn't list its pairs:
the search runs from both ends of an object's fixes and leaves out whoever it has already met.
Most groups are small, so many of them are handed to a task together and their pairs compared at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.geometry import Box, offsets_within
from wayfarer.operators.proximity import join_cell
from wayfarer.operators.rings import blocks_within, distinct_values, paired
from wayfarer.operators.skew import BUNDLE, bundled_groups
from wayfarer.plans import city
from wayfarer.plans.trips import city_fixes
from wayfarer.session import materialize
from wayfarer.sources.tables import read_fixes

HOUR = 3_600_000_000
# A block's side in radii: wider blocks hold more rows, narrower ones need more copies.
BLOCK_RADII = 4
# Rows of one side of a group that a task holds at a time.
ROWS_PER_CHUNK = 100_000
# Pairs of fixes compared at a time.
PAIRS = 1_000_000
# Fixes of the later side up to which a group's pairs are all compared.
FEW = 200
MET = "one long, other long, first timestamp_ntz, last timestamp_ntz"


def first_met(own: np.ndarray, others: np.ndarray, who: np.ndarray, r: float) -> dict[int, int]:
    """The first row of ``own``, an object's (time, x, y), at which it meets each object of ``who``.

    ``who`` names the object of each row of ``others``, whose fixes come up to an hour later.
    """
    found: dict[int, int] = {}
    start, step = 0, 16
    while start < len(own) and len(others):
        rows = own[start : start + min(step, max(1, PAIRS // len(others)))]
        late, dx, dy = (others[:, k] - rows[:, k, None] for k in range(3))
        meets = (late >= 0) & (late <= HOUR) & offsets_within(dx, dy, dx * dx + dy * dy, float(r))
        hit = np.flatnonzero(meets.any(axis=0))
        for other, row in zip(who[hit].tolist(), (start + meets[:, hit].argmax(axis=0)).tolist()):
            found[other] = min(row, found.get(other, row))
        left = ~np.isin(who, who[hit])
        others, who = others[left], who[left]
        start, step = start + len(rows), step * 2
    return found


def met_in_group(own: np.ndarray, names: np.ndarray, others: np.ndarray, who: np.ndarray, r: float) -> list[tuple[int, int, int, int]]:
    """Which objects of a group's earlier fixes, in order of time, meet which others first and last when."""
    met = []
    for one in np.unique(names):
        mine, rest = own[names == one], who != one
        first = first_met(mine, others[rest], who[rest], r)
        if first:
            there = rest & np.isin(who, list(first))
            back = mine[::-1]
            last = first_met(back, others[there], who[there], r)
            met += [(int(one), other, int(mine[row, 0]), int(back[last[other], 0])) for other, row in first.items()]
    return met


def all_met(early: np.ndarray, names: np.ndarray, late: np.ndarray, who: np.ndarray, starts: np.ndarray, sizes: np.ndarray, r: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``early`` and ``late`` that meet, each early one compared with a range of late ones."""
    met = [(np.zeros(0, np.int64),) * 2]
    for row, other in paired(starts, sizes):
        after, dx, dy = (late[other, k] - early[row, k] for k in range(3))
        meets = (names[row] != who[other]) & (after >= 0) & (after <= HOUR) & offsets_within(dx, dy, dx * dx + dy * dy, float(r))
        met.append((row[meets], other[meets]))
    return tuple(np.concatenate(side) for side in zip(*met))


def encounters(fixes: DataFrame, r: float = city.PAIR_RADIUS, box: Box = city.CITY_BOX, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """One row per pair of objects that met in the rectangle: on how many days, first and last when.

    Fixes meet at most ``r`` metres and an hour apart. Repeated fixes and those without a time or
    position don't count.
    """
    side = float(r) * BLOCK_RADII
    hour = F.unix_date(F.to_date("time")) * 24 + F.hour("time")
    rows = materialize(city_fixes(fixes, box, "oid").where(F.col("oid").isNotNull()).withColumn("hour", hour))
    fresh_rows = lambda: rows.select(F.col("oid").alias("who"), F.col("time").alias("at"), F.col("lon").alias("x"), F.col("lat").alias("y"), F.col("hour").alias("hour"))
    early = fresh_rows().withColumn("bx", join_cell("x", side)).withColumn("by", join_cell("y", side))
    late = (
        fresh_rows().withColumn("hour", F.explode(F.array(F.col("hour") - 1, "hour")))
        .withColumn("bx", F.explode(blocks_within(F.col("x"), r, side)))
        .withColumn("by", F.explode(blocks_within(F.col("y"), r, side)))
    )
    # Most places see one object in an hour; the later side holds the earlier one's fixes too.
    place = ["bx", "by", "hour"]
    shared = materialize(late.groupBy(*place).agg(F.min("who").alias("a"), F.max("who").alias("b")).where("a < b").select(*place))
    early, late = (rows.join(shared, place, "left_semi") for rows in (early, late))
    early, late, group = bundled_groups(early, late, place, rows_per_chunk)

    def meet(early: pa.Table, late: pa.Table) -> pa.Table:
        # Microseconds since 1970 are exact in doubles.
        numbers = lambda table: np.column_stack([table["at"].cast(pa.int64()).to_numpy(), table["x"].to_numpy(), table["y"].to_numpy()])
        met = []
        _, code = distinct_values([pa.chunked_array([*early[c].chunks, *late[c].chunks]) for c in group], len(early) + len(late))
        place, there = code[: len(early)], code[len(early) :]
        by_time, by_place = np.lexsort((early["at"].cast(pa.int64()).to_numpy(), place)), np.argsort(there, kind="stable")
        place, there, early, late = place[by_time], there[by_place], early.take(pa.array(by_time)), late.take(pa.array(by_place))
        own, others, names, who = numbers(early), numbers(late), early["who"].to_numpy(), late["who"].to_numpy()
        starts, ends = (np.searchsorted(there, place, side=side) for side in ("left", "right"))
        row, other = all_met(own, names, others, who, starts, np.where(ends - starts <= FEW, ends - starts, 0), r)
        pairs = pa.table({"place": place[row], "one": names[row], "other": who[other], "at": own[row, 0].astype(np.int64)})
        pairs = pairs.group_by(["place", "one", "other"]).aggregate([("at", "min"), ("at", "max")])
        many = np.flatnonzero(ends - starts > FEW)
        for rows in np.split(many, np.flatnonzero(np.diff(place[many])) + 1):
            if len(rows):
                at = slice(starts[rows[0]], ends[rows[0]])
                met += met_in_group(own[rows], names[rows], others[at], who[at], r)
        columns = list(zip(*met)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.timestamp("us"), pa.timestamp("us")]
        few = [pairs[c].combine_chunks() for c in ("one", "other", "at_min", "at_max")]
        return pa.table([pa.chunked_array([few_of, pa.array(c, pa.int64())]).cast(kind) for few_of, c, kind in zip(few, columns, kinds)], names=["one", "other", "first", "last"])

    met = early.groupBy(BUNDLE).cogroup(late.groupBy(BUNDLE)).applyInArrow(meet, MET)
    pair = [F.least("one", "other").alias("oid_a"), F.greatest("one", "other").alias("oid_b")]
    # A group lies within an hour, and so within a day.
    days = met.groupBy(*pair, F.to_date("first").alias("day")).agg(F.min("first").alias("first_time"), F.max("last").alias("last_time"))
    return days.groupBy("oid_a", "oid_b").agg(F.count("*").alias("days"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))


def object_encounters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of objects that were within 100 m and an hour of each other in the city."""
    return encounters(read_fixes(spark, data_dir))


# DuckDB reference query over the same tables, used by the tests.
OBJECT_ENCOUNTERS_SQL = """
WITH f AS (SELECT DISTINCT oid, lon, lat, time FROM gps_fixes
           WHERE time IS NOT NULL AND lon BETWEEN -339220 AND -309375 AND lat BETWEEN 4444725 AND 4478070)
SELECT least(a.oid, b.oid) AS oid_a, greatest(a.oid, b.oid) AS oid_b, count(DISTINCT CAST(a.time AS DATE)) AS days,
       min(a.time) AS first_time, max(a.time) AS last_time
FROM f a JOIN f b ON a.time <= b.time AND b.time <= a.time + INTERVAL 1 HOUR
WHERE a.oid <> b.oid AND (a.lon - b.lon) * (a.lon - b.lon) + (a.lat - b.lat) * (a.lat - b.lat) <= 10000
GROUP BY 1, 2
"""
