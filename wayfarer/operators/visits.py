"""Who came within a radius of a place.

Different visitors can't be counted by adding up parts of a circle, as one may pass through several.
So each place is looked at as a whole: fixes are copied to all square blocks whose places they may
be near, and each block is one group of a cogroup. It returns numbers of visitors, not the visitors,
which in a busy place are as many as its fixes. Large blocks are dealt out by visitor, so that the
numbers of their parts add up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wayfarer.functions.geometry import is_point, offsets_within
from wayfarer.operators.proximity import PAD, join_cell
from wayfarer.operators.rings import blocks_within, distinct_values

# A block's side in radii: few fixes are copied to more than one block.
BLOCK_RADII = 16
# Fixes of a block that a task holds at a time, unless they are one visitor's.
ROWS_PER_CHUNK = 500_000


def held_points(places: tuple[np.ndarray, np.ndarray], points: tuple[np.ndarray, np.ndarray], r: float) -> Iterator[np.ndarray]:
    """For each place the rows of the points within ``r`` of it."""
    low_x, low_y = points[0].min(), points[1].min()
    names, column = np.unique(np.floor((points[0] - low_x) / r), return_inverse=True)
    order = np.lexsort((points[1], column))
    x, y = points[0][order], points[1][order]
    up, ends = y - low_y, np.searchsorted(column[order], np.arange(len(names) + 1))
    reach = r * (1 + PAD)
    first = np.searchsorted(names, np.floor((places[0] - low_x - reach) / r))
    last = np.searchsorted(names, np.floor((places[0] - low_x + reach) / r), side="right")
    for a, b, begin, end in zip(*places, first, last):
        found = []
        for start, stop in zip(ends[begin:end], ends[begin + 1 : end + 1]):
            start, stop = start + np.searchsorted(up[start:stop], (b - low_y - reach, b - low_y + reach))
            dx, dy = x[start:stop] - a, y[start:stop] - b
            found.append(order[start:stop][offsets_within(dx, dy, dx * dx + dy * dy, r)])
        yield np.concatenate(found) if found else order[:0]


def visits(places: DataFrame, fixes: DataFrame, r: float, who: Sequence[str], keys: Sequence[str] = (), weight: str | None = None, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """For each place and value of the fixes' ``keys``, how many different ``who`` came within ``r``,
    its rim included, and the summed ``weight`` of their fixes (1 each if None).

    Places have x and y, fixes px and py. Returns the places' columns, the keys, ``visitors`` and
    ``w``. A place and key can have several rows, whose numbers add up; if the keys hold all of
    ``who``, they have one. Places without a visitor are absent.
    """
    side, who, keys = r * BLOCK_RADII, list(who), list(keys)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    seen = list(dict.fromkeys([*keys, *who]))
    near = fixes.where(is_point("px", "py")).select("px", "py", *seen, w.alias("_w"))
    near = near.withColumn("_bx", F.explode(blocks_within(F.col("px"), r, side))).withColumn("_by", F.explode(blocks_within(F.col("py"), r, side)))
    placed = places.where(is_point("x", "y")).withColumn("_bx", join_cell("x", side)).withColumn("_by", join_cell("y", side))

    block = ["_bx", "_by"]
    large = near.groupBy(*block).agg(F.ceil(F.count("*") / rows_per_chunk).alias("_parts")).where("_parts > 1")
    near = near.join(large, block, "left").withColumn("_part", F.pmod(F.xxhash64(*seen), F.coalesce("_parts", F.lit(1)))).drop("_parts")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1))
    placed = placed.join(large, block, "left").withColumn("_part", every).drop("_parts")
    group, own_names, names = [*block, "_part"], places.columns, [*places.columns, *keys, "visitors", "w"]

    def count(own: pa.Table, other: pa.Table) -> pa.Table:
        if not len(own) or not len(other):
            return empty
        numbers = lambda table, columns: tuple(table[c].cast(pa.float64()).to_numpy() for c in columns)
        kinds, kind = distinct_values([other[k] for k in keys], len(other))
        visitors, visitor = distinct_values([other[c] for c in seen], len(other))
        weights = other["_w"].to_numpy()
        found = [(np.zeros(0, np.int64),) * 4]
        for row, held in enumerate(held_points(numbers(own, "xy"), numbers(other, ("px", "py")), float(r))):
            if len(held):
                came = kind[visitors[np.unique(visitor[held])]]
                here, number = np.unique(came, return_counts=True)
                place = np.searchsorted(here, kind[held])
                found.append((np.full(len(here), row), here, number, np.bincount(place, weights[held]).astype(np.int64)))
        row, here, number, total = (np.concatenate(part) for part in zip(*found))
        columns = [own[c].take(pa.array(row)) for c in own_names] + [other[k].take(pa.array(kinds[here])) for k in keys]
        return pa.table([*columns, pa.array(number), pa.array(total)], names=names)

    schema = StructType([*(places.schema[c] for c in own_names), *(fixes.schema[k] for k in keys), StructField("visitors", LongType()), StructField("w", LongType())])
    empty = places.sparkSession.createDataFrame([], schema).toArrow()
    return placed.groupBy(*group).cogroup(near.groupBy(*group)).applyInArrow(count, schema)
