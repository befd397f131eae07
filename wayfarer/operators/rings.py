"""Sums within several radii at once.

``ring_sums`` answers "how much weight lies within each of these radii of each left point" in one
pass. Left points are copied to the square blocks that their largest circle touches. In a block the
right points stand in thin strips, and running totals give what a circle holds of a strip for certain.
Only points near its rim are compared one by one. That takes time in proportion to the square root of
the right points for each left one, not to their number.

Blocks with more rows than a task should hold are dealt over a grid of chunks. Most blocks hold few
rows, so many of them go together as one group of a cogroup, which spares the cost of a group each.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wayfarer.functions.geometry import is_point, offsets_within
from wayfarer.operators.proximity import FAR_CELLS, PAD, join_cell
from wayfarer.operators.skew import BUNDLE, bundled_groups

# A block's side in largest radii: wider blocks hold more rows, narrower ones need more copies.
BLOCK_RADII = 4
# Right rows of a block that a task holds at a time, and how many of them there are for a left one:
# each left row takes much more time.
ROWS_PER_CHUNK = 300_000
LEFT_SHARE = 10
# Points in a strip, in square roots of all points: more of them mean fewer strips to look up and
# more points to compare.
STRIP_SHARE = 1
COLUMNS_PER_POINT = 8
# Right points of a block that are all compared, as strips wouldn't pay.
FEW = 200
# Left points that are looked up together, and pairs of points compared at a time.
BATCH = 5_000
PAIRS = 50_000
# Rounding in squared distances is far below this share of them.
MARGIN = 1e-9


class Strips:
    """Points in horizontal strips of equally many, each strip in narrow columns.

    The points stand in order of strips and columns, so the weight between two columns of a strip is
    the difference of two running totals. Where points are dense, strips are thin.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, weights: np.ndarray):
        self.size = max(1, int(np.sqrt(len(x)) * STRIP_SHARE))
        self.columns = COLUMNS_PER_POINT * self.size
        self.low_x, self.low_y = x.min(), y.min()
        # Wide enough to keep the places of extreme coordinates finite.
        self.width = min(max(float(x.max() / self.columns - self.low_x / self.columns), 1e-300), 1e300)
        strip = np.empty(len(x), np.int64)
        strip[np.argsort(y, kind="stable")] = np.arange(len(x)) // self.size
        place = strip * self.columns + self.column(x - self.low_x)
        order = np.argsort(place, kind="stable")
        self.x, self.y, self.weights = x[order], y[order], weights[order]
        self.before = np.concatenate([np.zeros((1, weights.shape[1])), np.cumsum(self.weights, axis=0)])
        first = np.arange(0, len(x), self.size)
        self.starts = np.append(0, np.cumsum(np.bincount(place, minlength=len(first) * self.columns)))
        self.low, self.high = (of.reduceat(self.y - self.low_y, first) for of in (np.minimum, np.maximum))

    def column(self, x: np.ndarray) -> np.ndarray:
        """The column of each offset from the leftmost point; it never falls from left to right."""
        return np.clip(x / self.width, 0, self.columns - 1).astype(np.int64)

    def crossed(self, x: np.ndarray, y: np.ndarray, strip: np.ndarray, r: float) -> tuple[np.ndarray, ...]:
        """Where in a strip the points that a circle may hold begin, those that it holds for certain
        begin and end, and the first ones end. ``x`` and ``y`` count from the lowest point."""
        low, high = y - self.low[strip], self.high[strip] - y
        near, far = np.maximum(np.maximum(-low, -high), 0.0), np.maximum(low, high)
        outer = np.sqrt(np.maximum(r * r * (1 + MARGIN) - near * near, 0.0))
        inner = r * r * (1 - MARGIN) - far * far
        certain = inner > 0
        inner = np.sqrt(np.where(certain, inner, 0.0))
        row = strip * self.columns
        start, end = self.starts[row + self.column(x - outer)], self.starts[row + self.column(x + outer) + 1]
        # Points beyond the column of a border lie beyond the border.
        first, last = self.starts[row + self.column(x - inner) + 1], self.starts[row + self.column(x + inner)]
        certain &= first < last
        return start, np.where(certain, first, end), np.where(certain, last, end), end


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The whole numbers of several ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def _batches(sizes: np.ndarray):
    """Where to begin and end so that about ``PAIRS`` pairs are compared at a time."""
    ends = np.cumsum(sizes)
    cuts = np.searchsorted(ends, np.arange(PAIRS, (ends[-1] if len(ends) else 0) + PAIRS, PAIRS), side="right")
    return [(one, until) for one, until in zip([0, *cuts], [*cuts, len(sizes)]) if one < until]


def paired(starts: np.ndarray, sizes: np.ndarray):
    """Each row with all rows of its range on the other side, some pairs at a time."""
    for one, until in _batches(sizes):
        yield np.repeat(np.arange(one, until), sizes[one:until]), _ranges(starts[one:until], sizes[one:until])


def sums_within(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], weights: np.ndarray, radii: Sequence[float]) -> np.ndarray:
    """For each left point, radius and column of ``weights``, the weight of the right points within."""
    given = Strips(*right, weights)
    out = np.zeros((len(left[0]), len(radii), weights.shape[1]))
    # Neighbours look up the same strips, so they go together.
    order = np.lexsort((left[0], np.searchsorted(given.low, left[1] - given.low_y)))
    for at in range(0, len(order), BATCH):
        rows = order[at : at + BATCH]
        x, y = left[0][rows], left[1][rows]
        from_x, from_y = x - given.low_x, y - given.low_y
        for k, r in enumerate(map(float, radii)):
            reach = r * (1 + MARGIN)
            first, last = np.searchsorted(given.high, from_y - reach), np.searchsorted(given.low, from_y + reach, side="right")
            sums = np.zeros((len(rows), weights.shape[1]))
            for step in range(int((last - first).max())):
                own = np.flatnonzero(first + step < last)
                start, inside, beyond, end = given.crossed(from_x[own], from_y[own], first[own] + step, r)
                sums[own] += given.before.take(beyond, axis=0) - given.before.take(inside, axis=0)
                sizes = np.concatenate([inside - start, end - beyond])
                unsure = np.flatnonzero(sizes)
                starts, sizes, who = np.concatenate([start, beyond])[unsure], sizes[unsure], np.concatenate([own, own])[unsure]
                for one, until in _batches(sizes):
                    asked, times = who[one:until], sizes[one:until]
                    points = _ranges(starts[one:until], times)
                    dx, dy = np.repeat(x[asked], times) - given.x.take(points), np.repeat(y[asked], times) - given.y.take(points)
                    held = np.flatnonzero(offsets_within(dx, dy, dx * dx + dy * dy, r))
                    asked, points = np.repeat(asked, times).take(held), points.take(held)
                    for column in range(weights.shape[1]):
                        sums[:, column] += np.bincount(asked, given.weights[points, column], minlength=len(rows))
            out[rows, k] = sums
    return out


def sums_in_blocks(
    left: tuple[np.ndarray, np.ndarray], left_block: np.ndarray, right: tuple[np.ndarray, np.ndarray], right_block: np.ndarray, weights: np.ndarray, radii: Sequence[float]
) -> np.ndarray:
    """``sums_within`` for points of many blocks, where only those of the same block meet."""
    rows, given = np.argsort(left_block, kind="stable"), np.argsort(right_block, kind="stable")
    starts, ends = (np.searchsorted(right_block[given], left_block[rows], side=side) for side in ("left", "right"))
    sizes = ends - starts
    kinds = weights.shape[1]
    out = np.zeros((len(rows), len(radii), kinds))
    few = np.flatnonzero((sizes > 0) & (sizes <= FEW))
    for one, until in _batches(sizes[few]):
        own = few[one:until]
        points, asked = given[_ranges(starts[own], sizes[own])], np.repeat(np.arange(len(own)), sizes[own])
        dx, dy = (left[k][rows[own]][asked] - right[k][points] for k in range(2))
        apart = dx * dx + dy * dy
        for k, r in enumerate(map(float, radii)):
            held = np.flatnonzero(offsets_within(dx, dy, apart, r))
            for column in range(kinds):
                out[rows[own], k, column] = np.bincount(asked[held], weights[points[held], column], minlength=len(own))
    many = np.flatnonzero(sizes > FEW)
    for own in np.split(many, np.flatnonzero(np.diff(starts[many])) + 1):
        if len(own):
            points, asked = given[starts[own[0]] : ends[own[0]]], rows[own]
            out[asked] = sums_within((left[0][asked], left[1][asked]), (right[0][points], right[1][points]), weights[points], radii)
    return out


def distinct_values(columns: list[pa.ChunkedArray], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """A row for each different combination of values, and which of them each row has."""
    code = np.zeros(rows, np.int64)
    for column in columns:
        values = column.combine_chunks().dictionary_encode(null_encoding="encode")
        _, code = np.unique(code * len(values.dictionary) + values.indices.to_numpy(), return_inverse=True)
    return np.unique(code, return_index=True)[1], code


def blocks_within(v: Column, r: float, side: float) -> Column:
    """The blocks along one axis that hold values within ``r`` of ``v``; far from the origin, where
    block numbers are rounded, one more on either side."""
    more = F.when(F.abs(v) < F.lit(side * (1 << 30)), 0).otherwise(1)
    near = F.sequence(F.floor((v - r * (1 + PAD)) / side) - more, F.floor((v + r * (1 + PAD)) / side) + more)
    return F.when(F.abs(v) < F.lit(FAR_CELLS * side), near).otherwise(F.array(join_cell(v, side)))


def near(rows: DataFrame, others: DataFrame, r: float) -> DataFrame:
    """The rows in blocks that the circles around ``others`` touch: all within ``r`` and some more."""
    side = r * BLOCK_RADII
    blocks = others.select(F.explode(blocks_within(F.col("x"), r, side)).alias("_bx"), "y")
    blocks = blocks.select("_bx", F.explode(blocks_within(F.col("y"), r, side)).alias("_by")).distinct()
    placed = rows.withColumn("_bx", join_cell("x", side)).withColumn("_by", join_cell("y", side))
    return placed.join(blocks, ["_bx", "_by"], "left_semi").drop("_bx", "_by")


def ring_sums(
    left: DataFrame, right: DataFrame, radii: Sequence[float], left_xy=("x", "y"), right_xy=("x", "y"), keys: Sequence[str] = (), weight: str | None = None, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """For each left row, radius and value of the right ``keys``, the summed right ``weight`` (a whole
    number, 1 per row if None) of the right rows within the radius, its rim included.

    Returns the left columns, the keys, ``radius`` (its place in ``radii``, from 0) and ``w``;
    combinations without a right row are absent. Left rows should be distinct. ``keys`` should have
    few different values, such as months, as each adds a column to a task's work.
    """
    radii = [float(r) for r in radii]
    if not radii or min(radii) <= 0 or radii != sorted(radii):
        raise ValueError("radii must be positive and in ascending order")
    side, reach = radii[-1] * BLOCK_RADII, radii[-1]
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    given = right.where(is_point(*right_xy)).select(*(F.col(c).alias(f"_r{n}") for n, c in enumerate(right_xy)), *keys, w.alias("_w"))
    given = given.withColumn("_bx", join_cell("_r0", side)).withColumn("_by", join_cell("_r1", side))
    lx, ly = (F.col(c).cast("double") for c in left_xy)
    asked = left.where(is_point(*left_xy)).withColumn("_bx", F.explode(blocks_within(lx, reach, side))).withColumn("_by", F.explode(blocks_within(ly, reach, side)))

    asked, given, group = bundled_groups(asked, given, ["_bx", "_by"], rows_per_chunk, max(1, rows_per_chunk // LEFT_SHARE))
    own_names, keys = left.columns, list(keys)
    names = [*own_names, *keys, "radius", "w"]

    def add(own: pa.Table, other: pa.Table) -> pa.Table:
        if not len(own) or not len(other):
            return empty
        numbers = lambda table, columns: tuple(table[c].cast(pa.float64()).to_numpy() for c in columns)
        kinds, kind = distinct_values([other[k] for k in keys], len(other))
        weights = np.zeros((len(other), len(kinds)))
        weights[np.arange(len(other)), kind] = other["_w"].to_numpy()
        _, block = distinct_values([pa.chunked_array([*own[c].chunks, *other[c].chunks]) for c in group], len(own) + len(other))
        sums = sums_in_blocks(numbers(own, left_xy), block[: len(own)], numbers(other, ("_r0", "_r1")), block[len(own) :], weights, radii)
        row, radius, column = np.nonzero(sums)
        columns = [own[c].take(pa.array(row)) for c in own_names] + [other[k].take(pa.array(kinds[column])) for k in keys]
        return pa.table([*columns, pa.array(radius), pa.array(sums[row, radius, column].astype(np.int64))], names=names)

    schema = StructType([*(left.schema[c] for c in left.columns), *(right.schema[k] for k in keys), StructField("radius", LongType()), StructField("w", LongType())])
    empty = left.sparkSession.createDataFrame([], schema).toArrow()
    met = asked.groupBy(BUNDLE).cogroup(given.groupBy(BUNDLE)).applyInArrow(add, schema)
    return met.groupBy(*names[:-1]).agg(F.sum("w").alias("w"))
