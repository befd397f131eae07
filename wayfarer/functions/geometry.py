"""Column expressions for planar points: validity, boxes, circles, quadrants and grid cells.

A point is two double columns in metres. Every predicate here is a plain Spark expression,
so comparisons against literals reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from math import frexp

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Rounding changes squared distances by less than this share of them.
DOUBT = 1e-15


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Box:
    """Axis-aligned rectangle; both edges are included."""

    x0: float
    y0: float
    x1: float
    y1: float

    @property
    def centre(self) -> tuple[float, float]:
        return ((self.x0 + self.x1) / 2.0, (self.y0 + self.y1) / 2.0)


@dataclass(frozen=True)
class Circle:
    """Centre and radius; the rim is included."""

    x: float
    y: float
    r: float

    @property
    def bounds(self) -> Box:
        return Box(self.x - self.r, self.y - self.r, self.x + self.r, self.y + self.r)


def is_point(x="lon", y="lat") -> Column:
    """True when both coordinates are present and finite.

    ``isNotNull`` is pushed to the scan; ``abs(v) < inf`` also rejects NaN, which Spark
    orders above every number, and both infinities.
    """
    x, y = col(x), col(y)
    return x.isNotNull() & y.isNotNull() & (F.abs(x) < F.lit(INF)) & (F.abs(y) < F.lit(INF))


def in_box(box: Box, x="lon", y="lat") -> Column:
    """Point lies in the closed rectangle. NaN compares false, so it never matches."""
    x, y = col(x), col(y)
    return (x >= F.lit(float(box.x0))) & (x <= F.lit(float(box.x1))) & (y >= F.lit(float(box.y0))) & (y <= F.lit(float(box.y1)))


def squared_distance(x1, y1, x2, y2) -> Column:
    dx = col(x1) - col(x2)
    dy = col(y1) - col(y2)
    return dx * dx + dy * dy


def within(x1, y1, x2, y2, r: float) -> Column:
    """Euclidean distance at most ``r``, rim included, without rounding.

    The rounded squares decide unless they are too close to call. Such a pair is compared in whole
    numbers, the offsets counted in units of ``r / 2**62`` or a little more. That is finer than
    doubles over a few thousandths of ``r`` can hold, so only points closer to an axis are rounded.
    """
    if r == 0:
        return (col(x1) == col(x2)) & (col(y1) == col(y2))
    apart, square = squared_distance(x1, y1, x2, y2), float(r) * float(r)
    units = 2.0 ** (62 - frexp(r)[1])

    def squared_units(a: Column, b: Column) -> Column:
        offset = a - b
        taken = offset - a
        lost = (a - (offset - taken)) - (b + taken)  # what rounding took from the offset
        whole = ((offset * units).cast("long") + (lost * units).cast("long")).cast("decimal(19,0)")
        return whole * whole

    exact = squared_units(col(x1), col(x2)) + squared_units(col(y1), col(y2)) <= F.lit(Decimal(int(r * units) ** 2))
    return F.when(apart <= F.lit(square * (1 - DOUBT)), True).when(apart > F.lit(square * (1 + DOUBT)), False).otherwise(exact)


def offsets_within(dx: np.ndarray, dy: np.ndarray, apart: np.ndarray, r: float) -> np.ndarray:
    """Which offsets are at most ``r`` long, given their rounded squares ``apart``.

    Where those are too close to call, what rounding took from each square and sum decides.
    """
    square = r * r
    inside = apart <= square * (1 + DOUBT)
    close = np.nonzero(inside & (apart > square * (1 - DOUBT)))
    if len(close[0]):
        x, y = np.abs(dx[close]), np.abs(dy[close])
        longer, shorter = np.maximum(x, y), np.minimum(x, y)
        # The longer side takes at least half of the square, so these differences are exact.
        left = (longer * longer - square) + shorter * shorter
        inside[close] = left + (_lost(longer) + _lost(shorter) - _lost(np.float64(r))) <= 0
    return inside


def _lost(v: np.ndarray) -> np.ndarray:
    """What rounding takes from ``v * v``, from products of half-length parts, which are exact."""
    wide = v * 134217729.0  # 2**27 + 1
    high = wide - (wide - v)
    low = v - high
    return low * low - ((v * v - high * high) - 2 * high * low)


def in_circle(circle: Circle, x="lon", y="lat") -> Column:
    """Point lies in the closed disc.

    The bounding-box test comes first: it is what Parquet can use to skip row groups,
    while the squared-distance test alone cannot be pushed down.
    """
    return in_box(circle.bounds, x, y) & within(x, y, F.lit(float(circle.x)), F.lit(float(circle.y)), circle.r)


def quadrant(split_x: float, split_y: float, x="lon", y="lat") -> Column:
    """0 south-west, 1 north-west, 2 south-east, 3 north-east.

    A point on a split line goes west or south.
    """
    x, y = col(x), col(y)
    west = x <= F.lit(float(split_x))
    south = y <= F.lit(float(split_y))
    return (
        F.when(west & south, 0)
        .when(west, 1)
        .when(south, 2)
        .otherwise(3)
        .cast("int")
    )


def grid_cell(v, size: float) -> Column:
    """Index of the cell of width ``size`` holding ``v``; floor, so -0.5 is in cell -1."""
    return F.floor(col(v) / F.lit(float(size))).cast("long")
