"""Spatial tiling: sort-tile cuts, tile bounding rectangles and quadtree cells.

Sort-tile tiling splits the points into ``s`` vertical slabs of equal count by x, then
each slab into ``t`` tiles of equal count by y. A point's slab (or row) is the number of
cuts strictly below its coordinate, so equal coordinates always share a slab or row.

Exact cuts are found by narrowing. Approximate quantiles give each cut a narrow bracket of values.
One more scan counts the rows between the brackets and every value within them, which is about a
thousandth of the data and decides all cuts together. If even that is too much for the driver, the
counts themselves are narrowed further; the data is not read again.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.geometry import Box, is_point
from wayfarer.session import materialize

# Counted values that the driver takes at a time.
MOST_COUNTED = 200_000
# Stretches per cut that the values in brackets are parted into if there are more than that.
FINER = 32
QUANTILE_ACCURACY = 10_000


def tile_shape(n: int) -> tuple[int, int]:
    """``s = ceil(sqrt(n))`` slabs of ``t = ceil(n / s)`` tiles: 64 gives 8 x 8, 32 gives 6 x 6."""
    s = math.ceil(math.sqrt(n))
    return s, math.ceil(n / s)


def _counted(values: DataFrame, brackets: dict[int, list[tuple[float, float]]]) -> DataFrame:
    """The rows (g, v, n) with those between two brackets of their group summed up into one.

    Such a sum stands at its largest value, below every value of the next bracket, and has ``exact``
    false. What lies within brackets stays as it is: values are counted each for itself.
    """
    inside, place = F.lit(False), F.lit(0)
    for g, own in brackets.items():
        here = F.array(*(F.struct(F.lit(low).alias("low"), F.lit(high).alias("high")) for low, high in own))
        inside = F.when(F.col("g") == g, F.exists(here, lambda b: F.col("v").between(b["low"], b["high"]))).otherwise(inside)
        place = F.when(F.col("g") == g, F.size(F.filter(here, lambda b: b["high"] < F.col("v")))).otherwise(place)
    marked = values.select("g", "v", "n", inside.alias("inside"), (inside & F.col("exact")).alias("exact"), place.alias("place"))
    own = F.when(F.col("inside"), F.col("v")).alias("own")
    return marked.groupBy("g", "place", "exact", own).agg(F.max("v").alias("v"), F.sum("n").alias("n")).select("g", "v", "n", "exact")


def _merged(brackets: list[tuple[float, float]]) -> list[tuple[float, float]]:
    out: list[tuple[float, float]] = []
    for low, high in sorted(brackets):
        if out and low <= out[-1][1]:
            out[-1] = out[-1][0], max(high, out[-1][1])
        else:
            out.append((low, high))
    return out


def _finer(counted: DataFrame, parts: int) -> dict[int, list[tuple[float, float]]]:
    """Narrower brackets for counted values: the stretch between two of their quantiles that each cut lies in."""
    fractions = [i / (FINER * parts) for i in range(FINER * parts + 1)]
    borders = {r.g: sorted(set(r.borders)) for r in counted.where("exact").groupBy("g").agg(F.percentile_approx("v", fractions, QUANTILE_ACCURACY).alias("borders")).collect()}
    place = F.lit(0)
    for g, own in borders.items():
        place = F.when(F.col("g") == g, _rank_below(own, "v")).otherwise(place)
    out: dict[int, list[tuple[float, float]]] = {}
    for g, rows in _by_group(counted.groupBy("g", place.alias("place")).agg(F.sum("n").alias("n")).orderBy("g", "place").collect()).items():
        total, so_far, k = sum(r.n for r in rows), 0, 1
        for r in rows:
            so_far += r.n
            while k < parts and so_far * parts >= k * total:
                own = borders.get(g, [])
                out.setdefault(g, []).append((own[r.place - 1] if r.place else -math.inf, own[r.place] if r.place < len(own) else math.inf))
                k += 1
    return {g: _merged(own) for g, own in out.items()}


def _by_group(rows: list) -> dict[int, list]:
    out: dict[int, list] = {}
    for r in rows:
        out.setdefault(r.g, []).append(r)
    return out


def exact_cuts(df: DataFrame, value: str, parts: int, group: str | None = None) -> dict[int, list[float]]:
    """Per group, cut ``k`` (1..parts-1) = least value with at least ``k * M / parts`` of the group's
    ``M`` rows at or below it, in ascending order.

    ``value`` must be finite. Groups are whole numbers; without a column there is one, 0.
    """
    if parts < 2:
        return {}
    values = df.select((F.col(group) if group else F.lit(0)).alias("g"), F.col(value).cast("double").alias("v"), F.lit(1).alias("n"), F.lit(True).alias("exact"))
    margin = 2 / QUANTILE_ACCURACY
    while True:
        borders = [min(1.0, max(0.0, k / parts + side)) for k in range(1, parts) for side in (-margin, margin)]
        approximate = values.groupBy("g").agg(F.percentile_approx("v", borders, QUANTILE_ACCURACY).alias("borders")).collect()
        # A margin as wide as the table brackets everything.
        wide = margin >= 1
        brackets = {r.g: [(-math.inf, math.inf)] if wide else _merged(list(zip(r.borders[::2], r.borders[1::2]))) for r in approximate}
        counted = materialize(_counted(values, brackets))
        while counted.count() > MOST_COUNTED:
            counted = materialize(_counted(counted, _finer(counted, parts)))
        cuts = {g: _chosen(sorted(rows, key=lambda r: r.v), parts) for g, rows in _by_group(counted.collect()).items()}
        if all(own is not None for own in cuts.values()):
            return cuts
        margin *= 100


def _chosen(rows: list, parts: int) -> list[float] | None:
    """The cuts of one group from its counts in order; none if a cut lies between brackets."""
    total, so_far, out = sum(r.n for r in rows), 0, []
    for r in rows:
        so_far += r.n
        while len(out) < parts - 1 and so_far * parts >= (len(out) + 1) * total:
            if not r.exact:
                return None
            out.append(r.v)
    return out


def approx_cuts(df: DataFrame, value: str, parts: int, group: str | None = None, accuracy: int = QUANTILE_ACCURACY) -> dict[int, list[float]]:
    """Cuts from ``percentile_approx``: rank error at most about ``rows / accuracy``."""
    if parts < 2:
        return {}
    fractions = [k / parts for k in range(1, parts)]
    rows = df.groupBy((F.col(group) if group else F.lit(0)).alias("g")).agg(F.percentile_approx(value, fractions, accuracy).alias("cuts"))
    return {r.g: sorted(r.cuts) for r in rows.collect()}


def _rank_below(cuts: list[float], value: str) -> Column:
    """Number of ``cuts`` strictly below ``value``."""
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]), lambda c: c < F.col(value))).cast("int")


@dataclass(frozen=True)
class Cuts:
    """The borders of a tiling: x cuts, and per slab between them its y cuts."""

    n: int
    x: list[float]
    y: dict[int, list[float]]

    def tile(self, x: str = "lon", y: str = "lat") -> Column:
        """``slab * t + row`` of a point. The cuts have a fixed size and are part of the expression,
        so tiling is a projection without a join."""
        slab, row = _rank_below(self.x, x), F.lit(0)
        for own, cuts in sorted(self.y.items()):
            row = F.when(slab == own, _rank_below(cuts, y)).otherwise(row)
        return (slab * F.lit(tile_shape(self.n)[1]) + row).cast("int")


def find_cuts(points: DataFrame, n: int, x: str = "lon", y: str = "lat", exact: bool = True) -> Cuts:
    """The cuts that part ``points``, whose x and y must be finite, into about ``n`` equal tiles."""
    s, t = tile_shape(n)
    cuts = exact_cuts if exact else approx_cuts
    xcuts = cuts(points, x, s).get(0, [])
    slabbed = points.select(_rank_below(xcuts, x).alias("_slab"), F.col(y).alias("_y"))
    return Cuts(n, xcuts, cuts(slabbed, "_y", t, "_slab"))


def assign_tiles(points: DataFrame, n: int, x: str = "lon", y: str = "lat", exact: bool = True) -> DataFrame:
    """Append each point's ``tile`` (``points`` must have finite x, y)."""
    return points.withColumn("tile", find_cuts(points, n, x, y, exact).tile(x, y))


def tile_rectangles(tiled: DataFrame, x="lon", y="lat") -> DataFrame:
    """Bounding rectangle and row count per non-empty tile."""
    return tiled.groupBy("tile").agg(
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
        F.min(y).alias("min_y"),
        F.max(y).alias("max_y"),
        F.count(F.lit(1)).alias("count"),
    )


def write_by_tile(tiled: DataFrame, path: str, x="lon", y="lat", tiles: int = 64) -> None:
    """Store the rows in one folder per tile, each file sorted by x then y.

    Rows are hash-partitioned on (tile, salt) with enough salt values that every tile is
    spread over about ``partitions / tiles`` tasks: tiles hold similar row counts by
    construction, so tasks stay balanced without a range-sampling pass, and a large tile
    is written by many tasks. Sorted files carry tight min/max statistics for box queries.
    """
    spark = tiled.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    salts = max(1, parts // max(tiles, 1))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in tiled.columns]), F.lit(salts))
    (
        tiled.repartition(parts, F.col("tile"), salt)
        .sortWithinPartitions("tile", x, y)
        .write.partitionBy("tile")
        .mode("errorifexists")
        .parquet(path)
    )


def quadtree_leaves(points: DataFrame, root: Box, max_rows: int, max_depth: int, x="lon", y="lat") -> DataFrame:
    """Leaves of the quadtree that splits ``root`` until no cell holds over ``max_rows``
    rows or ``max_depth`` is reached. Cells are half-open: lower edges in, upper out.

    Rows are counted once at the deepest level; every coarser level is summed from those
    counts, so the data is scanned once whatever the depth.
    """
    width = root.x1 - root.x0
    height = root.y1 - root.y0
    side = 2 ** max_depth
    inside = points.where(
        is_point(x, y)
        & (F.col(x) >= F.lit(root.x0)) & (F.col(x) < F.lit(root.x1))
        & (F.col(y) >= F.lit(root.y0)) & (F.col(y) < F.lit(root.y1))
    )
    deepest = inside.select(
        F.least(F.floor((F.col(x) - F.lit(root.x0)) / F.lit(width / side)), F.lit(side - 1)).cast("long").alias("_i"),
        F.least(F.floor((F.col(y) - F.lit(root.y0)) / F.lit(height / side)), F.lit(side - 1)).cast("long").alias("_j"),
    ).groupBy("_i", "_j").agg(F.count(F.lit(1)).alias("_c"))
    levels = (
        deepest.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth))))
        .groupBy(
            "depth",
            F.expr(f"shiftright(_i, {max_depth} - depth)").alias("i"),
            F.expr(f"shiftright(_j, {max_depth} - depth)").alias("j"),
        )
        .agg(F.sum("_c").alias("count"))
    )
    parents = levels.select(
        (F.col("depth") + 1).alias("_pd"), F.col("i").alias("_pi"), F.col("j").alias("_pj"), F.col("count").alias("_parent")
    )
    joined = levels.join(
        parents,
        (levels["depth"] == parents["_pd"])
        & (F.expr("shiftright(i, 1)") == parents["_pi"])
        & (F.expr("shiftright(j, 1)") == parents["_pj"]),
        "left",
    )
    leaves = joined.where(
        ((F.col("depth") == 0) | (F.col("_parent") > max_rows))
        & ((F.col("count") <= max_rows) | (F.col("depth") == max_depth))
    )
    cell_w = F.lit(width) / F.pow(F.lit(2.0), F.col("depth"))
    cell_h = F.lit(height) / F.pow(F.lit(2.0), F.col("depth"))
    return leaves.select(
        F.col("depth").cast("int").alias("depth"),
        (F.lit(root.x0) + F.col("i") * cell_w).alias("x0"),
        (F.lit(root.y0) + F.col("j") * cell_h).alias("y0"),
        (F.lit(root.x0) + (F.col("i") + 1) * cell_w).alias("x1"),
        (F.lit(root.y0) + (F.col("j") + 1) * cell_h).alias("y1"),
        F.col("count").cast("long").alias("count"),
    )
