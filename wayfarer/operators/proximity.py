"""Distance joins and radius sums on a uniform grid.

Spark plans a bare distance predicate as a nested-loop join. Both operators here turn it
into equi-joins on grid cells, which Spark shuffles and hash- or sort-merge-joins:

``distance_join`` emits every pair within ``r``. Cells have side ``r`` (padded a hair so
rounding cannot push two points at distance exactly ``r`` two cells apart); the smaller
side is copied to its 3 x 3 neighbouring cells and the exact distance test runs on the
candidates. Exact repeats of the larger side are collapsed into a count before the
shuffle and expanded after the join, and hot cells are split (``skew.salted_join``).

``radius_sums`` answers "how much weight lies within ``r`` of each left point" without
listing the pairs, which would be quadratic in a dense spot. Cells have side ``r / fine``.
For a pair of cells, if even their farthest corners are within ``r`` every point pair
across them qualifies, so the right cell's total is added once ("inside" offsets); if
their nearest edges are beyond ``r`` nothing qualifies; only the ring of cells in between
is tested point by point. The inside and outside tests use integer offsets with a margin
of about ``1 / (2 fine^2)`` of ``r``, far above floating-point error in cell indices.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.geometry import is_point, within
from wayfarer.operators.skew import DEFAULT_ROWS_PER_TASK, expand_copies, salted_join

# Cell padding for distance_join: a cell of side r * (1 + PAD) keeps every pair at
# distance <= r within adjacent cells despite rounding in x / c.
PAD = 1e-9

DEFAULT_FINE = 4

# From this many cells of just over a radius neighbouring doubles lie further apart than a radius,
# so only equal coordinates can match. Below it cell numbers are rounded to whole numbers at worst,
# which keeps points within a radius in adjacent cells.
FAR_CELLS = float(1 << 53)

# Up to this many cells from the origin rounding in cell borders stays far below the slack that
# radius_sums allows for; points further out are compared one by one.
EXACT_CELLS = float(1 << 30)


def offsets_array(offsets) -> F.Column:
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets])


NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


@lru_cache(maxsize=None)
def offset_classes(fine: int) -> tuple[tuple, tuple]:
    """Cell offsets that are wholly inside the radius, and those on its rim.

    With cells of side ``r / fine``, two cells ``(dx, dy)`` apart have farthest points
    ``(|dx|+1, |dy|+1)`` cells apart and nearest points ``(max(|dx|-1, 0), ...)`` apart.
    """
    inside, ring = [], []
    k2 = fine * fine
    for dx in range(-fine - 1, fine + 2):
        for dy in range(-fine - 1, fine + 2):
            far = (abs(dx) + 1) ** 2 + (abs(dy) + 1) ** 2
            near = max(abs(dx) - 1, 0) ** 2 + max(abs(dy) - 1, 0) ** 2
            if far < k2:
                inside.append((dx, dy))
            elif near <= k2:
                ring.append((dx, dy))
    return tuple(inside), tuple(ring)


def join_cell(v, size: float) -> F.Column:
    """The grid cell of a coordinate; far from the origin, a cell of its own for each value,
    drawn from a range that ordinary cells and their neighbours never reach."""
    v = F.col(v) if isinstance(v, str) else v
    alone = F.lit(1 << 60) + F.xxhash64(v).bitwiseAND(F.lit((1 << 48) - 1)) * F.lit(1 << 10)
    return F.when(F.abs(v) < F.lit(FAR_CELLS * size), F.floor(v / F.lit(float(size)))).otherwise(alone)


def points_only(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.where(is_point(x, y))


def distance_join(
    left: DataFrame,
    right: DataFrame,
    r: float,
    left_xy=("lon", "lat"),
    right_xy=("lon", "lat"),
    rows_per_task: int | None = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Every (left row, right row) pair at Euclidean distance <= ``r``.

    Rows without a finite point never match. Column names of the two sides must differ.
    ``left`` is the side copied to neighbouring cells; pass the smaller table there.
    Repeated right rows give repeated output rows.
    """
    if r < 0:
        raise ValueError("radius must not be negative")
    lx, ly = left_xy
    rx, ry = right_xy
    lcols, rcols = left.columns, right.columns
    left = points_only(left, lx, ly)
    right = points_only(right, rx, ry)
    # Collapse exact repeats: a pile of identical rows becomes one row and a count, reduced
    # on the map side before any shuffle.
    right = right.groupBy(*rcols).agg(F.count(F.lit(1)).alias("_copies"))
    if r == 0:
        # Equal points only: the coordinates themselves are the join key, hot ones split.
        joined = salted_join(right, left, [rx, ry], [lx, ly], rows_per_task)
    else:
        c = float(r) * (1.0 + PAD)
        big = right.withColumn("_gx", join_cell(rx, c)).withColumn("_gy", join_cell(ry, c))
        small = (
            left.withColumn("_o", F.explode(offsets_array(NEIGHBOURS)))
            .withColumn("_nx", join_cell(lx, c) + F.col("_o.dx"))
            .withColumn("_ny", join_cell(ly, c) + F.col("_o.dy"))
            .drop("_o")
        )
        joined = salted_join(big, small, ["_gx", "_gy"], ["_nx", "_ny"], rows_per_task)
        joined = joined.where(within(lx, ly, rx, ry, float(r)))
    expanded = expand_copies(joined.select(*[F.col(c) for c in lcols], *[F.col(c) for c in rcols], "_copies"), "_copies")
    return expanded.select(*[F.col(c) for c in lcols], *[F.col(c) for c in rcols])


def _rect_distances(x, y, gx, gy, c: float, slack: float):
    """Squared least and greatest distance from point (x, y) to cell (gx, gy) of side ``c``,
    the cell widened by ``slack`` on every side to cover rounding in cell indices."""

    def axis(v, cell):
        low, high = cell * F.lit(c) - F.lit(slack), (cell + F.lit(1)) * F.lit(c) + F.lit(slack)
        return F.greatest(low - v, v - high, F.lit(0.0)), F.greatest(F.abs(v - low), F.abs(v - high))

    (nx, fx), (ny, fy) = axis(x, gx), axis(y, gy)
    return nx * nx + ny * ny, fx * fx + fy * fy


def radius_sums(
    left: DataFrame,
    right: DataFrame,
    r: float,
    left_xy=("x", "y"),
    right_xy=("x", "y"),
    keys: tuple[str, ...] = (),
    weight: str | None = None,
    fine: int = DEFAULT_FINE,
    rows_per_task: int | None = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """For each left row and each value of the right ``keys``, the summed right ``weight``
    (1 per row when None) over right rows within distance ``r``.

    Returns the left columns, the keys and ``w``; combinations with no right row within
    ``r`` are absent. Left rows should be distinct (collapse them to locations with a
    weight first) and right rows should be pre-aggregated to (point, keys, weight).

    Three parts are summed:

    - cells wholly inside the radius for any point of the left cell: their totals are
      pushed to the left cell once, one lookup per left row;
    - rim cells wholly inside the radius of the exact left point: one lookup of the
      cell's total each;
    - rim cells the circle crosses: exact distance test against their points.

    Left points so far out that cell borders are no longer exact are joined by distance instead.
    """
    if r <= 0:
        raise ValueError("radius_sums needs a positive radius")
    lx, ly = left_xy
    rx, ry = right_xy
    keys = list(keys)
    lcols = left.columns
    c = float(r) / fine
    r2 = float(r) * float(r)
    slack = c * 1e-6 + 1e-6
    inside, ring = offset_classes(fine)

    def beyond(x, y, cells: float):
        return (F.abs(F.col(x)) >= F.lit(cells * c)) | (F.abs(F.col(y)) >= F.lit(cells * c))

    left = points_only(left, lx, ly)
    far_left = left.where(beyond(lx, ly, EXACT_CELLS))
    left = left.where(~beyond(lx, ly, EXACT_CELLS)).withColumn("_lx", join_cell(lx, c)).withColumn("_ly", join_cell(ly, c))
    w = F.col(weight) if weight else F.lit(1).cast("long")
    right = points_only(right, rx, ry).select(
        F.col(rx).alias("_px"), F.col(ry).alias("_py"), *keys, w.alias("_pw")
    )
    far_right = right.where(beyond("_px", "_py", EXACT_CELLS / 2))
    far_part = distance_join(far_left, far_right, r, (lx, ly), ("_px", "_py"), rows_per_task).select(
        *lcols, *keys, F.col("_pw").alias("w")
    )
    right = right.withColumn("_gx", join_cell("_px", c)).withColumn("_gy", join_cell("_py", c))
    cell_totals = right.groupBy("_gx", "_gy", *keys).agg(F.sum("_pw").alias("_cw"))

    # Cells every point of the left cell sees whole: pushed to that cell, one lookup per row.
    parts = []
    if inside:
        seen_whole = (
            cell_totals.withColumn("_o", F.explode(offsets_array(inside)))
            .select(
                (F.col("_gx") + F.col("_o.dx")).alias("_tx"),
                (F.col("_gy") + F.col("_o.dy")).alias("_ty"),
                *keys,
                "_cw",
            )
            .groupBy("_tx", "_ty", *keys)
            .agg(F.sum("_cw").alias("w"))
        )
        # With keys such as trajectories a single cell can hold a large share of all totals.
        parts.append(salted_join(seen_whole, left, ["_tx", "_ty"], ["_lx", "_ly"], rows_per_task).select(*lcols, *keys, "w"))

    # Rim cells, classified against the exact left point.
    probes = (
        left.withColumn("_o", F.explode(offsets_array(ring)))
        .withColumn("_nx", F.col("_lx") + F.col("_o.dx"))
        .withColumn("_ny", F.col("_ly") + F.col("_o.dy"))
        .drop("_o", "_lx", "_ly")
    )
    near2, far2 = _rect_distances(F.col(lx), F.col(ly), F.col("_nx"), F.col("_ny"), c, slack)
    probes = probes.where(near2 <= F.lit(r2 * (1 + 1e-12))).withColumn("_whole", far2 <= F.lit(r2 * (1 - 1e-12)))

    whole = probes.where(F.col("_whole"))
    whole_part = salted_join(cell_totals, whole, ["_gx", "_gy"], ["_nx", "_ny"], rows_per_task).select(*lcols, *keys, F.col("_cw").alias("w"))

    crossing = probes.where(~F.col("_whole")).drop("_whole")
    located = right.groupBy("_gx", "_gy", "_px", "_py", *keys).agg(F.sum("_pw").alias("_pw"))
    crossing_part = (
        salted_join(located, crossing, ["_gx", "_gy"], ["_nx", "_ny"], rows_per_task)
        .where(within(lx, ly, "_px", "_py", float(r)))
        .select(*lcols, *keys, F.col("_pw").alias("w"))
    )
    parts += [whole_part, crossing_part, far_part]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy(*lcols, *keys).agg(F.sum("w").alias("w"))
