"""First and last fixes of trajectories.

Two tie policies:

- ``all``: every fix at the earliest time pairs with every fix at the latest time, so a
  trajectory with ``a`` fixes tied at its start and ``b`` at its end yields ``a * b`` rows.
- ``one``: the start is the least fix by ``(time, lon, lat)`` and the end the greatest,
  one row per trajectory.

Both aggregate per trajectory with partial aggregation, so a trajectory holding a large
share of all rows is reduced on the map side. Tied fixes are fetched by an equi-join on
``(id, time)``, which spreads a long trajectory over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def time_span(fixes: DataFrame, key: str = "id") -> DataFrame:
    """Earliest and latest non-null time per trajectory."""
    return fixes.groupBy(key).agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"))


def endpoint_rows(fixes: DataFrame, key: str = "id") -> DataFrame:
    """The fixes at each trajectory's earliest and latest time, tagged ``is_start``/``is_end``.

    ``fixes`` must have a non-null ``time``. Exact repeats stay as separate rows.
    """
    span = time_span(fixes, key)
    marks = span.select(
        F.col(key).alias("_k"),
        F.explode(
            F.array(
                F.struct(F.col("start_time").alias("t"), F.lit(True).alias("s"), F.lit(False).alias("e")),
                F.struct(F.col("end_time").alias("t"), F.lit(False).alias("s"), F.lit(True).alias("e")),
            )
        ).alias("_m"),
    ).groupBy("_k", F.col("_m.t").alias("_t")).agg(
        F.max(F.col("_m.s")).alias("is_start"), F.max(F.col("_m.e")).alias("is_end")
    )
    return fixes.join(marks, (fixes[key] == marks["_k"]) & (fixes["time"] == marks["_t"]), "inner").drop("_k", "_t")


def endpoint_pairs(fixes: DataFrame, label: str, key: str = "id") -> DataFrame:
    """Every (start fix, end fix) combination per trajectory, with ``label`` of each.

    Returns ``key, start_time, end_time, start_<label>, end_<label>``.
    """
    rows = endpoint_rows(fixes, key)
    starts = rows.where("is_start").select(F.col(key).alias("_sk"), F.col("time").alias("start_time"), F.col(label).alias(f"start_{label}"))
    ends = rows.where("is_end").select(F.col(key).alias("_ek"), F.col("time").alias("end_time"), F.col(label).alias(f"end_{label}"))
    return starts.join(ends, starts["_sk"] == ends["_ek"], "inner").select(
        F.col("_sk").alias(key), "start_time", "end_time", f"start_{label}", f"end_{label}"
    )


def endpoint_pair_counts(fixes: DataFrame, label: str, key: str = "id") -> DataFrame:
    """Number of (start fix, end fix) combinations per trajectory and pair of labels.

    Equal to counting the rows of ``endpoint_pairs`` but without listing them: per
    trajectory the fixes at each end are counted by label and the counts multiplied.
    """
    rows = endpoint_rows(fixes, key)
    starts = rows.where("is_start").groupBy(F.col(key).alias("_sk"), F.col(label).alias(f"start_{label}")).agg(F.count(F.lit(1)).alias("_a"))
    ends = rows.where("is_end").groupBy(F.col(key).alias("_ek"), F.col(label).alias(f"end_{label}")).agg(F.count(F.lit(1)).alias("_b"))
    return starts.join(ends, starts["_sk"] == ends["_ek"], "inner").select(
        F.col("_sk").alias(key), f"start_{label}", f"end_{label}", (F.col("_a") * F.col("_b")).alias("pairs")
    )


def first_last(fixes: DataFrame, key: str = "id", order=("time", "lon", "lat"), keep=()) -> DataFrame:
    """One start and one end per trajectory: least and greatest fix by ``order``.

    Returns ``key, start, end`` where ``start``/``end`` are structs of ``order`` + ``keep``.
    """
    fields = [F.col(c) for c in (*order, *keep)]
    return fixes.groupBy(key).agg(F.min(F.struct(*fields)).alias("start"), F.max(F.struct(*fields)).alias("end"))
