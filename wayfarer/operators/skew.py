"""Splitting hot keys of an equi-join.

A grid cell over a stationary logger can hold a large share of all rows. In a plain
shuffle join every row of that cell lands in one task. Here the large side's rows of a hot
key are spread over ``ceil(rows / rows_per_task)`` salt values by a hash of their content,
and the other side's rows for that key are copied once per salt value, so each pair still
meets exactly once.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.session import materialize

SALT = "_salt"
SALTS = "_salts"

# Rows of one join key that one task should handle before the key is split.
DEFAULT_ROWS_PER_TASK = 200_000

# The number of the groups that go together, about how many rows they have, and how many such
# bundles a task has: with several, tasks differ less.
BUNDLE = "_bundle"
ROWS_PER_BUNDLE = 25_000
BUNDLES_PER_TASK = 4


def hot_keys(big: DataFrame, keys: list[str], rows_per_task: int) -> DataFrame:
    """Keys of ``big`` holding more than ``rows_per_task`` rows, with their salt count.

    The count is a partial aggregation, so only one row per key and map task is shuffled.
    The result has at most ``rows(big) / rows_per_task`` rows; adaptive execution decides
    at runtime, from its measured size, whether to broadcast it.
    """
    return (
        big.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > F.lit(rows_per_task))
        .select(*keys, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias(SALTS))
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_keys: list[str],
    small_keys: list[str],
    rows_per_task: int | None = DEFAULT_ROWS_PER_TASK,
    strategy: str = "merge",
) -> DataFrame:
    """Inner equi-join ``big.big_keys == small.small_keys`` with hot keys of ``big`` split.

    Both sides are shuffled on the keys and joined with the ``strategy`` join hint (sort-merge
    by default, which spills instead of failing on a large key). Without it the planner sizes
    an exploded side from its input and may broadcast millions of rows.

    Salt values come from a hash of each big row's content, so a task retried after an
    executor loss assigns every row to the same salt again. Rows of ``big`` should be
    distinct (collapse exact repeats into a count first), otherwise identical rows share a
    salt value. With ``rows_per_task=None`` this is a plain join.
    """
    cond = [big[b] == small[s] for b, s in zip(big_keys, small_keys)]
    if rows_per_task is None:
        return big.join(small.hint(strategy), cond, "inner")
    hot = hot_keys(big, big_keys, rows_per_task)
    salted_big = big.join(hot, big_keys, "left").withColumn(
        SALT,
        F.when(F.col(SALTS).isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col(SALTS)).cast("int")
        ),
    ).drop(SALTS)
    hot_small = hot.select(*[F.col(b).alias(s) for b, s in zip(big_keys, small_keys)], F.col(SALTS))
    salted_small = small.join(hot_small, small_keys, "left").withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - F.lit(1)))
    ).drop(SALTS)
    joined = salted_big.alias("_b").join(
        salted_small.alias("_s").hint(strategy),
        [F.col(f"_b.{b}") == F.col(f"_s.{s}") for b, s in zip(big_keys, small_keys)]
        + [F.col(f"_b.{SALT}") == F.col(f"_s.{SALT}")],
        "inner",
    )
    return joined.drop(F.col(f"_b.{SALT}")).drop(F.col(f"_s.{SALT}"))


def dealt_groups(left: DataFrame, right: DataFrame, keys: list[str], rows_per_chunk: int, left_rows: int | None = None) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides of a cogroup on ``keys``, with groups that one task shouldn't hold whole split up.

    Each side of a large group is dealt over chunks by a hash of its rows and copied to the chunks
    of the other side, so each pair of rows still meets exactly once. ``left_rows`` is the size of the
    left side's chunks if it is another. Returns both sides and the columns to group them by.
    """
    left, right, group, _ = _dealt(left, right, keys, rows_per_chunk, left_rows or rows_per_chunk)
    return left, right, group


def bundled_groups(left: DataFrame, right: DataFrame, keys: list[str], rows_per_chunk: int, left_rows: int | None = None) -> tuple[DataFrame, DataFrame, list[str]]:
    """``dealt_groups`` with many groups put together under one number, ``BUNDLE``.

    A cogroup on that number costs little for each of the original groups, however small they are,
    but has to tell them apart by the returned columns. The bundles are spread over tasks by their
    rows: work on a row may take long, so the tasks aren't merged for holding few bytes.
    """
    left, right, group, rows = _dealt(left, right, keys, rows_per_chunk, left_rows or rows_per_chunk)
    tasks = max(1, ceil(rows / (ROWS_PER_BUNDLE * BUNDLES_PER_TASK)))
    number = F.pmod(F.xxhash64(*group), F.lit(tasks * BUNDLES_PER_TASK))
    return *(side.withColumn(BUNDLE, number).repartition(tasks, BUNDLE) for side in (left, right)), group


def _dealt(left: DataFrame, right: DataFrame, keys: list[str], rows_per_chunk: int, left_rows: int) -> tuple[DataFrame, DataFrame, list[str], int]:
    """Both sides with their chunks, the columns of a group, and how many rows there are in all."""
    count = lambda rows, own, other: rows.groupBy(*keys).agg(F.count("*").alias(own), F.lit(0).cast("long").alias(other))
    sizes = count(left, "l", "r").unionByName(count(right, "r", "l")).groupBy(*keys).agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    chunks = lambda c, size: F.greatest(F.lit(1).cast("long"), F.ceil(F.col(c) / size))
    sizes = materialize(sizes.select("*", chunks("l", left_rows).alias("_ln"), chunks("r", rows_per_chunk).alias("_rn")))
    rows = sizes.agg(F.sum(F.col("l") * F.col("_rn") + F.col("r") * F.col("_ln"))).first()[0] or 0
    # One row for each chunkful of rows at most, so every task can have them all.
    large = F.broadcast(sizes.where("_ln > 1 OR _rn > 1").drop("l", "r"))

    def dealt(rows: DataFrame, own: str, other: str, own_chunk: str, other_chunk: str) -> DataFrame:
        mine = F.pmod(F.xxhash64(*rows.columns), F.coalesce(own, F.lit(1)))
        copies = F.sequence(F.lit(0).cast("long"), F.coalesce(other, F.lit(1)) - 1)
        return rows.join(large, keys, "left").withColumn(own_chunk, mine).withColumn(other_chunk, F.explode(copies)).drop("_ln", "_rn")

    return dealt(left, "_ln", "_rn", "_lc", "_rc"), dealt(right, "_rn", "_ln", "_rc", "_lc"), [*keys, "_lc", "_rc"], rows


# Copies of one row that one task expands before the work is split into chunks.
COPIES_PER_TASK = 1_000_000


def expand_copies(df: DataFrame, count: str, index: str | None = None, per_task: int = COPIES_PER_TASK) -> DataFrame:
    """One row per copy of each row of ``df``, which carries its number of copies in ``count``.

    Rows with at most ``per_task`` copies expand where they are. Larger piles are first cut
    into chunks of ``per_task`` copies, the chunks spread over tasks by a hash of the row and
    chunk number, and each chunk expanded on its own, so a pile of identical rows holding a
    large share of the data never expands in one task. With ``index``, copies are numbered
    1..count in that column. ``count`` is dropped.
    """
    small = df.where(F.col(count) <= F.lit(per_task)).withColumn("_from", F.lit(1)).withColumn("_to", F.col(count))
    chunks = (
        df.where(F.col(count) > F.lit(per_task))
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / F.lit(per_task)))))
        .withColumn("_from", F.col("_chunk") * F.lit(per_task) + F.lit(1))
        .withColumn("_to", F.least(F.col(count), (F.col("_chunk") + 1) * F.lit(per_task)))
        .drop("_chunk")
    )
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in chunks.columns]))
    expanded = small.unionByName(spread).withColumn("_copy", F.explode(F.sequence(F.col("_from"), F.col("_to"))))
    if index:
        expanded = expanded.withColumnRenamed("_copy", index)
    else:
        expanded = expanded.drop("_copy")
    return expanded.drop("_from", "_to", count)
