"""Repeatable row samples that do not depend on how the input is split or ordered.

``DataFrame.sample`` draws from a per-partition generator, so the same seed picks other
rows once the input is partitioned differently. Here every row draws its own number from a
hash of ``(seed, row values, copy number)``: identical rows are first counted, then each
copy is numbered 1..n, so repeats are sampled independently yet the outcome depends only on
the multiset of rows and the seed. Counting copies is a partial aggregation, so a pile of
identical rows is reduced on the map side before it is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.skew import expand_copies

MANTISSA = (1 << 53) - 1
# Beyond this, exp(-mean) has too few digits to start the distribution from.
MAX_MEAN = 700


def keyed_uniform(seed: int, *cols) -> Column:
    """A number in [0, 1) fixed by ``seed`` and the values of ``cols``."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (h.bitwiseAND(F.lit(MANTISSA))).cast("double") / F.lit(float(1 << 53))


def _numbered_copies(df: DataFrame) -> DataFrame:
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return expand_copies(counted, "_n", index="_copy")


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row, each repeat on its own, with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if fraction == 1.0:
        return df
    cols = df.columns
    copies = _numbered_copies(df)
    return copies.where(keyed_uniform(seed, *cols, "_copy") < F.lit(float(fraction))).select(*cols)


def poisson_thresholds(mean: float, tail: float = 1e-15) -> list[float]:
    """Cumulative probabilities P(K <= k) of a Poisson(``mean``) for k = 0, 1, ...,
    until the remaining tail is below ``tail``."""
    if mean > MAX_MEAN:
        raise ValueError(f"a row can be drawn {MAX_MEAN} times on average at most")
    out, term, total, k = [], math.exp(-mean), 0.0, 0
    while True:
        total += term
        out.append(total)
        if 1.0 - total < tail or k > mean and term < tail:
            return out
        k += 1
        term *= mean / k


def poisson_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample with replacement: each row, each repeat on its own, appears ``k`` times with
    ``k`` drawn from a Poisson distribution of mean ``fraction`` by inverting its CDF."""
    if fraction < 0:
        raise ValueError("fraction must not be negative")
    cols = df.columns
    copies = _numbered_copies(df).withColumn("_u", keyed_uniform(seed, *cols, "_copy"))
    k = sum((F.col("_u") >= F.lit(t)).cast("int") for t in poisson_thresholds(fraction))
    return (
        copies.withColumn("_k", k)
        .where(F.col("_k") > 0)
        .withColumn("_rep", F.explode(F.sequence(F.lit(1), F.col("_k"))))
        .select(*cols)
    )
