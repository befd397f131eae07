"""A uniform shuffle of a table into shards of exact sizes.

How many rows each partition sends to each shard follows the multivariate hypergeometric
distribution, as if all rows had been shuffled in one place. With that communication matrix drawn
first, every partition deals out its own rows at random and each shard still gets its exact size;
a second random permutation inside the shards makes every order of all rows equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from wayfarer.llm.corpus import read_table, unused_name
from wayfarer.session import materialize

SHARDS = 8
SEED = 20
# Rows that are put in order together in the second step, on average.
ROWS_PER_RUN = 10_000


def successes(draw: np.random.Generator, good: int, bad: int, size: int) -> int:
    """A hypergeometric draw: good ones among ``size`` taken without replacement.

    The probabilities around the mean follow from the ratio of neighbouring ones, which stays
    exact for totals beyond the limit of numpy's own generator.
    """
    low, high = max(0, size - bad), min(size, good)
    mean, reach = size * good / max(1, good + bad), 40 + 10 * size**0.5
    low, high = max(low, int(mean - reach)), min(high, int(mean + reach))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (size - k)) - np.log((k + 1) * (bad - size + k + 1))
    weights = np.concatenate(([0.0], np.cumsum(steps)))
    chances = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(chances, draw.random() * chances[-1], "right"))


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard, for shard sizes that are at most one apart."""
    draw = np.random.default_rng(seed)
    left = [sum(rows) // shards + (s < sum(rows) % shards) for s in range(shards)]
    matrix = np.zeros((len(rows), shards), np.int64)
    for partition, size in enumerate(rows):
        rest = sum(left)
        for shard in range(shards):
            rest -= left[shard]
            sent = successes(draw, left[shard], rest, size)
            matrix[partition, shard] = sent
            left[shard] -= sent
            size -= sent
    return matrix


def shuffle_into_shards(table: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The table's rows with ``shard`` (int) and ``slot`` (long), a place in a uniform shuffle.

    Shard sizes are at most one apart, and the slots of a shard run from 0 without gaps. Repeated
    rows and nulls are rows like any other. Columns of the same names are replaced. The rows are
    stored first, so that a lost executor's tasks see the same partitions again; the driver holds
    one number per partition and shard.
    """
    rows = materialize(table.drop("shard", "slot"))
    counts = {r.partition: r["count"] for r in rows.groupBy(F.spark_partition_id().alias("partition")).count().collect()}
    partitions = sorted(counts)
    matrix = dict(zip(partitions, communication_matrix([counts[p] for p in partitions], shards, seed)))
    runs = sum(counts.values()) // shards // ROWS_PER_RUN + 1
    run, order = unused_name("run", rows), unused_name("order", rows)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, at = TaskContext.get().partitionId(), 0
        if partition not in matrix:
            return
        draw = np.random.default_rng([seed, partition])
        targets = draw.permutation(np.repeat(np.arange(shards, dtype=np.int32), matrix[partition]))
        for batch in batches:
            n = batch.num_rows
            extra = targets[at : at + n], draw.integers(0, runs, n), draw.integers(0, 1 << 62, n)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, extra)], names=[*batch.schema.names, "shard", run, order])
            at += n

    schema = StructType([*rows.schema]).add("shard", IntegerType()).add(run, LongType()).add(order, LongType())
    dealt = rows.mapInArrow(deal, schema)
    before = F.sum("count").over(Window.partitionBy("shard").orderBy(run).rowsBetween(Window.unboundedPreceding, -1))
    first = unused_name("first", rows)
    firsts = dealt.groupBy("shard", run).count().select("shard", run, F.coalesce(before, F.lit(0)).alias(first))
    place = F.row_number().over(Window.partitionBy("shard", run).orderBy(order))
    return dealt.join(firsts, ["shard", run]).select(*rows.columns, "shard", (F.col(first) + place - 1).alias("slot"))


def sharded_documents(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Where each document goes, with its size in bytes (one for its end included) and checksum.

    The law of this sharding is ``rows``: counts are at most one apart. A null text is empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    sizes = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(sizes, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def sharded_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards."""
    return sharded_documents(read_table(spark, data_dir, "documents"))
