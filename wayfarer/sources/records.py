"""CSV records that hold line breaks, read from files that stay split over tasks.

A line break belongs to a record if it stands inside quotes, that is after an odd number of them.
Counting the quotes of every split of a file tells for each whether it begins inside quotes. With
that, every task puts its own lines together, and only the few records that lie across a border
between splits are gathered from their parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.session import materialize

# Bytes of one record, at most. A file with a stray quote would otherwise become a single one.
LONGEST_RECORD = 100_000_000
PARTS = "value string, file string, start long, part int"


class Assembler:
    """Joins the lines of one split after the other into records.

    ``part`` is null for a record that lies wholly in its split, 0 for what continues one of an
    earlier split, and 1 for the beginning of one that the next split continues.
    """

    def __init__(self, longest: int = LONGEST_RECORD):
        self.longest = longest
        self.split: tuple[str, int] | None = None
        self.waiting: list[str] = []  # lines of a record whose end isn't read yet
        self.size = 0
        self.quoted = self.continues = False

    def begin(self, split: tuple[str, int] | None, quoted: bool) -> Iterator[pa.RecordBatch]:
        """Go on to another split and hand over what the last one left open."""
        if self.waiting:
            yield self.batch(pa.array(["\n".join(self.waiting)], pa.string()), 0 if self.continues else 1)
        self.split, self.quoted, self.continues, self.waiting, self.size = split, quoted, quoted, [], 0

    def add(self, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        odd = pc.bit_wise_and(pc.count_substring(lines, '"'), 1).to_numpy(zero_copy_only=False)
        quoted = (np.cumsum(odd) + self.quoted) % 2 == 1
        ends = np.flatnonzero(~quoted)
        self.quoted = bool(quoted[-1])
        if len(ends):
            first, rest = int(ends[0]) + 1, int(ends[-1]) + 1
            opening = "\n".join([*self.waiting, *lines.slice(0, first).to_pylist()])
            yield self.batch(pa.array([opening], pa.string()), 0 if self.continues else None)
            self.continues, self.waiting, self.size = False, [], 0
            if len(ends) > 1:
                offsets = pa.array(np.append(first, ends[1:] + 1) - first, pa.int32())
                yield self.batch(pc.binary_join(pa.ListArray.from_arrays(offsets, lines.slice(first, rest - first)), "\n"), None)
            lines = lines.slice(rest)
        self.waiting += lines.to_pylist()
        self.size += pc.sum(pc.binary_length(lines)).as_py() or 0
        if self.size > self.longest:
            raise ValueError(f"a quote in {self.split[0]}, read from byte {self.split[1]}, isn't closed within {self.longest} bytes")

    def batch(self, records: pa.Array, part: int | None) -> pa.RecordBatch:
        same = [pa.repeat(pa.scalar(v, t), len(records)) for v, t in zip((*self.split, part), (pa.string(), pa.int64(), pa.int32()))]
        return pa.RecordBatch.from_arrays([records, *same], names=["value", "file", "start", "part"])


def _assembled(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    state = Assembler(longest)
    for batch in batches:
        if not batch.num_rows:
            continue
        lines, file, start, quoted = batch.columns
        coded = file.dictionary_encode()
        places, starts = coded.indices.to_numpy(), start.to_numpy()
        borders = np.flatnonzero((np.diff(places) != 0) | (np.diff(starts) != 0)) + 1
        for at, end in zip([0, *borders.tolist()], [*borders.tolist(), batch.num_rows]):
            split = coded.dictionary[int(places[at])].as_py(), int(starts[at])
            if split != state.split:
                yield from state.begin(split, quoted[at].as_py())
            yield from state.add(lines.slice(at, end - at))
    yield from state.begin(None, False)


def read_records(spark: SparkSession, path: str, longest: int = LONGEST_RECORD) -> DataFrame:
    """The records of the CSV files at ``path``, one per row, as text in the column ``value``.

    Quotes are taken to come in pairs. A quote that is never closed makes the rest of its file one
    record; that is an error as soon as the record exceeds ``longest`` bytes.
    """
    at = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    lines = spark.read.option("lineSep", "\n").text(path).select("value", *at)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    splits = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    torn = materialize(splits.withColumn("before", before).where("before % 2 = 1").select("file", "start", F.lit(True).alias("quoted")))
    assembled = lambda marked: marked.select("value", "file", "start", F.coalesce("quoted", F.lit(False)).alias("quoted")).mapInArrow(lambda batches: _assembled(batches, longest), PARTS)
    if torn.isEmpty():
        return assembled(lines.withColumn("quoted", F.lit(False))).select("value")

    # At most one short row for each split of a file: small beside the data, and broadcast so that
    # lines stay in their order.
    marked = lines.join(F.broadcast(torn), ["file", "start"], "left")
    parts = assembled(marked)
    number = F.sum("part").over(Window.partitionBy("file").orderBy("start", "part"))
    crossing = parts.where("part IS NOT NULL").withColumn("number", number).groupBy("file", "number")
    joined = crossing.agg(F.sort_array(F.collect_list(F.struct("start", "part", "value"))).alias("parts"))
    return parts.where("part IS NULL").select("value").union(joined.select(F.array_join("parts.value", "\n")))
