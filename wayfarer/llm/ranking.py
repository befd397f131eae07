"""Ranked lexical search of a query set in all documents, with equal documents scored once.

Of a document only its length and the terms that some query holds decide its scores. Documents are
therefore cut down to the queries' vocabulary, and those with the same term frequencies and length
norm form a class: found by a hash, told apart by the values themselves. Each class is scored once,
for all queries together, as a product of matrices. A class's documents then follow by ascending id.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.corpus import bound_batches, read_table, slices
from wayfarer.session import materialize

NEAREST = 20
# Terms are runs of ASCII letters and digits and of all other characters, A-Z in lower case. In
# UTF-8 that is decided byte by byte; everything else becomes a space.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
# Cells of the largest matrix that a task holds.
CELLS = 4_000_000
QUERIES_AT_A_TIME = 500
# Up to here doubles hold every whole number, so that sums of them are exact.
EXACT = 1 << 53
LAST = np.iinfo(np.int64).max


def split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The terms of all texts one after the other, empty ones among them, and where each text's end."""
    spaced = pa.array([t.translate(TERM_BYTES) for t in texts.cast(pa.binary()).to_pylist()], pa.binary()).cast(pa.string())
    listed = pc.ascii_split_whitespace(spaced)
    bounds = np.asarray(listed.offsets, np.int64)
    return listed.flatten().dictionary_encode(), bounds[1:] - bounds[0]


def bags(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each text's number of terms and its bag: pairs of a place in the vocabulary and how often
    that term occurs, in ascending order, packed as 32-bit integers."""
    terms, ends = split_terms(texts)
    names = terms.dictionary
    known = pc.fill_null(pc.index_in(names, vocabulary), -1).to_numpy()
    filled = pc.not_equal(names, "").to_numpy(zero_copy_only=False)
    at = terms.indices.to_numpy()
    sizes = np.diff(np.append(0, np.cumsum(filled[at]))[np.append(0, ends)])
    places = known[at].astype(np.int64)
    rows = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    keys, counts = np.unique(rows[places >= 0] * len(vocabulary) + places[places >= 0], return_counts=True)
    pairs = np.column_stack((keys % max(1, len(vocabulary)), counts)).astype("<i4")
    offsets = 8 * np.searchsorted(keys, np.arange(len(texts) + 1) * len(vocabulary))
    return sizes, pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(pairs))])


def unpacked(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the vocabulary and frequency of each pair in packed bags."""
    sizes = pc.binary_length(packed).to_numpy() // 8
    pairs = np.frombuffer(b"".join(packed.to_pylist()), "<i4").reshape(-1, 2)
    return np.repeat(np.arange(len(packed)), sizes), pairs[:, 0], pairs[:, 1].astype(np.int64)


def with_bags(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Each document's number of terms ``n`` and its ``bag``. A null text has none."""
    bound_batches()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch.column(1).fill_null("")):
                sizes, packed = bags(part, vocabulary)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(part)), pa.array(sizes), packed], names=["doc_id", "n", "bag"])
                done += len(part)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, n long, bag binary")


def document_frequencies(counted: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(terms, np.int64)
        for batch in batches:
            seen += np.bincount(unpacked(batch.column(0))[1], minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(seen)), pa.array(seen[seen > 0])], names=["term", "docs"])

    out = np.zeros(terms, np.int64)
    for row in counted.select("bag").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        out[row.term] = row.docs
    return out


def document_classes(counted: DataFrame, documents: int, length: int, members: int) -> DataFrame:
    """Documents that score alike, as (bag, m, doc_ids): the ``members`` smallest ids, in order."""
    norm = F.expr(f"75 + (25 * n * {documents}L) div {max(1, length)}L").alias("m")
    marked = counted.where(F.octet_length("bag") > 0).select("doc_id", "bag", norm).withColumn("hash", F.xxhash64("m", "bag"))
    alike = ["hash", "m", "bag"]
    place = F.row_number().over(Window.partitionBy(*alike).orderBy(F.col("doc_id").asc_nulls_last()))
    first = marked.withColumn("place", place).where(F.col("place") <= members)
    ids = F.transform(F.sort_array(F.collect_list(F.struct("place", "doc_id"))), lambda x: x["doc_id"])
    return first.groupBy(*alike).agg(ids.alias("doc_ids")).select("bag", "m", "doc_ids")


class Best:
    """The best classes so far for each query of a block, by score and then by first document."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.scores, self.firsts, self.classes = (np.full((0, queries), 0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, firsts: np.ndarray, classes: np.ndarray) -> None:
        wide = lambda column: np.broadcast_to(column[:, None], scores.shape)
        scores, firsts, classes = (np.concatenate(x) for x in ((self.scores, scores), (self.firsts, wide(firsts)), (self.classes, wide(classes))))
        order = np.lexsort((firsts, -scores), axis=0)[: self.most]
        self.scores, self.firsts, self.classes = (np.take_along_axis(x, order, axis=0) for x in (scores, firsts, classes))


def ranked(docs: DataFrame, items: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """The highest-scoring documents of each item: (item_id, rank, doc_id, score).

    Only scores above 0 count, and equal ones go to the smaller ``doc_id``, null last. Every row of
    ``docs`` is a document of its own. Repeated items count once; items that share an id but not
    their text are ranked each for itself. ``items`` is a query set that the driver and every task
    hold whole; documents are only ever seen in batches.
    """
    asked = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct().orderBy("item_id", "text").toArrow().combine_chunks()
    names = asked["item_id"].combine_chunks()
    words, ends = split_terms(asked["text"].combine_chunks())
    vocabulary = words.dictionary.filter(pc.not_equal(words.dictionary, "")).sort()
    places = pc.fill_null(pc.index_in(words.dictionary_decode(), vocabulary), -1).to_numpy()
    asking = np.repeat(np.arange(len(asked)), np.diff(ends, prepend=0))[places >= 0]
    places = places[places >= 0]
    counted = materialize(with_bags(docs, vocabulary))
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = document_frequencies(counted, len(vocabulary))
    weights = np.array([int(1000 * log((2 * documents + 2) / (2 * df + 1))) for df in frequencies.tolist()], np.int64)
    longest = int(np.bincount(asking, minlength=1).max())
    kind = np.float64 if longest * int(weights.max(initial=0)) * 1_000_000 < EXACT else np.int64

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [(at, min(len(names), at + QUERIES_AT_A_TIME)) for at in range(0, len(names), QUERIES_AT_A_TIME)]
        best = [Best(end - at, nearest) for at, end in blocks]
        wanted = []
        for at, end in blocks:
            inside = (asking >= at) & (asking < end)
            matrix = np.zeros((len(vocabulary), end - at), kind)
            np.add.at(matrix, (places[inside], asking[inside] - at), 1)
            wanted.append(matrix)
        members: dict[int, list] = {}
        seen, rows = 0, max(1, CELLS // max(1, len(vocabulary)))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                row, place, tf = unpacked(part.column(0))
                m = part.column(1).to_numpy()[row]
                values = np.zeros((len(part), len(vocabulary)), kind)
                values[row, place] = weights[place] * (1_000_000_000 * tf // (1000 * tf + 12 * m))
                ids = part.column(2).to_pylist()
                firsts = np.array([LAST if x[0] is None else x[0] for x in ids], np.int64)
                numbers = np.arange(seen, seen + len(part))
                for so_far, matrix in zip(best, wanted):
                    so_far.add((values @ matrix).astype(np.int64), firsts, numbers)
                members.update(zip(numbers.tolist(), ids))
                members = {n: members[n] for n in np.unique(np.concatenate([b.classes.reshape(-1) for b in best])).tolist()}
                seen += len(part)
        for (at, _), found in zip(blocks, best):
            _, query = np.nonzero(found.scores > 0)
            number, points = found.classes[found.scores > 0], found.scores[found.scores > 0]
            ids = pa.array([members[n] for n in number.tolist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(query + at), names.take(pa.array(query + at)), ids, pa.array(points)], names=["item", "item_id", "doc_ids", "score"])

    item_type = items.schema["item_id"].dataType.simpleString()
    found = document_classes(counted, documents, length, nearest).mapInArrow(score, f"item long, item_id {item_type}, doc_ids array<long>, score long")
    each = found.select("item", "item_id", "score", F.explode("doc_ids").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    return each.withColumn("rank", rank).where(F.col("rank") <= nearest).select("item_id", "rank", "doc_id", "score")


def ranked_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
