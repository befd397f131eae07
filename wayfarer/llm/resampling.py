"""Selection of documents by importance resampling with hashed n-gram models.

Two bags of hashed word n-grams are counted, one of target documents (labelled good) and one of
all raw text. A document's importance weight is the ratio of its probabilities under both, and
adding Gumbel noise to the logarithms makes the k largest a sample without replacement in
proportion to the weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wayfarer.llm.corpus import bound_batches, read_table, slices, unused_name
from wayfarer.session import materialize

BUCKETS = 20_000
SEED = 4
# Labelled documents that the target model and the cut are fitted on, at most.
LABELLED = 20_000
# Losing a good document weighs as much as keeping so many bad ones.
GOOD_WEIGHT = 20
# Added to a bucket's count in the target texts and to what all texts let expect there, so that
# only differences of well over so many occurrences tell texts apart.
PRIOR = 50.0
# Scores that the driver holds to find the last one selected.
COLLECTED = 10_000
BINS = 1000


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each text's words and word pairs, and where each text's buckets end.

    Words are lower-cased runs of letters and digits or of other visible characters.
    """
    apart = pc.replace_substring_regex(pc.utf8_lower(texts), r"([^\p{L}\p{N}\s]+)", r" \1 ")
    listed = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(apart))
    words = listed.flatten().dictionary_encode()
    hashes = np.fromiter((zlib.crc32(w.encode()) for w in words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    one = hashes[words.indices.to_numpy()]
    two = one[:-1] * np.uint64(1_000_003) + one[1:]
    bounds = np.asarray(listed.offsets, np.int64)
    ends = bounds[1:] - bounds[0]
    # A pair belongs to its first word; the last word of a text begins none.
    buckets = np.full((len(one), 2), BUCKETS, np.int64)
    buckets[:, 0] = one % np.uint64(BUCKETS)
    buckets[: len(two), 1] = two % np.uint64(BUCKETS)
    buckets[ends[ends > 0] - 1, 1] = BUCKETS
    return buckets.reshape(-1), 2 * ends


def model_ratios(docs: DataFrame, target: str) -> np.ndarray:
    """Per bucket the log-ratio of its probability in target documents to that in all documents."""
    bound_batches()
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            for part in slices(batch.column(0).fill_null("")):
                buckets, ends = ngram_buckets(part)
                wanted = batch.column(1).slice(part.offset - batch.column(0).offset, len(part)).to_numpy(zero_copy_only=False)
                seen[0] += np.bincount(buckets, minlength=BUCKETS + 1)
                seen[1] += np.bincount(buckets[np.repeat(wanted, np.diff(ends, prepend=0))], minlength=BUCKETS + 1)
        used = np.flatnonzero(seen[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0][used]), pa.array(seen[1][used])], names=["bucket", "raw", "wanted"])

    counted = docs.select("text", target).mapInArrow(count, "bucket long, raw long, wanted long")
    rows = counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("wanted").alias("wanted")).collect()  # one row per bucket
    raw, wanted = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for r in rows:
        raw[r.bucket], wanted[r.bucket] = r.raw, r.wanted
    raw[BUCKETS] = wanted[BUCKETS] = 0
    expected = raw * (wanted.sum() / max(1.0, raw.sum()))
    return np.log(wanted + PRIOR) - np.log(expected + PRIOR)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """The logarithm of each text's importance weight; zero for a null or empty one."""

    @arrow_udf("double")
    def weights(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in slices(texts.fill_null("")):
            buckets, ends = ngram_buckets(part)
            sums = np.append(0.0, np.cumsum(ratios[buckets]))[np.append(0, ends)]
            out.append(np.where(pc.equal(pc.binary_length(part), 0).to_numpy(zero_copy_only=False), 0.0, np.diff(sums)))
        return pa.array(np.concatenate(out))

    return weights(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Gumbel noise that is the same for a key in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(scores: DataFrame, score: str, k: int) -> float:
    """The k-th largest score, found by counting ever narrower bins; all data, no sorting."""
    if k < 1:
        return float("inf")
    low, high, left = *scores.agg(F.min(score), F.max(score)).first(), k
    while low < high:
        inside = scores.where(F.col(score).between(low, high))
        width = (high - low) / BINS
        place = F.least(F.lit(BINS - 1), F.floor((F.col(score) - low) / width)) if width else F.lit(0)
        bins = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(score).alias("low"), F.max(score).alias("high")).orderBy(F.desc("bin")).collect()
        for b in bins:
            if b.n >= left:
                break
            left -= b.n
        low, high = b.low, b.high
        if b.n <= COLLECTED:
            values = [r[0] for r in scores.where(F.col(score).between(low, high)).select(score).collect()]
            return sorted(values, reverse=True)[left - 1]
    return low


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that parts good from bad labelled documents at the least cost."""
    if good.all():
        return float("-inf")
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    lost, dropped = np.append(0, np.cumsum(good)), np.append(0, np.cumsum(~good))
    cost = GOOD_WEIGHT * lost / max(1, good.sum()) - dropped / (~good).sum()
    best = int(np.argmin(cost))
    if best == 0:
        return float("-inf")
    # Nearer to the bad side: the models know the labelled good documents a little too well.
    return float("inf") if best == len(weights) else float(0.75 * weights[best - 1] + 0.25 * weights[best])


def resampled(docs: DataFrame, labels: DataFrame, into: str, keep_text: bool = True, seed: int = SEED) -> DataFrame:
    """Add a struct column ``into``: ``log_weight``, ``score`` (with Gumbel noise) and ``kept``.

    The sample is as large as the number of documents whose weight lies beyond the cut that best
    parts the labelled ones; without labels of both kinds all documents are kept. The models and
    the cut see at most ``LABELLED`` labels, those with the smallest hashed ids; the raw model,
    the weights and the selection cover all documents. Equal scores are kept or dropped together.
    """
    good = unused_name("good", docs)
    labelled = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 1).alias(good))
    chosen = F.broadcast(labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    marked = docs.join(chosen, "doc_id", "left")
    target = unused_name("target", marked)
    ratios = model_ratios(marked.withColumn(target, F.coalesce(good, F.lit(False))), target)
    weight = log_weight(F.col("text"), ratios)
    weighed = marked.withColumn(into, F.struct(weight.alias("log_weight")))
    weighed = materialize(weighed if keep_text else weighed.drop("text"))
    # One row for each labelled id, however many documents share it.
    known = weighed.where(F.col(good).isNotNull()).groupBy("doc_id").agg(F.min(f"{into}.log_weight").alias("weight"), F.first(good).alias("good")).toPandas()
    cut = best_cut(known.weight.to_numpy(float), known.good.to_numpy(bool)) if len(known) else float("-inf")
    scored = weighed.withColumn(into, F.col(into).withField("score", F.col(f"{into}.log_weight") + gumbel_noise(F.col("doc_id"), seed)))
    scores = scored.select(F.col(f"{into}.score").alias("score"), F.col(f"{into}.log_weight").alias("weight"))
    last = kth_largest(scores, "score", scores.where(F.col("weight") >= cut).count())
    return scored.withColumn(into, F.col(into).withField("kept", F.col(f"{into}.score") >= last)).select(*docs.columns if keep_text else (c for c in docs.columns if c != "text"), into)


def resampled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its log-weight, its score and whether it is in the sample."""
    return resampled(docs.select("doc_id", "text"), labels, "found", keep_text=False).select("doc_id", "found.*")


def resampled_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all documents towards those labelled good."""
    return resampled_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
