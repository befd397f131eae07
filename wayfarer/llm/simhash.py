"""Near-duplicate search on SimHash fingerprints with an inverted index of their bytes.

Two 64-bit fingerprints that differ in at most two bits agree in at least six of their eight
bytes. Posting lists of single bytes would each hold a 256th of the corpus, so the index is keyed
by the bytes of four positions at once: of the four pairs of neighbouring bytes at least two agree,
and each of the six ways to choose two has its own lists. Pairs that meet there are kept if they
share the guaranteed number of positional bytes, a cheap test that rules out most, and then verified
bit by bit, which alone decides.

Lists of many close fingerprints (thousands of slightly edited copies) would yield a quadratic
number of pairs. Their members meet at shared midpoints instead: fingerprints within two bits of
each other both reach one value by changing at most one bit, and all that reach it are within two
bits of each other. Each is linked to the smallest there, which keeps every connection.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wayfarer.llm.components import component_roots
from wayfarer.llm.corpus import bound_batches, read_table, unused_name
from wayfarer.session import materialize

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 2
# Positional bytes that fingerprints within MAX_BITS bits share at least.
SHARED_BYTES = 8 - MAX_BITS
# Posting lists with more distinct fingerprints than this are linked at midpoints.
CROWDED = 32
# Shingles whose bits are counted at a time.
BLOCK = 1 << 16
#: Masks over two of the four byte pairs.
INDEX_MASKS = [0xFFFF << 16 * a | 0xFFFF << 16 * b for a, b in combinations(range(4), 2)]


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text: bit by bit the majority of its word shingles' XXH64 hashes.

    Only A-Z are lower-cased and only ASCII white space parts words. Repeated shingles count each
    time, a shorter text is one shingle, and a text without words has the fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    take = min(shingle_words, len(words))
    n = len(words) - take + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        spans = map(slice, starts[at : min(n, at + BLOCK)].tolist(), (ends[at + take - 1 : min(n, at + BLOCK) + take - 1] - 1).tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of a text column as a signed long with the same bits."""
    bound_batches()
    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprints(text)


def hex_digits(bits: Column) -> Column:
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_links(prints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints, given as (bits, node): enough of those within
    ``MAX_BITS`` bits to connect all of them, as pairs (a, b) of nodes."""
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("way"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("shared")) for i, m in enumerate(INDEX_MASKS))))
    postings = prints.select("bits", "node", keys.alias("key")).select("bits", "node", "key.way", "key.shared")
    lists = postings.groupBy("way", "shared").agg(F.count("*").alias("size")).where("size > 1")
    postings = materialize(postings.join(lists, ["way", "shared"]))

    few = postings.where(F.col("size") <= CROWDED)
    other = few.select("way", "shared", F.col("bits").alias("other_bits"), F.col("node").alias("other"))
    differing = F.col("bits").bitwiseXOR(F.col("other_bits"))
    matches = sum((F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8))
    pairs = few.join(other, ["way", "shared"]).where(F.col("node") < F.col("other")).where(matches >= SHARED_BYTES).where(F.bit_count(differing) <= MAX_BITS)

    # A change within the bytes that a list shares would leave it, so only the others vary.
    many = postings.where(F.col("size") > CROWDED)
    free = [F.array(*(F.lit(_signed(1 << i)) for i in range(64) if not m >> i & 1), F.lit(0).cast("long")) for m in INDEX_MASKS]
    flips = F.element_at(F.array(*free), F.col("way") + 1)
    met = many.select("way", "bits", "node", F.explode(flips).alias("flip")).select("way", "node", F.col("bits").bitwiseXOR(F.col("flip")).alias("midpoint"))
    smallest = met.groupBy("way", "midpoint").agg(F.min("node").alias("other"), F.count("*").alias("size")).where("size > 1")
    stars = met.join(smallest, ["way", "midpoint"]).where("node != other")
    return pairs.select(F.col("node").alias("a"), F.col("other").alias("b")).union(stars.select("node", "other")).distinct()


def print_components(prints: DataFrame) -> DataFrame:
    """The component of each distinct fingerprint, given as (bits, node): the smallest node in it."""
    prints = materialize(prints)
    roots = component_roots(close_links(prints))
    return prints.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's fingerprint and component: the smallest key that a chain of fingerprints
    within two bits of each other reaches from it, its own included.

    Null and empty texts have the fingerprint zero and are linked like any other. Equal
    fingerprints are searched once, however many documents have them.
    """
    marked = materialize(docs.select(F.col(key), fingerprint(F.col("text"), shingle_words).alias("bits")))
    components = print_components(marked.groupBy("bits").agg(F.min(key).alias("node")))
    return marked.join(components, "bits").select(key, hex_digits(F.col("bits")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with one of each near-duplicate group, the one with the smallest ``doc_id``.

    Rows that share an id but not their text are documents of their own, each judged by its own
    group. Those without an id come last in theirs. Of rows with the same id and text one stays.
    """
    digest, name = unused_name("digest", docs), unused_name("name", docs)
    marked = docs.select(fingerprint(F.col("text")).alias("bits"), F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text").alias("digest")).alias("name"))
    # One row for each fingerprint, so that the size of a group of copies doesn't matter.
    first = materialize(marked.groupBy("bits").agg(F.min("name").alias("name")))
    components = print_components(first.select("bits", F.col("bits").alias("node")))
    kept = first.join(components, "bits").groupBy("component_id").agg(F.min("name").alias(name)).select(name)
    known = docs.withColumn(digest, F.xxhash64("text"))
    found = known.join(kept, F.col("doc_id").eqNullSafe(F.col(name)["doc_id"]) & (F.col(digest) == F.col(name)["digest"]))
    return found.dropDuplicates(["doc_id", digest]).select(docs.columns)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
