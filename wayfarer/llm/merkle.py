"""Merkle manifests: one digest for a whole table, and a proof for each of its rows.

Rows are leaves of one tree per group (for documents, their language), ordered by a key. Runs of
eight neighbouring nodes become one parent until a single one, the group's root, remains, and the
groups' roots become the table's root in the same way.

A block of 512 aligned leaves keeps each of its levels as one string of hex digests. Fixed-width
substrings of a level are the runs that parents are hashed from, and what stands to either side of
a node within its run are the siblings its proof needs. The blocks' roots recurse as the leaves of
the levels above, so no task holds more than a block, whatever the size of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.corpus import read_table
from wayfarer.session import materialize

ARITY = 8
# Levels within a block, and so the leaves of one.
LEVELS = 3
BLOCK = ARITY**LEVELS
DIGEST = 64
FIELDS = "doc_id", "source", "lang", "n_chars", "text"
# Rows of a table that is sent to every task, at most.
SMALL = 100_000
SIBLINGS = "array<struct<left:string,right:string>>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each value behind its length in bytes, so that no two rows read alike."""
    written = lambda value: F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*(written(f.cast("string")) for f in fields)).cast("binary"), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and the siblings on its way up give."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]).cast("binary"), 256))


def proof_digest(siblings: Column) -> Column:
    """One digest for all siblings of a leaf, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), "").cast("binary"), 256)


def _placed(nodes: DataFrame) -> DataFrame:
    """Add each node's ``position`` in its group by (key, node) and the group's ``size``.

    Sorting splits a large group over many tasks; the counts of a task's groups give the rest.
    """
    order = "group", "key", "node"
    rows = materialize(nodes.repartitionByRange(*order).sortWithinPartitions(*order)).withColumn("at", F.monotonically_increasing_id())
    rows = rows.withColumn("part", F.shiftright("at", 33))
    # One row for each task, and one more where a group begins within a task.
    runs = rows.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    before = F.coalesce(F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = materialize(runs.select("group", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size")))
    runs = F.broadcast(runs) if runs.count() <= SMALL else runs
    return rows.join(runs, ["group", "part"]).select("group", (F.col("at") + F.col("shift")).alias("position"), "size", "node", "own")


def _parents(level: Column) -> Column:
    """The level above one: a digest of every fixed-width run of its string."""
    run = lambda i: F.sha2(F.substring(level, i * (ARITY * DIGEST) + 1, F.lit(ARITY * DIGEST)), 256)
    last = F.floor((F.octet_length(level) - 1) / (ARITY * DIGEST)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), last), run), "").cast("binary")


def _siblings(level: Column, place: Column) -> Column:
    """What stands before and after a node of a level within its run."""
    start = place - place % ARITY
    left = F.substring(level, start * DIGEST + 1, (place - start) * DIGEST)
    right = F.substring(level, (place + 1) * DIGEST + 1, (start + ARITY - 1 - place) * DIGEST)
    return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))


def _grown(nodes: DataFrame, most: int, top: bool = False) -> DataFrame:
    """(group, position, own, siblings, subroot, root) of placed nodes; ``most``: the largest group."""
    none = F.array().cast(SIBLINGS)
    if most <= 1:
        if top:
            return nodes.select("group", "position", "own", none.alias("siblings"), F.col("node").alias("subroot"), F.col("node").alias("root"))
        nodes = materialize(nodes)
        roots = nodes.select(F.lit("").alias("group"), F.col("group").alias("key"), "node", F.struct("group").alias("own"))
        above = _grown(_placed(roots), nodes.count(), top=True).select("own.group", "siblings", "root")
        return nodes.join(above, "group").select("group", "position", "own", "siblings", F.col("node").alias("subroot"), "root")

    rows = F.sort_array(F.collect_list(F.struct("position", "node", "own")))
    blocks = nodes.groupBy("group", F.floor(F.col("position") / BLOCK).alias("block")).agg(rows.alias("rows"), F.max("size").alias("size"))
    blocks = blocks.withColumn("level0", F.array_join(F.col("rows.node"), "").cast("binary"))
    # A small group ends at the level that has one node left.
    for n in range(LEVELS):
        blocks = blocks.withColumn(f"level{n + 1}", F.when(F.col("size") > ARITY**n, _parents(F.col(f"level{n}"))))
    highest = F.coalesce(*(F.col(f"level{n}") for n in range(LEVELS, -1, -1))).cast("string")
    blocks = materialize(blocks.withColumn("node", highest))
    upper = blocks.select("group", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), "node", F.lit(0).alias("own"))
    above = _grown(upper, -(-most // BLOCK), top).select("group", F.col("position").alias("block"), "siblings", "subroot", "root")

    def proven(row: Column, place: Column) -> Column:
        levels = [F.when(F.col(f"level{n + 1}").isNotNull(), _siblings(F.col(f"level{n}"), F.floor(place / ARITY**n).cast("int"))) for n in range(LEVELS)]
        own = F.filter(F.array(*levels), lambda s: s.isNotNull())
        return F.struct(row["position"].alias("position"), row["own"].alias("own"), F.concat(own, F.col("siblings")).alias("siblings"))

    joined = blocks.join(above, ["group", "block"]).select("group", "subroot", "root", F.inline(F.transform("rows", proven)))
    return joined.select("group", "position", "own", "siblings", "subroot", "root")


def with_proofs(table: DataFrame, leaf: str, group: str, key: str) -> DataFrame:
    """The table with each row's ``siblings`` in the tree of the column ``leaf``, its group's
    ``subroot`` and the table's ``root``.

    A null group is one like any other and comes first. Rows of one key follow by their leaves, so
    repeated rows are leaves of their own and the root doesn't depend on how the table is split.
    Columns that have the names of the new ones are replaced.
    """
    kept = table.drop("siblings", "subroot", "root")
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    own = F.struct(*(F.col(f"`{c}`") for c in kept.columns))
    nodes = _placed(kept.select(named.alias("group"), F.col(key).alias("key"), F.col(leaf).alias("node"), own.alias("own")))
    most = nodes.agg(F.max("size")).first()[0] or 0
    return _grown(nodes, most).select("own.*", "siblings", "subroot", "root")


def verified_manifest(docs: DataFrame, received: Column) -> DataFrame:
    """The manifest of documents, and whether each text as ``received`` still belongs to it.

    Proofs are those of the documents as given. ``folded_root`` is the root that a document's
    received text leads to; it equals ``root`` unless the text was changed on the way.
    """
    leaf = lambda text: leaf_digest(*(text if name == "text" else F.col(name) for name in FIELDS))
    rows = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), leaf(received).alias("received"))
    proven = with_proofs(rows.withColumn("received", F.when(F.col("received") != F.col("leaf"), F.col("received"))), "leaf", "lang", "doc_id")
    root = folded(F.coalesce("received", "leaf"), F.col("siblings"))
    found = proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("siblings")).alias("proof_sha256"), root.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def partly_lowered(docs: DataFrame) -> Column:
    """The texts with capital letters lost in about every third document, as a careless copy would."""
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return F.when(hit, F.translate("text", UPPER, UPPER.lower())).otherwise(F.col("text"))


def verified_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, tested with texts of which every third lost its capitals."""
    docs = read_table(spark, data_dir, "documents")
    return verified_manifest(docs, partly_lowered(docs))
