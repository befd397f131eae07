"""Rendering of logged conversations as training text, each conversation once.

Chat logs are often cumulative: every request logs the whole conversation so far, so most entries
are prefixes of later ones. A rolling hash over the turns gives every prefix of every conversation
a number; a conversation whose last hash is also an inner hash of another one is contained in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.corpus import read_table
from wayfarer.session import materialize

TURN_START, ROLE_END, TURN_END = "<|turn|>", "\n", "<|end|>\n"


def _fingerprint(*parts: Column) -> Column:
    """128 bits of hash as two longs: the second hashes the same values behind a constant."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit("second"), *parts).alias("b"))


def named_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its ``conversation``, a struct that is never null, and hashes of what was said.

    A null role or text is empty. A row without a conversation id is a conversation of its own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), _fingerprint(role, text).alias("said"))
    alone = F.when(F.col("conv_id").isNull(), F.struct("turn", "said"))
    return rows.select(F.struct("conv_id", alone.alias("alone")).alias("conversation"), "turn", "role", "said", "text")


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's place and the rolling hash of its conversation up to and with it.

    A turn's hash covers its place, role and text, and the exclusive or of those so far is the
    prefix's hash. Repeated rows count once; turns of one number follow by role and text.
    """
    rows = named_turns(turns).drop("text").distinct()
    conversation = Window.partitionBy("conversation")
    ordered = conversation.orderBy(F.col("turn").asc_nulls_first(), "role", "said")
    placed = rows.withColumn("place", F.row_number().over(ordered)).withColumn("hash", _fingerprint(F.col("place"), F.col("said")))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    prefix = F.struct(F.bit_xor("hash.a").over(so_far).alias("a"), F.bit_xor("hash.b").over(so_far).alias("b"))
    return placed.select("conversation", "place", prefix.alias("prefix"), F.count("*").over(conversation).alias("n_turns"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that are no beginning of another, as (conversation, n_turns, n_logged).

    Of equal conversations the one with the smallest id stays; ``n_logged`` counts them. The prefixes
    are stored once, as they are read both for whole conversations and for beginnings.
    """
    prefixes = materialize(turn_prefixes(turns))
    whole = prefixes.where("place = n_turns").groupBy("prefix", "n_turns")
    first = F.min(F.struct(F.col("conversation.conv_id").isNull(), "conversation"))["conversation"]
    distinct = whole.agg(first.alias("conversation"), F.count("*").alias("n_logged"))
    inner = prefixes.where("place < n_turns").select("prefix", F.col("place").cast("long").alias("n_turns")).distinct()
    return distinct.join(inner, ["prefix", "n_turns"], "left_anti").select("conversation", "n_turns", "n_logged")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One training text per maximal conversation: (conv_id, n_turns, n_logged, text).

    See ``named_turns`` and ``turn_prefixes`` for nulls and repeated rows. The join with the maximal
    conversations brings their turns together, so the texts are shuffled once.
    """
    said = named_turns(turns).select("conversation", F.struct("turn", "role", "said", "text").alias("row"))
    found = said.join(maximal_conversations(turns), "conversation")
    whole = found.groupBy("conversation", "n_turns", "n_logged").agg(F.sort_array(F.collect_set("row")).alias("rows"))
    lines = F.transform("rows", lambda r: F.concat(F.lit(TURN_START), r.role, F.lit(ROLE_END), r.text, F.lit(TURN_END)))
    return whole.select("conversation.conv_id", "n_turns", "n_logged", F.array_join(lines, "").alias("text"))


def render_conversations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all logged conversations that no other one continues."""
    return render_conversations(read_table(spark, data_dir, "conversations"))
