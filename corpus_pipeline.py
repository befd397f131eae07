"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns documents with the same
columns; the last returns the packed pieces. ``run`` writes every stage's result as Parquet to the
shared folder and reads it again, so that a lost executor costs the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.corpus import read_table, unused_name
from wayfarer.llm.credentials import redacted, with_secrets
from wayfarer.llm.divergence import judged
from wayfarer.llm.packing import packed_documents
from wayfarer.llm.resampling import resampled
from wayfarer.llm.simhash import one_of_each
from wayfarer.session import fresh_path


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that importance resampling selects."""
    found = unused_name("found", docs)
    return resampled(docs, read_table(spark, data_dir, "labels"), found).where(F.col(found)["kept"]).select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the simple rules and are like their language."""
    found = unused_name("found", docs)
    return judged(docs, found).where(F.col(found)["kept"]).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets; ``n_chars`` follows the text."""
    base = unused_name("base", docs)
    spans = unused_name("spans", docs)
    clean = with_secrets(docs, base, spans)
    changed = F.size(spans) > 0
    text = redacted(F.col("text"), F.col(spans))
    return clean.withColumn("text", text).withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("secret scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_path(spark, "pipeline", f"stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
