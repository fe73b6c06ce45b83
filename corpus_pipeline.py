"""Turn raw documents into packed training sequences.

Each stage is a function of (spark, docs, folder): the documents that the stage before it kept,
and the folder with the tables. Its result is written as Parquet and read again as the next
stage's documents. All but the last return the documents' own columns. Rows without an id stay in
every stage, since nothing can refer to them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact, near, packing, private, queries, toxicity
from tessera.session import checkpoint_dir, own_stages


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't among the rejected ones."""
    ids = rejected.select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(ids, F.col("doc_id") == F.col("_rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity model doesn't reject; it learns from the labelled ones."""
    model = queries.toxicity_model(spark, folder, docs, held_out=None)
    return _without(docs, toxicity.score(docs, model).where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return _without(docs, exact.groups(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every class of near duplicates."""
    return _without(docs, near.classes(docs).where("doc_id != class_id"))


def hide_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    hidden = private.pseudonymize(docs, queries.EXAMPLE_KEY).drop("n_private")
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return queries.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", hide_private),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the last one's stored result."""
    base = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        with own_stages():
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
