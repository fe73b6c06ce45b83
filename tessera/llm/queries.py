"""Ready-to-run jobs over a folder with the tables ``documents`` and ``labels``.

Each function takes the session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    exact,
    language,
    mixing,
    near,
    packing,
    pieces,
    private,
    quality,
    repeats,
    search,
    shards,
    toxicity,
    whitening,
)
from tessera.llm.frames import fold

SAMPLE_ROWS = 20_000
QUALITY_ROWS = 8_000
#: Pseudonyms under a published key can be undone by anyone. Pass a key of your own for real data.
EXAMPLE_KEY = b"example key, set your own"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that TOKENIZER_DIR names, read on the driver."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame, held_out: int | None = 2) -> toxicity.ToxicityModel:
    """Learn from labelled documents, but for the quarter whose fold is ``held_out``."""
    labels = table(spark, folder, "labels")
    if held_out is not None:
        labels = labels.where(fold("doc_id", 4) != held_out)
    return toxicity.fit(quality.sample(docs, labels, "text", "doc_id", "toxic", SAMPLE_ROWS))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned without the held-out quarter."""
    docs = table(spark, folder, "documents")
    scored = toxicity.score(docs, toxicity_model(spark, folder, docs))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    docs = table(spark, folder, "documents")
    return pieces.digest(pieces.encode(docs, tokenizer_file("piece_bpe_32k.model")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs = table(spark, folder, "documents")
    labelled = quality.sample(docs, table(spark, folder, "labels"), "text", "doc_id", "quality", QUALITY_ROWS)
    return quality.score(docs, quality.fit(labelled))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned without the held-out third."""
    docs = table(spark, folder, "documents")
    model = language.fit(docs.where(fold("doc_id", 3) != 1))
    return language.predict(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact.groups(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 4096 tokens."""
    return packed(table(spark, folder, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Pieces of documents, with a checksum of their tokens, in sequences of at most 4096."""
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    return packing.pack(packing.pieces(docs, tokenizer, with_ids=False))


def near_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near.classes(table(spark, folder, "documents"))


def pseudonyms(spark: SparkSession, folder: str, key: bytes = EXAMPLE_KEY) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return private.pseudonymize(table(spark, folder, "documents").select("doc_id", "text"), key)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the passages that occur elsewhere."""
    kept = repeats.remove(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, learned without the held-out tenth."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", (fold("doc_id", 10) != 0).alias("train"))
    return mixing.score(docs, language.fit(docs.where("train"))).withColumn("held_out", fold("doc_id", 10) == 0)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in eight shards that hold equally many, in random order."""
    placed = shards.shuffle(table(spark, folder, "documents").select("doc_id", "text"), 8)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row for each."""
    rows = table(spark, folder, "embeddings")
    model = whitening.fit(rows)
    error = whitening.identity_error(rows, model)
    spread = whitening.whiten(rows, model).select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened"))
    shares = [] if model is None else [float(v / model.trace) for v in model.variances[:32]]
    return spread.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows if model else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find leaked test questions."""
    return search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 10)
