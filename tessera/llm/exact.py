"""Exact duplicates by a tree of merges over sorted runs of digests.

Each task turns its rows into a run of (digest, smallest id, rows), sorted by digest. The
partitions then exchange runs in rounds, as in a binomial tree with ``fan_in`` partners a
round: in each round a partition gives away all but its own share of the digest range, and
merges the runs that it receives. After the last round every partition holds one share of the
range, complete. A digest that many rows have is one entry in every run it is in, so a text
that makes up a third of the corpus never gathers anywhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import narrow
from tessera.session import materialize

BLANKS = r"[\x20\x09-\x0D]+"
HOT_SHARE = 1000


def digests(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, digest): SHA-256 of each text with every run of blanks as one space; null is empty."""
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANKS, " ")
    return narrow(df, key, text).select(F.col(key), F.unhex(F.sha2(plain, 256)).alias("digest"))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted runs: rows of one digest become one, with the smallest id and all rows counted."""
    held = None
    for batch in batches:
        batch = pa.RecordBatch.from_arrays(batch.columns, ["digest", "keep_id", "n"])
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not rows.num_rows:
            continue
        digest = np.frombuffer(b"".join(rows["digest"].to_pylist()), np.uint64).reshape(-1, 4)
        new = np.append(True, (digest[1:] != digest[:-1]).any(1))
        starts = np.flatnonzero(new)
        # Ids are sorted within a digest with nulls last, so a run's first is its smallest.
        out = pa.table({
            "digest": rows["digest"].take(starts), "keep_id": rows["keep_id"].take(starts),
            "n": pa.array(np.add.reduceat(rows["n"].to_numpy(), starts)),
        }).combine_chunks().to_batches()[0]
        if len(starts) > 1:
            yield out[:-1]
        held = out[-1:]
    if held is not None:
        yield held


def merge_runs(rows: DataFrame, partitions: int, fan_in: int = 8) -> DataFrame:
    """(digest, keep_id, n) for every distinct digest of (digest, keep_id, n) rows."""
    rounds = max(1, math.ceil(math.log(max(2, partitions), fan_in)))
    total = fan_in**rounds
    kind = "digest binary, keep_id " + rows.schema["keep_id"].dataType.simpleString() + ", n long"
    smallest_first = ["digest", F.col("keep_id").asc_nulls_last()]
    rows = rows.select("digest", "keep_id", "n").sortWithinPartitions(*smallest_first).mapInArrow(_merge, kind)
    # The digest's share of the range, and the partition where a run starts out.
    share = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") * total / F.lit(1 << 32)
    rows = rows.select("*", F.floor(share).alias("share"), F.pmod(F.spark_partition_id(), F.lit(total)).alias("source"))
    for done in range(1, rounds + 1):
        # Partition number: the share's first digits, then the source's remaining ones.
        low = fan_in ** (rounds - done)
        target = F.floor(F.col("share") / low) * low + F.col("source") % low
        rows = (
            rows.repartitionById(total, target.cast("int"))
            .sortWithinPartitions(*smallest_first)
            .select("digest", "keep_id", "n").mapInArrow(_merge, kind)
            .select("*", F.floor(share).alias("share"), F.spark_partition_id().alias("source"))
        )
    return rows.select("digest", "keep_id", "n")


def groups(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row: keep_id (smallest key among equal texts), group_size, kept and text_sha256.

    Texts are equal when they are identical after every run of blanks became one space; null
    counts as empty, and empty texts are equal to each other. A row without a key yields to
    any row with one; rows that repeat a key and its text are one document and stay
    or go together. An empty table gives an empty result.
    """
    spark = df.sparkSession
    rows = materialize(digests(df, text, key))
    single = rows.select("digest", F.col(key).alias("keep_id"), F.lit(1).cast("long").alias("n"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = materialize(merge_runs(single, partitions))
    # At most HOT_SHARE groups can hold more than 1 / HOT_SHARE of the rows: those few are broadcast,
    # and only the rows of smaller groups are dealt out by digest.
    least = rows.count() / HOT_SHARE
    hot = merged.where(F.col("n") > least).select(F.col("digest").alias("_hot"), F.col("keep_id").alias("_keep"), F.col("n").alias("_n"))
    marked = rows.join(F.broadcast(hot), F.col("digest") == F.col("_hot"), "left")
    common = marked.where("_hot is not null").select(key, "digest", F.col("_keep").alias("keep_id"), F.col("_n").alias("n"))
    rest = marked.where("_hot is null").select(key, "digest").join(merged.where(F.col("n") <= least), "digest").select(key, "digest", "keep_id", "n")
    return common.unionByName(rest).select(
        key, "keep_id", F.col("n").alias("group_size"),
        (F.col(key).eqNullSafe(F.col("keep_id"))).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
