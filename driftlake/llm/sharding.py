"""Contiguous shards of near-equal byte size.

Rows keep their order. A row's place is the number of bytes before it, found by
running totals over range partitions, and the line of all bytes is cut into
equal lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.operators.sequence import running_totals
from driftlake.session import read_table

SHARDS = 16


def byte_balanced_shards(rows: DataFrame, size: Column, order: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot``, the gapless place in the shard.

    ``size`` is each row's positive byte size; null counts as 0. A row belongs to
    the shard that holds its middle byte, so two shards differ by at most about
    one row's size. Ties in ``order`` and repeated rows follow their input order,
    null keys come first, and an empty table gives an empty result. All columns
    that the caller passes are kept; pass only what the shards shall hold. A column named like an added one gives way.
    """
    rows = rows.drop("shard", "slot")
    placed = running_totals(rows.withColumn("_size", F.coalesce(size.cast("long"), F.lit(0))), [], order,
                            {"_start": F.col("_size"), "_rank": F.lit(1)})
    total = placed.agg(F.sum("_size").alias("_all"))
    cut = placed.join(F.broadcast(total)).withColumn("shard", F.least(
        F.lit(shards - 1), F.floor((F.col("_start") + F.col("_size") / 2) * shards / F.greatest("_all", F.lit(1)))).cast("int"))
    first = cut.groupBy("shard").agg(F.min("_rank").alias("_first"))
    return (cut.join(F.broadcast(first), "shard").withColumn("slot", F.col("_rank") - F.col("_first"))
            .select(*rows.columns, "shard", "slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, its place there, its stored size and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return byte_balanced_shards(rows, F.col("size"), ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
