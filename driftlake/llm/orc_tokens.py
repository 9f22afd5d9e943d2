"""Token ids stored as ORC files.

ORC writes integers run-length encoded and keeps statistics for every stripe and
row group, and a Bloom filter of the document ids. Files hold ascending ids, so
a range or a single document is found from metadata, and Spark reads stripes in
parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.llm.tokens import append_id, encoder, vocabulary_file
from driftlake.llm.words import pieces
from driftlake.operators.sequence import running_totals
from driftlake.session import read_table, scratch_dir

STRIPE_BYTES = 32 << 20
ROW_GROUP = 1_000
END_ID = 2


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode ``text`` and write ``doc_id``, ``text_hash`` and ``ids`` in ascending order to a new folder.

    A null text counts as empty and has the end id alone. Null document ids come
    first; repeated ids are ordered by their text's hash and all kept. An
    existing folder is refused.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches):
            ids, bounds = append_id(*encoder(vocabulary).encode(rows["text"]), end_id)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["text_hash"], pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32))],
                ["doc_id", "text_hash", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
     .repartitionByRange(parts, "doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
     .mapInArrow(encode, f"doc_id {kind}, text_hash long, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", ROW_GROUP)
     .option("orc.stripe.size", STRIPE_BYTES).option("compression", "zstd").orc(path))


def read_tokens(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Stored documents, optionally only ids from ``first`` to ``last``; other stripes are skipped by their metadata."""
    rows = spark.read.orc(path)
    if first is not None:
        rows = rows.where(F.col("doc_id") >= first)
    return rows if last is None else rows.where(F.col("doc_id") <= last)


def token_digests(tokens: DataFrame) -> DataFrame:
    """Per stored document the ids before it, its number of ids and their checksum as 32-bit little-endian integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lists = rows["ids"]
            bounds = lists.offsets.to_numpy().astype(np.int64)
            ids = lists.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["text_hash"], pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                ["doc_id", "text_hash", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    slim = tokens.select("doc_id", "text_hash", "ids").mapInArrow(
        digest, f"doc_id {kind}, text_hash long, n_tokens long, ids_crc32 long")
    return running_totals(slim, [], ["doc_id", "text_hash"], {"start": F.col("n_tokens")}).select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as ORC to the shared folder, and describe them as read back."""
    path = scratch_dir(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path, vocabulary_file("byte_bpe_50k.json"))
    return token_digests(read_tokens(spark, path))
