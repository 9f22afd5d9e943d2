"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. Results between
stages are written as Parquet to the shared folder of the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.llm import decontamination, near_duplicates, packing, personal_data, quality_model
from driftlake.llm.tokens import vocabulary_file
from driftlake.session import read_table, scratch_dir


def _bundled(docs: DataFrame) -> DataFrame:
    """doc_id and text beside all other columns as one, so that no name clashes with what an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))


def _unbundled(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[c if c in ("doc_id", "text") else F.col(f"others.`{c}`").alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality model rejects."""
    weights, bias = quality_model.train_on(docs, read_table(spark, folder, "labels"))
    scored = quality_model.score_quality(_bundled(docs), weights, bias)
    return _unbundled(scored.where("predicted = 1"), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out all but one document of each group of near duplicates; documents without an id stay."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark."""
    found = decontamination.find_passages(_bundled(docs), read_table(spark, folder, "benchmark"), keep_text=True)
    return _unbundled(found.where(F.size("hits") == 0), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = _unbundled(personal_data.personal_data(_bundled(docs), mask=True), docs.columns)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all tokens in as few sequences as possible: a row with its ids for each piece of a document.

    The pieces are stored first, so that packing moves their lengths alone.
    """
    path = scratch_dir(spark, "pieces")
    cut = packing.token_pieces(docs, vocabulary_file("word_bpe_49k.json"))
    cut.withColumn("_piece", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    return stored.join(packing.pack(stored.select("_piece", "length")).drop("length"), "_piece").drop("_piece")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
