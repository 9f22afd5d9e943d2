"""Helpers shared by the query functions.

A query function takes ``(spark, folder)`` where ``folder`` holds the input
tables as ``{name}.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftlake.plans.run import IngestRun
from driftlake.session import configure, read_table, spread


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, folder, n) for n in names]


def ingest_run(spark: SparkSession, folder: str, **kwargs) -> IngestRun:
    """An ``IngestRun`` over the folder's ``landed_files`` and ``entity_contracts``."""
    landed, contracts = tables(spark, folder, "landed_files", "entity_contracts")
    return IngestRun(spread(landed.select("file_name", "landed_at", "body")), contracts, **kwargs)
