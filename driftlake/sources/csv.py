"""Headed CSV exports of source tables.

Exports from spreadsheet tools often start with a UTF-8 byte-order mark and
end lines with CRLF. Values are read as text exactly as written (leading
zeros, case and accents kept); an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"


def read_csv_export(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Rows of a headed CSV export; every column is text unless ``schema`` says otherwise."""
    reader = (spark.read.option("header", "true").option("encoding", "UTF-8")
              .option("multiLine", "true").option("quote", '"').option("escape", '"')
              .option("inferSchema", "false"))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    df = reader.csv(path)
    # Strip a byte-order mark from the first header and CR left by CRLF line ends.
    renamed = df.toDF(*[c.lstrip(BOM).rstrip("\r") for c in df.columns])
    return renamed.select(*[F.regexp_replace(F.col(c), "\r$", "").alias(c) if t == "string" else F.col(c)
                            for c, t in renamed.dtypes])
