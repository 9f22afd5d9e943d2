"""Rescued fields that have taken over from contract columns, and the values they restore.

Producers rename payload fields without notice. The rows show it: where a field stands
in for a column, the two rarely have values together. A field *fits* a column if its
value can be read as the column's type, within its length limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlake.contracts import ContractColumn, EntitySpec
from driftlake.functions.coerce import coerce
from driftlake.functions.json import json_kind


def _fits(column: ContractColumn) -> Column:
    typed = coerce(F.col("value"), column.spark_type, F.col("kind"))
    if column.max_length is None:
        return typed.isNotNull()
    return typed.isNotNull() & (F.char_length(typed) <= column.max_length)


def fitting_fields(bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per bronze row, rescued field and column that the field fits, with whether the column is ``missing``.

    The key column is never missing, so it has no rows.
    """
    columns = [c for c in spec.columns if c.name != spec.key]
    missing = [F.col(c.name).isNull().alias(f"_m{i}") for i, c in enumerate(columns)]
    fields = (bronze.select(F.col(spec.key).cast("string").alias("record_key"), *missing,
                            F.explode(F.col("_rescued_data").try_cast("map<string, variant>")).alias("field_name", "value"))
              .select("*", json_kind(F.col("value")).alias("kind")))
    return fields.select("record_key", "field_name", "value", F.inline(F.array_compact(F.array(*[
        F.when(_fits(c), F.struct(F.lit(c.name).alias("column_name"), F.col(f"_m{i}").alias("missing")))
        for i, c in enumerate(columns)]))))


def find_renames(fitting: DataFrame) -> DataFrame:
    """Fields that stand alone more often than together with the column they fit."""
    return (fitting.groupBy("column_name", "field_name")
            .agg(F.count_if("missing").alias("alone_rows"), F.count_if(~F.col("missing")).alias("together_rows"))
            .where("alone_rows > together_rows"))


def restored_values(fitting: DataFrame, renames: DataFrame) -> DataFrame:
    """The value that fills each missing column: of its renames in the row, the one most often alone, then the first by name."""
    rank = F.struct(-F.col("alone_rows"), "field_name")
    return (fitting.where("missing").join(renames, ["column_name", "field_name"]).groupBy("record_key", "column_name")
            .agg(F.min_by(F.struct("field_name", "value"), rank).alias("chosen")).select("record_key", "column_name", "chosen.*"))


def fill_columns(bronze: DataFrame, spec: EntitySpec, restored: DataFrame) -> DataFrame:
    """Bronze rows with their missing columns filled; a value that exists stays."""
    columns = {c.name: c for c in spec.columns if c.name != spec.key}
    per_row = restored.groupBy(F.col("record_key").alias("_key")).agg(*[
        F.first(F.when(F.col("column_name") == n, F.col("value")), ignorenulls=True).alias(f"_r_{n}") for n in columns])
    joined = bronze.join(per_row, F.col(spec.key).cast("string") == F.col("_key"), "left")
    return joined.select(*[F.coalesce(F.col(n), coerce(F.col(f"_r_{n}"), columns[n].spark_type)).alias(n) if n in columns else F.col(n)
                           for n in bronze.columns])
