"""Repair from rescued data: read fields kept in ``_rescued_data`` as typed
columns. Unreadable values give NULL (or the stated default) and never fail a
job; ``strict=True`` raises on them instead.

Readers take the field's variant value; ``rescued`` looks it up. Looking the
value up in one projection and reading it in the next keeps generated code
small (``with_rescued``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlake.functions.json import json_kind

_TRIM = r"^\s+|\s+$"


def rescued(rescued_col: Column, name: str) -> Column:
    """Raw variant value of rescued field ``name`` (exact name), NULL when absent."""
    return F.try_element_at(rescued_col.try_cast("map<string, variant>"), F.lit(name))


def with_rescued(df: DataFrame, names: dict[str, str], source: str = "_rescued_data") -> DataFrame:
    """Add one variant column per rescued field: ``{column: field name}``."""
    return df.select("*", *[rescued(F.col(source), n).alias(c) for c, n in names.items()])


def text_value(v: Column) -> Column:
    """A JSON string as is; a number or boolean as its JSON text; else NULL."""
    kind = json_kind(v)
    return (F.when(kind == "string", F.try_variant_get(v, "$", "string"))
            .when(kind.isin("number", "boolean"), F.to_json(v)))


def decimal_value(v: Column, spark_type: str = "decimal(20,6)", strict: bool = False,
                  name: str = "value") -> Column:
    """A JSON number or numeric text rounded half away from zero to the type's
    scale; anything else NULL (an error when ``strict``)."""
    kind = json_kind(v)
    value = (F.when(kind == "number", F.try_variant_get(v, "$", spark_type))
             .when(kind == "string",
                   F.regexp_replace(F.try_variant_get(v, "$", "string"), _TRIM, "").try_cast(spark_type)))
    if strict:
        bad = kind.isin("number", "string", "boolean", "object", "array") & value.isNull()
        return F.when(bad, F.raise_error(F.lit(f"rescued {name} is not a {spark_type}"))
                      .cast(spark_type)).otherwise(value)
    return value


def read_flag(v: Column) -> Column:
    """A JSON boolean, or 'true' or 'false' as text (any case, trimmed); else NULL."""
    kind = json_kind(v)
    text = F.lower(F.regexp_replace(F.try_variant_get(v, "$", "string"), _TRIM, ""))
    return (F.when(kind == "boolean", F.try_variant_get(v, "$", "boolean"))
            .when((kind == "string") & text.isin("true", "false"), text == "true"))


def flag_value(v: Column) -> Column:
    """As ``read_flag``, with anything unreadable false."""
    return F.coalesce(read_flag(v), F.lit(False))


def wall_time_value(v: Column) -> Column:
    """ISO-8601 date-time text as wall time; any offset is dropped, not applied. A date alone is none."""
    text = F.when(json_kind(v) == "string", F.regexp_replace(F.try_variant_get(v, "$", "string"), _TRIM, ""))
    return F.when(text.rlike(r"^[^T ]+[T ]\d"), text).try_cast("timestamp_ntz")


def rescued_text(rescued_col: Column, name: str) -> Column:
    return text_value(rescued(rescued_col, name))


def rescued_decimal(rescued_col: Column, name: str, spark_type: str = "decimal(20,6)",
                    strict: bool = False) -> Column:
    return decimal_value(rescued(rescued_col, name), spark_type, strict, name)


def rescued_flag(rescued_col: Column, name: str) -> Column:
    return flag_value(rescued(rescued_col, name))


def rescued_wall_time(rescued_col: Column, name: str) -> Column:
    return wall_time_value(rescued(rescued_col, name))
