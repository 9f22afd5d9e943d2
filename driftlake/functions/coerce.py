"""Coercion of JSON values to contract column types.

A coerced value is NULL for an absent, null or NaN field, and for one that cannot be
converted, which ``is_bad`` tells apart. Casts use ``try_`` forms, so a bad value
never fails a job.

Rules:

* ``string``: a JSON string as is; a number or boolean as its JSON text;
  objects and arrays are bad.
* ``decimal(p,s)`` and ``int``: a number or numeric text (white space
  trimmed), rounded half away from zero to the type's scale; anything else is
  bad, and so is a value out of the type's range.
* ``timestamp_ntz``: ISO-8601 text with a date; an offset converts to UTC, none
  means UTC already. The session must use the UTC time zone (``session.configure``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftlake.functions.json import json_kind

_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")
_WHITE_SPACE = " \t\n\x0b\f\r"


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITE_SPACE))


def _numeric_text(v: Column, target: str) -> Column:
    return _trimmed(_text(v)).try_cast(target)


def coerce(v: Column, spark_type: str, kind: Column | None = None, as_sent: Column | None = None) -> Column:
    """Variant ``v`` as a value of ``spark_type``.

    ``kind`` is its ``json_kind``, best a column of its own, so that it is worked out once.
    ``as_sent`` gives the spelling of a number, which ``v`` no longer has.
    """
    kind = json_kind(v) if kind is None else kind
    t = spark_type.strip().lower()
    if t == "string":
        return (F.when(kind == "string", _text(v))
                .when(kind == "number", F.to_json(v) if as_sent is None else F.coalesce(as_sent, F.to_json(v)))
                .when(kind == "boolean", F.to_json(v)))
    if _DECIMAL.fullmatch(t) or t in ("int", "integer", "bigint", "long"):
        # Integers round through decimal(38,0): a plain cast would truncate.
        via = t if _DECIMAL.fullmatch(t) else "decimal(38,0)"
        target = t if _DECIMAL.fullmatch(t) else ("int" if t in ("int", "integer") else "bigint")
        num = (F.when(kind == "number", F.try_variant_get(v, "$", via))
               .when(kind == "string", _numeric_text(v, via)))
        return num.try_cast(target)
    if t in ("timestamp_ntz", "timestamp"):
        # A time alone would become one of today.
        text = _trimmed(F.when(kind == "string", _text(v)))
        instant = F.when(text.rlike(r"^[+-]?\d{4}"), text).try_cast("timestamp")
        return instant.cast("timestamp_ntz") if t == "timestamp_ntz" else instant
    if t == "boolean":
        txt = F.lower(_trimmed(_text(v)))
        return (F.when(kind == "boolean", F.try_variant_get(v, "$", "boolean"))
                .when(kind == "string", F.when(txt == "true", True).when(txt == "false", False)))
    raise ValueError(f"unsupported contract type {spark_type!r}")


def is_bad(kind: Column, value: Column) -> Column:
    """Whether a field that is present could not be converted."""
    return F.coalesce(kind != "null", F.lit(False)) & value.isNull()
