"""Landed event files: the raw input of ingestion.

A *landing* is one appearance of a file in the watched folder: its name, the
time it landed and its text. The same file may land more than once
(redelivery). Landings are read from a folder of event files, or from a table
with columns ``file_name, landed_at, body``.

``event_records`` turns landings into one record per JSON event:

* only names ending in ``.json`` count; the entity is the name up to its
  first ``_``;
* when every non-blank line of a body is one JSON object, each line is a
  record (JSON Lines), numbered from 1;
* otherwise a body that is one JSON object, pretty-printed or not, is one
  record;
* anything else (empty, truncated, an array, a scalar, ``null``) is one record
  with ``parse_ok`` false, kept so that it can be quarantined.

A bare ``NaN`` reads as JSON null. Arrival order is
``(landed_at, file_name, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.functions.json import NAN_MARK, names_text, object_sql, sorted_names

ARRIVAL_ORDER = ("landed_at", "file_name", "line_no")
LANDED_SCHEMA = "file_name string, landed_at timestamp_ntz, body string"


def read_landing_folder(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Landings from a folder of event files, one landing per file.

    ``landed_at`` is the file's modification time as UTC wall time.
    """
    return (spark.read.format("text").option("wholetext", "true")
            .option("pathGlobFilter", pattern).load(path)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
                    F.col("value").alias("body")))


def entity_prefix(file_name):
    """File name up to its first ``_`` (the whole name when there is none)."""
    return F.substring_index(file_name, "_", 1)


def _explode(landed: DataFrame, nan: str, extra: list[str], text: bool = False) -> DataFrame:
    # A body without a line break is one candidate object: parse it directly.
    # Other bodies are split into trimmed non-blank lines; staged projections
    # keep each parse evaluated once per line.
    trimmed = "transform(split(body, '\\n'), x -> regexp_replace(x, '^\\\\s+|\\\\s+$', ''))"
    lines = f"case when instr(body, '\\n') > 0 then filter({trimmed}, x -> x != '') end"
    per_line = f"transform(_lines, x -> {object_sql('x', nan)})"
    pick = (f"case when _lines is null then array({object_sql('body', nan, '_c')}) "
            f"else element_at(transform(array(_objs), o -> case when size(o) > 0 and "
            f"forall(o, p -> p is not null) then o else array({object_sql('body', nan, '_b')}) end), 1) end")
    own_text = ("case when size(_objs) > 0 and forall(_objs, p -> p is not null) then _lines else array(body) end")
    records = {"_records": F.expr(pick)} | ({"_texts": F.expr(own_text)} if text else {})
    staged = (landed.filter(F.col("file_name").endswith(".json"))
              .select("file_name", "landed_at", "body", *extra, F.expr(lines).alias("_lines"))
              .select("file_name", "landed_at", "body", *extra, "_lines", F.expr(per_line).alias("_objs"))
              .select("file_name", "landed_at", *extra, *[v.alias(k) for k, v in records.items()]))
    if text:
        staged = staged.select("file_name", "landed_at", *extra, F.posexplode(F.arrays_zip("_records", "_texts")).alias("pos", "_r")
                               ).withColumns({"fields": F.col("_r._records"), "text": F.col("_r._texts")})
        extra = [*extra, "text"]
    else:
        staged = staged.select("file_name", "landed_at", *extra, F.posexplode("_records").alias("pos", "fields"))
    return (staged
            .select("file_name", "landed_at", (F.col("pos") + 1).cast("int").alias("line_no"),
                    entity_prefix(F.col("file_name")).alias("entity"),
                    F.col("fields").isNotNull().alias("parse_ok"), "fields", *extra))


def event_records(landed: DataFrame, keep_text: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per JSON event of every ``.json`` landing.

    Columns: file_name, landed_at, line_no, entity, parse_ok, fields
    (``map<string, variant>``, NULL when parse_ok is false), field_names
    (sorted, comma-joined; NULL when parse_ok is false) and, with
    ``keep_text``, the record's own ``text``: its line, or else the whole body;
    ``carry`` names landing columns to keep.
    """
    out = _explode(landed, "null", list(carry), keep_text)
    return out.withColumn("field_names", names_text(sorted_names(F.col("fields"))))


def nan_fields(landed: DataFrame) -> DataFrame:
    """The records of ``event_records`` with ``nan_fields``: names of their
    top-level fields whose value is a bare NaN (a NaN inside text is text)."""
    marked = _explode(landed, '"' + NAN_MARK + '"', [])

    def is_nan(k, v):
        return F.try_variant_get(v, "$", "string") == F.lit(NAN_MARK)

    return marked.select("file_name", "landed_at", "line_no", "entity", "parse_ok",
                         F.map_keys(F.map_filter("fields", is_nan)).alias("nan_fields"))


def read_event_folder(spark: SparkSession, path: str) -> DataFrame:
    """Events written as JSON Lines under one ``entity=<name>`` folder per
    entity: one record per line, with the entity taken from the folder."""
    lines = spark.read.text(path)
    return (lines.select("entity", F.expr(object_sql("value")).alias("fields"))
            .withColumn("parse_ok", F.col("fields").isNotNull())
            .withColumn("field_names", names_text(sorted_names(F.col("fields")))))
