"""Ingestion: conform records to their contract, reject, rescue and deduplicate.

* ``conform`` coerces each contract column (``functions.coerce``) and gives
  the record a status: ``null_key`` if the key is NULL, else ``bad_type`` if
  any value could not be converted, else ``too_long`` if a text exceeds its
  limit, else ``ok``. The typed columns stand in the struct ``row``, so that a
  contract may name its columns as it likes. Fields outside the contract go, by
  exact name, into ``_rescued_data``, a JSON object that is ``{}`` when there
  is nothing to rescue.
* ``reject_reason`` gives every record of every landing its first failing
  reason: unknown_entity, malformed_json, null_key, bad_type, too_long.
* ``first_write`` keeps, per key, the first ok record in arrival order. A
  record that failed validation does not claim its key, and keys already
  stored are skipped. It is an aggregation (``min_by``) rather than a window,
  so a key repeated by a third of the records is combined map-side instead of
  landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlake.contracts import EntitySpec
from driftlake.functions.coerce import coerce, is_bad
from driftlake.functions.json import field, json_kind, number_text
from driftlake.sources.landed import ARRIVAL_ORDER

ORDER = list(ARRIVAL_ORDER)
RECORD_ID = ["file_name", "landed_at", "line_no", "entity"]


def _any(flags):
    return F.greatest(*flags) if len(flags) > 1 else (flags[0] if flags else F.lit(False))


def conform(records: DataFrame, spec: EntitySpec) -> DataFrame:
    """The struct ``row`` of typed contract columns, ``_rescued_data``,
    ``record_key`` and ``status`` for the records of one entity (other entities'
    rows are dropped). A record that did not parse is ``malformed_json``. Numbers
    keep their spelling in text columns where the records carry their ``text``."""
    n = len(spec.columns)
    fields = F.col("fields")
    rescued = F.to_variant_object(F.map_filter(fields, lambda k, v: ~k.isin(spec.column_names)))
    # Most records have no other fields, which their number tells.
    present = sum((F.col(f"_v{i}").isNotNull().cast("int") for i in range(n)), F.lit(0))
    rescued = F.when(F.size(fields) == present, F.parse_json(F.lit("{}"))).otherwise(rescued)
    # Staged projections (value, its kind, then the typed value) work each out once and
    # keep generated methods small enough to compile.
    staged = (records.filter(F.col("entity") == spec.name)
              .select("*", *[field(fields, c.name).alias(f"_v{i}") for i, c in enumerate(spec.columns)])
              .select("*", rescued.alias("_rescued_data"), *[json_kind(F.col(f"_v{i}")).alias(f"_k{i}") for i in range(n)]))
    typed = []
    for i, c in enumerate(spec.columns):
        as_sent = number_text("text", c.name) if c.spark_type == "string" and "text" in records.columns else None
        typed.append(coerce(F.col(f"_v{i}"), c.spark_type, F.col(f"_k{i}"), as_sent).alias(f"_t{i}"))
    out = staged.select(*records.columns, "_rescued_data", *typed, *[f"_k{i}" for i in range(n)])
    too_long = [F.coalesce(F.char_length(f"_t{i}") > F.lit(c.max_length), F.lit(False))
                for i, c in enumerate(spec.columns) if c.max_length is not None]
    key = F.col(f"_t{spec.column_names.index(spec.key)}")
    status = (F.when(~F.col("parse_ok"), "malformed_json").when(key.isNull(), "null_key")
              .when(_any([is_bad(F.col(f"_k{i}"), F.col(f"_t{i}")) for i in range(n)]), "bad_type")
              .when(_any(too_long), "too_long").otherwise("ok"))
    row = F.struct(*[F.col(f"_t{i}").alias(c.name) for i, c in enumerate(spec.columns)])
    # A filter on a plain column would move to the scan and convert every value there a second time.
    return out.select(*records.columns, "_rescued_data", row.alias("row"),
                      key.cast("string").alias("record_key"), F.explode(F.array(status)).alias("status"))


def conform_status(records: DataFrame, specs: dict[str, EntitySpec]) -> DataFrame:
    """(file_name, landed_at, line_no, entity, record_key, status) of every
    record of a known entity."""
    parts = [conform(records, s).select(*RECORD_ID, "record_key", "status") for s in specs.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_reason(records: DataFrame, specs: dict[str, EntitySpec]) -> DataFrame:
    """Rejected records with their first failing reason, from all records of ``event_records``.

    Each branch reads the files of its own entities alone, so every file is parsed once.
    """
    unknown = records.filter(~F.col("entity").isin(list(specs))).select(
        *RECORD_ID, F.lit("unknown_entity").alias("reason"))
    failed = conform_status(records, specs).filter(F.col("status") != "ok")
    return unknown.unionByName(failed.select(*RECORD_ID, F.col("status").alias("reason")))


def first_write(ok: DataFrame, spec: EntitySpec, stored_keys: DataFrame | None = None) -> DataFrame:
    """Per key, the first ok record in arrival order, skipping stored keys.

    Returns the winning record's columns plus ``valid_records``: how many ok
    records carried the key (exact copies of a landing count again).
    """
    keep = [c for c in ok.columns if c != "record_key"]
    grouped = ok.groupBy("record_key").agg(
        F.min_by(F.struct(*keep), F.struct(*ORDER)).alias("_w"),
        F.count(F.lit(1)).alias("valid_records"))
    winners = grouped.select("record_key", "_w.*", "valid_records")
    if stored_keys is not None:
        winners = winners.join(stored_keys.select(F.col(spec.key).cast("string").alias("record_key")),
                               "record_key", "left_anti")
    return winners


def bronze_rows(winners: DataFrame, spec: EntitySpec, ingest_time, keep: list[str] | None = None) -> DataFrame:
    """Bronze table rows: contract columns in order, then ``_rescued_data``,
    ``_ingested_at`` (the job's clock), ``_schema_version`` (the observed
    per-entity version of the winning record, where ``winners`` carry a
    ``version``) and the ``keep`` columns."""
    version = [F.col("version").cast("int").alias("_schema_version")] if "version" in winners.columns else []
    return winners.select(*[F.col("row").getField(c).alias(c) for c in spec.column_names], "_rescued_data",
                          F.lit(ingest_time).cast("timestamp_ntz").alias("_ingested_at"), *version, *(keep or []))
