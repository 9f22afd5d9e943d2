"""Queries over conformed records, rejects and bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.functions.json import json_kind
from driftlake.operators.ingest import first_write
from driftlake.plans.common import ingest_run
from driftlake.plans.run import IngestRun
from driftlake.session import keep_rows

RECORD_ID = ["file_name", "landed_at", "line_no", "entity"]


def conform_to_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Each known-entity record's conformed key and status."""
    return ingest_run(spark, folder).statuses.select(*RECORD_ID, "record_key", "status")


def quarantine_bad_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each rejected record with its first failing reason."""
    return ingest_run(spark, folder).rejects.select(*RECORD_ID, "reason")


def quarantine_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per entity prefix and reason, with first and last landing."""
    return ingest_run(spark, folder).rejects.groupBy("entity", "reason").agg(
        F.count(F.lit(1)).alias("rejected"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))


def _winners_all(run: IngestRun) -> DataFrame:
    parts = [run.winners(e).select("entity", "record_key", "file_name", "landed_at", "line_no", "valid_records")
             for e in run.specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedup_first_write(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity key, the first valid record and how many valid records carried it."""
    return _winners_all(ingest_run(spark, folder))


def bronze_table(run: IngestRun, entity: str) -> DataFrame:
    """An entity's bronze rows with ``_rescued_data`` as JSON text."""
    return run.bronze(entity).withColumn("_rescued_data", F.to_json("_rescued_data"))


def bronze_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Final bronze orders: first valid record per order_id."""
    return bronze_table(ingest_run(spark, folder), "orders")


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Final bronze customers: first valid record per customer_id."""
    return bronze_table(ingest_run(spark, folder), "customers")


def bronze_items(spark: SparkSession, folder: str) -> DataFrame:
    """Final bronze items: first valid record per order_item_id."""
    return bronze_table(ingest_run(spark, folder), "items")


def bronze_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Final bronze payments: first valid record per payment_id."""
    return bronze_table(ingest_run(spark, folder), "payments")


def stamp_ingest_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze row's observed schema version and ingest time."""
    run = ingest_run(spark, folder)
    parts = [run.bronze(e, keys_only=True).select(F.lit(e).alias("entity"), F.col(s.key).alias("record_key"),
                                  "_schema_version", "_ingested_at") for e, s in run.specs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lost_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose later valid records carried other values that first write ignored."""
    run = ingest_run(spark, folder)
    out = None
    for e, spec in run.specs.items():
        compared = [c for c in spec.column_names if c not in ("emitted_at", "schema_version")]
        valid = keep_rows(run.conformed(e).filter(F.col("status") == "ok").select(*RECORD_ID, "record_key", "row"), "valid-records")
        ok = valid.select("record_key", "landed_at", F.col("row").alias("later"))
        # A key with one valid record has no later one.
        first = (first_write(valid, spec, run.stored.get(e)).filter("valid_records > 1")
                 .select("record_key", F.col("row").alias("first")))
        all_same = F.lit(True)
        for c in compared:
            all_same = all_same & F.col("later").getField(c).eqNullSafe(F.col("first").getField(c))
        part = (ok.join(first, "record_key").filter(~all_same)
                .groupBy("record_key").agg(F.count(F.lit(1)).alias("differing"),
                                           F.max("landed_at").alias("last_landed_at"))
                .select(F.lit(e).alias("entity"), "record_key", "differing", "last_landed_at"))
        out = part if out is None else out.unionByName(part)
    return out


def approx_distinct_keys_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records and approximate distinct keys per entity, to size bronze tables."""
    ok = ingest_run(spark, folder).statuses.filter(F.col("status") == "ok")
    return ok.groupBy("entity").agg(F.count(F.lit(1)).alias("valid_records"),
                                    F.approx_count_distinct("record_key", 0.01).alias("approx_keys"))


def rescued_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity and rescued field kept in bronze: rows, JSON-null rows, version range."""
    run = ingest_run(spark, folder)
    out = None
    for e in run.specs:
        kv = run.bronze(e, keys_only=True).select(
            "_schema_version", F.explode(F.col("_rescued_data").try_cast("map<string, variant>"))
            .alias("field_name", "v"))
        part = kv.groupBy("field_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(json_kind(F.col("v")) == "null", True)).alias("null_rows"),
            F.min("_schema_version").alias("first_version"), F.max("_schema_version").alias("last_version"))
        part = part.select(F.lit(e).alias("entity"), "field_name", "rows", "null_rows", "first_version",
                           "last_version")
        out = part if out is None else out.unionByName(part)
    return out
