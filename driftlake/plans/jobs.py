"""Ingestion jobs that write tables: batch ingest, per-day append, publish.

Every output is a Parquet table partitioned by ``_batch_id``. Batch ``N``
reads only partitions below ``N`` (the registry to continue versions from,
and bronze keys already loaded) and writes only its own. Once all tables are
written, it is committed (``plans.store``) and readers see it. A batch that broke
off is written anew when repeated; a committed one is left as it is.

A batch parses and conforms each record once and stages it (``staging``) with a
number of its own. Versions and first writes are then worked out on a few narrow
columns, and only the records that load are read as a whole again:

* ``history``: every parsed known-entity record with fingerprint, version,
  change, conform status and key, without its payload (the drift log as a table);
* ``bronze/<entity>``: first valid record per key not loaded before;
* ``loads``: which record loaded each key;
* ``quarantine``: rejected records with reason and text;
* ``registry``: latest shape per entity after the batch;
* ``accounting``: records, loaded, duplicates and rejected per entity prefix.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftlake.contracts import EntitySpec, load_contracts
from driftlake.functions.json import names_text
from driftlake.operators import drift, ingest
from driftlake.plans.store import TABLES, LakeStore
from driftlake.session import keep_rows, spread
from driftlake.sources.landed import event_records


def utc_now() -> dt.datetime:
    """The current time as UTC wall time."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _row_column(entity: str) -> str:
    """Column of ``staging`` with the typed rows of an entity."""
    return f"row_{entity}"


def stage_records(landed: DataFrame, specs: dict[str, EntitySpec]) -> DataFrame:
    """Every record of the landings, conformed to its entity's contract.

    Each entity has a column for its typed rows. ``status`` is the reason of a rejected
    record, whose text stands in ``body``; ``record_no`` tells copies of a landing apart.
    """
    recs = event_records(spread(landed.select("file_name", "landed_at", "body", "_batch_id")), keep_text=True, carry=("_batch_id",))
    kept = [*ingest.RECORD_ID, "_batch_id", "columns", "fingerprint", "record_key", "status", "_rescued_data"]
    body = F.when(F.col("status") != "ok", F.col("text")).alias("body")
    shaped = drift.with_shape(recs)
    parts = [ingest.conform(shaped, spec).select(*kept, body, F.col("row").alias(_row_column(e))) for e, spec in specs.items()]
    parts.append(recs.where(~F.col("entity").isin(list(specs))).select(
        *ingest.RECORD_ID, "_batch_id", F.lit("unknown_entity").alias("status"), F.col("text").alias("body")))
    staged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return staged.withColumn("record_no", F.monotonically_increasing_id())


def staged_rows(staged: DataFrame, entity: str) -> DataFrame:
    """Valid records of an entity from ``staging``, with their typed values in ``row``."""
    return staged.filter((F.col("entity") == entity) & (F.col("status") == "ok")).select(
        *ingest.RECORD_ID, "record_key", "record_no", F.col(f"`{_row_column(entity)}`").alias("row"), "_rescued_data", "_batch_id")


def _registry_rows(hist: DataFrame, prior: DataFrame | None) -> DataFrame:
    """Registry state of each entity after each batch in which it had records."""
    order = F.struct("landed_at", "file_name", "line_no")
    per_batch = hist.groupBy("entity", "_batch_id").agg(
        F.max_by(F.struct("fingerprint", "columns", "version"), order).alias("_l"),
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("changed") | F.col("is_first"), F.col("landed_at"))).alias("_c"))
    if prior is not None:
        p = prior.select("entity", F.col("records").alias("_p_records"), F.col("changed_at").alias("_p_changed"))
        per_batch = per_batch.join(F.broadcast(p), "entity", "left")
    else:
        per_batch = per_batch.withColumn("_p_records", F.lit(0).cast("bigint")).withColumn(
            "_p_changed", F.lit(None).cast("timestamp_ntz"))
    # One row per entity and batch: small enough for an entity-wide window.
    w = Window.partitionBy("entity").orderBy("_batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        "entity", "_l.fingerprint", "_l.columns", "_l.version",
        (F.coalesce("_p_records", F.lit(0)) + F.sum("_n").over(w)).alias("records"),
        F.greatest(F.col("_p_changed"), F.max("_c").over(w)).alias("changed_at"), "_batch_id")


def ingest_batches(landed: DataFrame, contracts: DataFrame | dict[str, EntitySpec], root: str,
                   batch_of=None, batch_id: int = 0, clock: dt.datetime | None = None,
                   slices: int | None = None, on_write=None) -> list[int]:
    """Ingest landings into the tables under ``root`` as one or more batches.

    ``batch_of`` is a column expression over the landings giving each its
    batch id (ids must grow with landing time); without it every landing
    belongs to batch ``batch_id``. All batches are processed in one pass and
    give the tables that ingesting them one after another would give. ``clock``
    is the ingest time to stamp, by default the current one. Returns the ids of
    the batches written, without those committed before. ``on_write(path)`` runs after each table write
    (used to inject failures).
    """
    spark = landed.sparkSession
    specs = contracts if isinstance(contracts, dict) else load_contracts(contracts)
    store = LakeStore(spark, root, on_write)
    known_names = list(specs)
    if batch_of is None:
        landed = landed.withColumn("_batch_id", F.lit(batch_id).cast("bigint"))
        batch_ids = [batch_id]
    else:
        landed = landed.withColumn("_batch_id", batch_of.cast("bigint"))
        # The run's batch ids: one per batch, a short list.
        batch_ids = [r[0] for r in landed.select("_batch_id").distinct().orderBy("_batch_id").collect()]
    done = {c["_batch_id"] for c in store.commits()}
    if done.intersection(batch_ids):
        batch_ids = [b for b in batch_ids if b not in done]
        landed = landed.where(F.col("_batch_id").isin(batch_ids))
    if not batch_ids:
        return []
    first = batch_ids[0]

    # A single batch needs no gathering: its files hold one entity each.
    store.write(stage_records(landed, specs), store.path("staging"), gather=len(batch_ids) > 1)
    staged = store.read(store.path("staging"), among=batch_ids)
    if staged is None:  # the landings held ignored names alone
        store.commit(batch_ids)
        return batch_ids

    clock = clock or utc_now()
    prior = store.registry_before(first)
    stored = {e: store.read(store.bronze_path(e), before=first) for e in specs}
    known = staged.filter(F.col("entity").isin(known_names) & F.col("fingerprint").isNotNull())
    versioned = drift.assign_versions(
        known.select(*ingest.RECORD_ID, "_batch_id", "record_no", "columns", "fingerprint", "record_key", "status", "body"),
        prior, slices, known.select("entity", "landed_at"))

    store.write(versioned.select(
        *ingest.RECORD_ID, "fingerprint", names_text(F.col("columns")).alias("field_names"), "version", "changed", "is_first",
        F.array_join(F.array_sort(F.array_except("columns", "prev_columns")), ",").alias("added"),
        F.array_join(F.array_sort(F.array_except("prev_columns", "columns")), ",").alias("dropped"),
        "columns", "record_key", "status", "_batch_id"), store.path("history"))
    hist = store.read(store.path("history"), among=batch_ids)

    firsts = []
    for e, spec in specs.items():
        ok = versioned.filter((F.col("entity") == e) & (F.col("status") == "ok"))
        seen = stored[e]
        if seen is not None:
            # Stored keys this run could collide with: a semi join against the
            # run's candidate keys lets a small batch be broadcast instead of
            # shuffling every stored key; the anti join then meets only that
            # reduced set.
            seen = seen.select(F.col(spec.key).cast("string").alias("record_key")).join(
                ok.select("record_key").distinct(), "record_key", "left_semi").withColumnRenamed("record_key", spec.key)
        firsts.append(ingest.first_write(ok.select(*ingest.RECORD_ID, "record_key", "_batch_id", "record_no", "version"), spec, seen))
    winners = keep_rows(reduce(DataFrame.unionByName, firsts), "first-writes")
    for e, spec in specs.items():
        loaded = staged_rows(staged, e).join(winners.filter(F.col("entity") == e).select("record_no", "version"), "record_no")
        store.write(ingest.bronze_rows(loaded, spec, clock, keep=["_batch_id"]), store.bronze_path(e))
    store.write(winners.select(*ingest.RECORD_ID, "record_key", "_batch_id"), store.path("loads"))

    rejected = [*ingest.RECORD_ID, F.col("status").alias("reason"), "body"]
    early = staged.filter(F.col("fingerprint").isNull()).select(*rejected, F.lit(None).cast("int").alias("version"), "_batch_id")
    late = versioned.filter(F.col("status") != "ok").select(*rejected, "version", "_batch_id")
    if hist is not None:
        store.write(_registry_rows(hist, prior), store.path("registry"))
    store.write(early.unionByName(late), store.path("quarantine"))

    counts = staged.groupBy("_batch_id", "entity").agg(F.count(F.lit(1)).alias("records"))
    for name, table in (("loaded", "loads"), ("rejected", "quarantine")):
        t = store.read(store.path(table), among=batch_ids)
        if t is None:
            counts = counts.withColumn(name, F.lit(0).cast("bigint"))
        else:
            c = t.groupBy("_batch_id", "entity").agg(F.count(F.lit(1)).alias(name))
            counts = counts.join(c, ["_batch_id", "entity"], "left").withColumn(name, F.coalesce(name, F.lit(0)))
    acct = counts.select("entity", "records", "loaded",
                         (F.col("records") - F.col("loaded") - F.col("rejected")).alias("duplicates"),
                         "rejected", "_batch_id")
    store.write(acct, store.path("accounting"))
    store.commit(batch_ids)
    return batch_ids


def ingest_batch(landed: DataFrame, contracts, root: str, batch_id: int = 0,
                 clock: dt.datetime | None = None, slices: int | None = None, on_write=None) -> DataFrame:
    """Ingest one batch of landings; returns the batch's accounting."""
    ingest_batches(landed, contracts, root, None, batch_id, clock, slices, on_write)
    return _accounting_rows(landed.sparkSession, root, [batch_id])


def _accounting_rows(spark: SparkSession, root: str, among: list[int] | None = None) -> DataFrame:
    # Batches that held ignored names alone leave no rows.
    store = LakeStore(spark, root)
    if among is None:
        return store.table("accounting")
    rows = store.read(store.path("accounting"), among=among)
    return spark.createDataFrame([], TABLES["accounting"]) if rows is None else rows.drop("_batch_id")


def accounting(root: str, spark: SparkSession) -> DataFrame:
    """Per entity prefix, totals over all batches stored under ``root``."""
    return _accounting_rows(spark, root).groupBy("entity").agg(*[F.sum(c).cast("bigint").alias(c)
                                        for c in ("records", "loaded", "duplicates", "rejected")])


def stored_tables(spark: SparkSession, root: str, specs: dict[str, EntitySpec], as_of: int | None = None) -> dict[str, DataFrame]:
    """All bronze tables under ``root``, keyed by entity, optionally as they stood after batch ``as_of``."""
    store = LakeStore(spark, root)
    return {e: store.bronze(e, spec, as_of) for e, spec in specs.items()}


def day_batch(ts):
    """Batch id of a landing time: its UTC date as yyyyMMdd."""
    return F.date_format(ts, "yyyyMMdd").cast("bigint")


def batch_id_of(day: dt.date) -> int:
    return int(day.strftime("%Y%m%d"))
