"""One ingestion run over landed files, as lazily built DataFrames.

``IngestRun`` wires the operators together: landings → event records →
conformed records → rejects and first writes → bronze tables → silver and gold.
Each entity has a branch of its own, whose filter reaches the scan, so a file is
parsed only by the branch that needs it.

Versions are planned only for results that return them. The drift queries number
bare shapes without payloads; bronze tables with their system columns number the
conformed rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlake.contracts import EntitySpec, entities_frame, load_contracts
from driftlake.operators import commerce, drift, ingest
from driftlake.sources.landed import entity_prefix, event_records

# Clock of the ingest when a job is given none: stamps _ingested_at and stands
# in for "now" in reports, so repeated runs give identical tables.
DEFAULT_CLOCK = dt.datetime(2026, 5, 2, 0, 0, 0)


class IngestRun:
    """Landed files of one run, with the stored state of earlier runs.

    ``prior`` is the registry stored by earlier runs (entity, fingerprint,
    columns, version, records, changed_at) and ``stored`` maps an entity to
    its stored bronze rows, whose keys are never loaded again.
    """

    def __init__(self, landed: DataFrame, contracts: DataFrame | dict[str, EntitySpec],
                 clock: dt.datetime = DEFAULT_CLOCK, prior: DataFrame | None = None,
                 stored: dict[str, DataFrame] | None = None, slices: int | None = None):
        self.spark = landed.sparkSession
        self.landed = landed
        self.specs = contracts if isinstance(contracts, dict) else load_contracts(contracts)
        self.clock = clock
        self.prior = prior
        self.stored = stored or {}
        self.slices = slices

    # ---- records and drift -------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        """Every record of every .json landing (json_event_source)."""
        return event_records(self.landed, keep_text=True)

    @cached_property
    def known(self) -> DataFrame:
        """Parsed records of contract entities."""
        return self.records.filter(F.col("parse_ok") & F.col("entity").isin(list(self.specs)))

    @cached_property
    def arrivals(self) -> DataFrame:
        """(entity, landed_at) of known-entity landings, before parsing."""
        return (self.landed.filter(F.col("file_name").endswith(".json"))
                .select(entity_prefix(F.col("file_name")).alias("entity"), "landed_at")
                .filter(F.col("entity").isin(list(self.specs))))

    def with_versions(self, records: DataFrame) -> DataFrame:
        return drift.assign_versions(records, self.prior, self.slices, self.arrivals)

    @cached_property
    def versioned(self) -> DataFrame:
        """Shape and version of every known record, without its payload."""
        shaped = drift.with_shape(self.known)
        return self.with_versions(shaped.select(
            *ingest.RECORD_ID, "field_names", "columns", "fingerprint",
            drift.producer_version(F.col("fields")).alias("producer_version")))

    @cached_property
    def registry_state(self) -> DataFrame:
        return drift.registry_state(self.versioned, self.prior)

    @cached_property
    def entities(self) -> DataFrame:
        return entities_frame(self.spark, self.specs)

    # ---- conform, reject, first write ------------------------------------
    def conformed(self, entity: str, versions: bool = False, columns: list[str] | None = None) -> DataFrame:
        """The entity's parsed records as typed rows, with ``version`` if wanted.

        ``columns`` names the contract columns to keep, by default all.
        """
        spec = self.specs[entity]
        kept = [*ingest.RECORD_ID, "record_key", "status", "row", "_rescued_data"]
        if not versions:
            return ingest.conform(self.known, spec).select(*kept)
        shaped = ingest.conform(drift.with_shape(self.known), spec).select(*kept, "columns", "fingerprint")
        if columns is not None:
            shaped = shaped.withColumn("row", F.struct(*[F.col("row").getField(c).alias(c) for c in columns]))
        return self.with_versions(shaped).select(*kept, "version")

    @cached_property
    def statuses(self) -> DataFrame:
        return ingest.conform_status(self.known, self.specs)

    @cached_property
    def rejects(self) -> DataFrame:
        return ingest.reject_reason(self.records, self.specs)

    def winners(self, entity: str, versions: bool = False, columns: list[str] | None = None) -> DataFrame:
        ok = self.conformed(entity, versions, columns).filter(F.col("status") == "ok").drop("status")
        return ingest.first_write(ok, self.specs[entity], self.stored.get(entity))

    def bronze(self, entity: str, keys_only: bool = False) -> DataFrame:
        """New bronze rows with all system columns.

        With ``keys_only`` the key is the only contract column, so that versions are
        worked out on narrow rows.
        """
        spec = self.specs[entity]
        if not keys_only:
            return ingest.bronze_rows(self.winners(entity, versions=True), spec, self.clock)
        narrow = replace(spec, columns=tuple(c for c in spec.columns if c.name == spec.key))
        return ingest.bronze_rows(self.winners(entity, versions=True, columns=narrow.column_names), narrow, self.clock)

    # ---- silver and gold ---------------------------------------------------
    def table(self, entity: str) -> DataFrame:
        """The entity's bronze table without observed versions: stored rows plus this run's new rows."""
        new = ingest.bronze_rows(self.winners(entity), self.specs[entity], self.clock)
        stored = self.stored.get(entity)
        return new if stored is None else stored.select(*new.columns).unionByName(new)

    @cached_property
    def silver(self) -> DataFrame:
        return commerce.cleaned_orders(self.table("orders"), self.table("customers"),
                                       self.table("items"), self.table("payments"))

    @cached_property
    def accounting(self) -> DataFrame:
        """Per entity prefix of .json landings: records, loaded, duplicates, rejected."""
        per_record = self.records.groupBy("entity").agg(F.count(F.lit(1)).alias("records"))
        rejected = self.rejects.groupBy("entity").agg(F.count(F.lit(1)).alias("rejected"))
        loaded = None
        for e in self.specs:
            part = self.winners(e).agg(F.count(F.lit(1)).alias("loaded")).select(
                F.lit(e).alias("entity"), "loaded")
            loaded = part if loaded is None else loaded.unionByName(part)
        out = (per_record.join(rejected, "entity", "left").join(loaded, "entity", "left")
               .select("entity", "records",
                       F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
                       F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected")))
        return out.select("entity", "records", "loaded",
                          (F.col("records") - F.col("loaded") - F.col("rejected")).alias("duplicates"),
                          "rejected")
