"""Schema drift: fingerprints, versions, diffs, the drift log and the registry.

An event's *shape* is its set of top-level field names. Its fingerprint is the
MD5 of the names sorted by code point and joined by commas, so key order and
value types do not matter. Per entity, in arrival order, the version starts at
1 and rises by one whenever a record's fingerprint differs from the previous
record's: versions count transitions, so shapes A, B, A give 1, 2, 3.

Versions are computed on range slices of the arrival order (see
``operators.sequence``): each slice is numbered on its own, and a summary of
one row per slice (first and last shape, inner changes) carries the counts
across slice boundaries and from a stored registry of earlier runs. Only the
columns that a caller passes are sorted and stored, so payloads stay out unless
they are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftlake.functions.json import field, fingerprint, json_kind, names_text, sorted_names
from driftlake.operators.sequence import BUCKET, time_slices
from driftlake.session import keep_rows
from driftlake.sources.landed import ARRIVAL_ORDER

ORDER = list(ARRIVAL_ORDER)
REGISTRY_SCHEMA = "entity string, fingerprint string, columns array<string>, version int, records bigint"


def _order_struct():
    return F.struct(*ORDER)


def with_shape(records: DataFrame) -> DataFrame:
    """Add ``columns`` (sorted names) and ``fingerprint`` to parsed records."""
    return (records.withColumn("columns", sorted_names(F.col("fields")))
            .withColumn("fingerprint", fingerprint(names_text(F.col("columns")))))


def changes_within_slices(records: DataFrame, slices: int | None = None,
                          arrivals: DataFrame | None = None) -> DataFrame:
    """Shape changes counted within each (entity, slice) of the arrival order."""
    recs = time_slices(records, "entity", "landed_at", slices, arrivals)
    w = Window.partitionBy("entity", BUCKET).orderBy(*ORDER)
    return (recs.withColumn("_prev_fp", F.lag("fingerprint").over(w))
            .withColumn("_prev_cols", F.lag("columns").over(w))
            .withColumn("_step", (F.col("_prev_fp").isNotNull()
                                  & (F.col("fingerprint") != F.col("_prev_fp"))).cast("int"))
            .withColumn("_run", F.sum("_step").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))


def assign_versions(records: DataFrame, prior: DataFrame | None = None,
                    slices: int | None = None, arrivals: DataFrame | None = None) -> DataFrame:
    """Number each entity's shape changes in arrival order.

    ``records`` are parsed records of known entities with their shape
    (``with_shape``) and whatever other columns the result should carry. They are
    stored once, since both the slices' summary and the result read them.
    ``prior`` is a registry of earlier records (entity, fingerprint, columns,
    version); versions then continue from it. Adds columns ``version``,
    ``prev_columns`` (NULL for an entity's first record), ``changed`` (the
    version rose at this record) and ``is_first`` (the entity's first record ever). ``arrivals`` (entity,
    landed_at), such as the landings before parsing, sizes the slices without
    parsing twice.
    """
    recs = keep_rows(changes_within_slices(records, slices, arrivals), "versions")
    shape = F.struct("fingerprint", "columns")
    summary = recs.groupBy("entity", BUCKET).agg(
        F.min_by(shape, _order_struct()).alias("_first"),
        F.max_by(shape, _order_struct()).alias("_last"),
        F.sum("_step").alias("_inner"))
    ws = Window.partitionBy("entity").orderBy(BUCKET)
    summary = (summary.withColumn("_b_fp", F.lag("_last.fingerprint").over(ws))
               .withColumn("_b_cols", F.lag("_last.columns").over(ws)))
    base = F.lit(1)
    if prior is not None:
        p = prior.select("entity", F.col("fingerprint").alias("_p_fp"),
                         F.col("columns").alias("_p_cols"), F.col("version").alias("_p_version"))
        summary = summary.join(F.broadcast(p.filter(F.col("_p_version") >= 1)), "entity", "left")
        summary = (summary.withColumn("_b_fp", F.coalesce("_b_fp", "_p_fp"))
                   .withColumn("_b_cols", F.coalesce("_b_cols", "_p_cols")))
        base = F.coalesce(F.col("_p_version"), F.lit(1))
    boundary = (F.col("_b_fp").isNotNull() & (F.col("_first.fingerprint") != F.col("_b_fp"))).cast("int")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary.withColumn("_boundary", boundary)
               .withColumn("_offset", base + F.coalesce(
                   F.sum(F.col("_boundary") + F.col("_inner")).over(before), F.lit(0)) + F.col("_boundary"))
               .select("entity", BUCKET, "_offset", "_b_fp", "_b_cols"))

    # One row per (entity, slice): bounded by entities times slices.
    out = recs.join(F.broadcast(summary), ["entity", BUCKET])
    prev_fp = F.coalesce("_prev_fp", "_b_fp")
    return (out.withColumn("version", (F.col("_offset") + F.col("_run")).cast("int"))
            .withColumn("prev_columns", F.coalesce("_prev_cols", "_b_cols"))
            .withColumn("changed", F.coalesce(prev_fp.isNotNull() & (F.col("fingerprint") != prev_fp),
                                              F.lit(False)))
            .withColumn("is_first", prev_fp.isNull())
            .drop("_prev_fp", "_prev_cols", "_step", "_run", "_offset", "_b_fp", "_b_cols", BUCKET))


def _joined_sorted(arr):
    return F.array_join(F.array_sort(arr), ",")


def schema_changes(versioned: DataFrame) -> DataFrame:
    """One row per record whose version rose: fields added and dropped
    relative to the entity's previous record, sorted and comma-joined."""
    return (versioned.filter("changed")
            .select("file_name", "landed_at", "line_no", "entity", "version",
                    _joined_sorted(F.array_except("columns", "prev_columns")).alias("added"),
                    _joined_sorted(F.array_except("prev_columns", "columns")).alias("dropped")))


def drift_log(versioned: DataFrame) -> DataFrame:
    """One OK or DRIFT line per record, with its version and the change."""
    added = _joined_sorted(F.array_except("columns", "prev_columns"))
    dropped = _joined_sorted(F.array_except("prev_columns", "columns"))
    detail = F.concat_ws(" | ", F.when(added != "", F.concat(F.lit("added: "), added)),
                         F.when(dropped != "", F.concat(F.lit("dropped: "), dropped)))
    return versioned.select(
        "file_name", "landed_at", "line_no", "entity", "version",
        F.when(F.col("changed"), "DRIFT").otherwise("OK").alias("status"),
        F.when(F.col("changed"), detail).otherwise("").alias("detail"))


def shape_catalogue(versioned: DataFrame) -> DataFrame:
    """Distinct shapes per entity with how often and when each was seen."""
    return versioned.groupBy("entity", "fingerprint").agg(
        F.first("field_names").alias("columns"), F.count(F.lit(1)).alias("records"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))


def registry_state(versioned: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Latest shape per seen entity: fingerprint, columns, version, records and
    ``changed_at`` (landing time of the latest record that changed it)."""
    state = versioned.groupBy("entity").agg(
        F.max_by(F.struct("fingerprint", "columns", "version"), _order_struct()).alias("_l"),
        F.count(F.lit(1)).alias("records"),
        F.max(F.when(F.col("changed") | F.col("is_first"), F.col("landed_at"))).alias("changed_at"))
    state = state.select("entity", "_l.fingerprint", "_l.columns", "_l.version", "records", "changed_at")
    if prior is None:
        return state
    p = prior.select("entity", "fingerprint", "columns", "version", "records", "changed_at")
    both = p.alias("p").join(state.alias("s"), "entity", "full")
    pick = F.col("s.version").isNotNull()
    return both.select(
        "entity",
        F.when(pick, F.col("s.fingerprint")).otherwise(F.col("p.fingerprint")).alias("fingerprint"),
        F.when(pick, F.col("s.columns")).otherwise(F.col("p.columns")).alias("columns"),
        F.when(pick, F.col("s.version")).otherwise(F.col("p.version")).alias("version"),
        (F.coalesce("p.records", F.lit(0)) + F.coalesce("s.records", F.lit(0))).alias("records"),
        F.greatest("p.changed_at", "s.changed_at").alias("changed_at"))


def registry_report(state: DataFrame, entities: DataFrame) -> DataFrame:
    """One row per contract entity; unseen ones have version 0 and no shape."""
    return (entities.join(state, "entity", "left")
            .select("entity", "fingerprint",
                    F.coalesce(F.array_join("columns", ","), F.lit("")).alias("columns"),
                    F.coalesce("version", F.lit(0)).cast("int").alias("version"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def drifted_tables(state: DataFrame, layer: str = "bronze") -> DataFrame:
    """Tables of entities whose version passed 1. Drift is permanent: a shape
    that later reverts still counts."""
    return state.filter(F.col("version") > 1).select(
        F.concat(F.lit(layer + "."), F.col("entity")).alias("table_name"))


def last_schema_change(state: DataFrame, now) -> DataFrame:
    """Latest registry change to the minute; ``now`` when there is none."""
    latest = state.agg(F.max("changed_at").alias("t"))
    return latest.select(F.date_format(F.coalesce(F.col("t"), F.lit(now).cast("timestamp_ntz")),
                                       "yyyy-MM-dd HH:mm").alias("last_change"))


def drift_rate_by_day(versioned: DataFrame) -> DataFrame:
    """Per entity and landing day: records, shape changes and distinct shapes."""
    return versioned.groupBy("entity", F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("changed"), True)).alias("drifts"),
        F.countDistinct("fingerprint").alias("shapes"))


def producer_version(fields):
    """The producer's ``schema_version``, read only when it is an integral JSON number."""
    v = field(fields, "schema_version")
    as_dec = F.try_variant_get(v, "$", "decimal(38,10)")
    integral = (json_kind(v) == "number") & (as_dec == F.floor(as_dec))
    return F.when(integral, as_dec.try_cast("int"))


def producer_version_shapes(versioned: DataFrame) -> DataFrame:
    """Per entity and ``producer_version``: records, distinct shapes and the
    greatest observed version."""
    return versioned.groupBy("entity", "producer_version").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("fingerprint").alias("shapes"),
        F.max("version").alias("max_version"))


def field_types(records: DataFrame) -> DataFrame:
    """Per entity and top-level field: records having it and the JSON types seen."""
    fields = records.select("entity", F.explode("fields").alias("field_name", "v"))
    return fields.groupBy("entity", "field_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_join(F.array_sort(F.collect_set(json_kind(F.col("v")))), ",").alias("json_types"))


def registry_history(versioned: DataFrame) -> DataFrame:
    """Every registry change: each entity's first record and every record whose
    shape differs from its predecessor's, with the new version and shape."""
    return versioned.filter(F.col("changed") | F.col("is_first")).select(
        "entity", "version", "fingerprint", F.col("field_names").alias("columns"),
        F.col("landed_at").alias("changed_at"), "file_name", "line_no")
