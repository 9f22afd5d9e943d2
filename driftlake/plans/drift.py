"""Queries over landed files: event records, routing, shapes and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.contracts import load_contracts
from driftlake.operators import drift
from driftlake.plans.common import ingest_run, tables
from driftlake.plans.run import DEFAULT_CLOCK
from driftlake.session import spread
from driftlake.sources.landed import entity_prefix, event_records, nan_fields

RECORD_ID = ["file_name", "landed_at", "line_no", "entity"]


def json_event_source(spark: SparkSession, folder: str) -> DataFrame:
    """One record per JSON event of every .json landing, unparseable ones kept."""
    landed, = tables(spark, folder, "landed_files")
    return event_records(spread(landed)).select(*RECORD_ID, "parse_ok", "field_names")


def route_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Landings per file-name prefix and disposition: routed, ignored or unknown."""
    landed, contracts = tables(spark, folder, "landed_files", "entity_contracts")
    known = list(load_contracts(contracts))
    prefix = entity_prefix(F.col("file_name"))
    disposition = (F.when(~F.col("file_name").endswith(".json"), "ignored")
                   .when(prefix.isin(known), "routed").otherwise("unknown"))
    return landed.groupBy(prefix.alias("prefix"), disposition.alias("disposition")).agg(
        F.count(F.lit(1)).alias("files"))


def infer_event_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed known-entity event with its sorted top-level field names."""
    return ingest_run(spark, folder).known.select(*RECORD_ID, F.col("field_names").alias("columns"))


def schema_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct shapes per entity by fingerprint, with counts and first/last landing."""
    shaped = drift.with_shape(ingest_run(spark, folder).known)
    return drift.shape_catalogue(shaped)


def assign_schema_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's observed schema version per entity, in arrival order."""
    return ingest_run(spark, folder).versioned.select(*RECORD_ID, "fingerprint", "version")


def schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Fields added and dropped at each shape change."""
    return drift.schema_changes(ingest_run(spark, folder).versioned)


def drift_log(spark: SparkSession, folder: str) -> DataFrame:
    """OK or DRIFT line per record, with version and change detail."""
    return drift.drift_log(ingest_run(spark, folder).versioned)


def schema_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Latest shape, version and record count per contract entity."""
    run = ingest_run(spark, folder)
    return drift.registry_report(run.registry_state, run.entities)


def drifted_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze tables whose entity's version passed 1."""
    return drift.drifted_tables(ingest_run(spark, folder).registry_state)


def last_schema_change(spark: SparkSession, folder: str, now=DEFAULT_CLOCK) -> DataFrame:
    """Latest registry change to the minute, else ``now``."""
    return drift.last_schema_change(ingest_run(spark, folder).registry_state, now)


def registry_history(spark: SparkSession, folder: str) -> DataFrame:
    """The change log behind the registry: every version each entity reached,
    with its shape and the landing that introduced it."""
    return drift.registry_history(ingest_run(spark, folder).versioned)


def drift_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity and landing day: records, shape changes and distinct shapes."""
    return drift.drift_rate_by_day(ingest_run(spark, folder).versioned)


def producer_version_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity and producer schema_version: records, shapes, greatest version."""
    return drift.producer_version_shapes(ingest_run(spark, folder).versioned)


def field_type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity and field: records having it and the JSON types seen."""
    return drift.field_types(ingest_run(spark, folder).known)


def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Bare NaN values per entity and field, and whether the field is a contract column."""
    landed, contracts = tables(spark, folder, "landed_files", "entity_contracts")
    specs = load_contracts(contracts)
    recs = nan_fields(spread(landed)).filter(F.col("parse_ok") & F.col("entity").isin(list(specs)))
    per_field = recs.select("entity", F.explode("nan_fields").alias("field_name")).groupBy(
        "entity", "field_name").agg(F.count(F.lit(1)).alias("nan_records"))
    known_cols = spark.createDataFrame([(s.name, c.name) for s in specs.values() for c in s.columns],
                                       "entity string, field_name string").withColumn("known", F.lit(True))
    return (per_field.join(F.broadcast(known_cols), ["entity", "field_name"], "left")
            .select("entity", "field_name", "nan_records", F.coalesce("known", F.lit(False)).alias("known")))


def rescue_unknown_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed known-entity record with the names of its rescued fields."""
    run = ingest_run(spark, folder)
    contract = {name: spec.column_names for name, spec in run.specs.items()}
    known_names = F.element_at(F.create_map(*[x for e, cols in contract.items()
                                              for x in (F.lit(e), F.array(*[F.lit(c) for c in cols]))]),
                               F.col("entity"))
    names = F.array_sort(F.map_keys("fields"))
    return run.known.select(*RECORD_ID, F.array_join(F.array_except(names, known_names), ",")
                            .alias("rescued_fields"))


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per prefix: landings, files, files landing more than once and the largest gap."""
    landed, = tables(spark, folder, "landed_files")
    per_file = landed.groupBy(entity_prefix(F.col("file_name")).alias("prefix"), "file_name").agg(
        F.count(F.lit(1)).alias("n"),
        ((F.unix_micros(F.max("landed_at").cast("timestamp")) - F.unix_micros(F.min("landed_at").cast("timestamp")))
         / F.lit(1e6)).alias("gap"))
    return per_file.groupBy("prefix").agg(
        F.sum("n").cast("bigint").alias("landings"), F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("n") >= 2, True)).alias("redelivered_files"),
        F.coalesce(F.max(F.when(F.col("n") >= 2, F.col("gap"))), F.lit(0.0)).alias("max_gap_seconds"))


def approx_landing_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate landing-delay quantiles (landed_at minus emitted_at) per entity."""
    from driftlake.functions.coerce import coerce
    from driftlake.functions.json import field
    run = ingest_run(spark, folder)
    emitted = coerce(field(F.col("fields"), "emitted_at"), "timestamp_ntz")
    lat = run.known.select("entity", "landed_at", emitted.alias("emitted_at")).filter(
        F.col("emitted_at").isNotNull())
    seconds = ((F.unix_micros(F.col("landed_at").cast("timestamp"))
                - F.unix_micros(F.col("emitted_at").cast("timestamp"))) / F.lit(1e6))
    q = F.percentile_approx(seconds, [0.5, 0.95, 0.99], 10_000)
    return lat.groupBy("entity").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "entity", "records", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"),
        F.col("q")[2].alias("p99_s"))


# ---- expected results as SQL (DuckDB, input tables as views under their names) ----

# Records of every .json landing: JSON Lines when every non-blank line is an
# object, else the whole body as one record.
EVENT_RECORDS_CTE = r"""
landings AS (
  SELECT file_name, landed_at, body,
         list_filter(list_transform(string_split(body, chr(10)),
                                    lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS lines
  FROM landed_files WHERE file_name LIKE '%.json'
),
shaped AS (
  SELECT *, len(lines) > 0 AND list_bool_and(list_transform(
              lines, lambda x: coalesce(try(json_valid(x) AND json_type(x) = 'OBJECT'), false))) AS per_line
  FROM landings
),
docs AS (
  SELECT file_name, landed_at, unnest(lines) AS doc, unnest(range(1, len(lines) + 1)) AS i
  FROM shaped WHERE per_line
  UNION ALL
  SELECT file_name, landed_at, body AS doc, 1 AS i FROM shaped WHERE NOT per_line
),
records AS (
  SELECT file_name, CAST(landed_at AS TIMESTAMP) AS landed_at, CAST(i AS INTEGER) AS line_no,
         split_part(file_name, '_', 1) AS entity,
         coalesce(try(json_valid(doc) AND json_type(doc) = 'OBJECT'), false) AS parse_ok, doc
  FROM docs
),
parsed AS (
  SELECT *, list_sort(list_distinct(json_keys(doc))) AS names,
         array_to_string(list_sort(list_distinct(json_keys(doc))), ',') AS field_names
  FROM records
  WHERE parse_ok AND entity IN (SELECT DISTINCT entity FROM entity_contracts)
),
lagged AS (
  SELECT *, md5(field_names) AS fingerprint,
         lag(md5(field_names)) OVER w AS prev_fp, lag(names) OVER w AS prev_names
  FROM parsed
  WINDOW w AS (PARTITION BY entity ORDER BY landed_at, file_name, line_no)
),
versioned AS (
  -- Exact copies of a landing tie in arrival order; the range frame counts them together.
  SELECT *, CAST(1 + sum(CASE WHEN prev_fp IS NOT NULL AND fingerprint <> prev_fp THEN 1 ELSE 0 END)
                 OVER (PARTITION BY entity ORDER BY landed_at, file_name, line_no
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS version
  FROM lagged
)
"""

JSON_EVENT_SOURCE_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT file_name, landed_at, line_no, entity, parse_ok,
       CASE WHEN parse_ok THEN array_to_string(list_sort(list_distinct(json_keys(doc))), ',') END AS field_names
FROM records
"""

ROUTE_ENTITIES_SQL = """
SELECT split_part(file_name, '_', 1) AS prefix,
       CASE WHEN NOT suffix(file_name, '.json') THEN 'ignored'
            WHEN split_part(file_name, '_', 1) IN (SELECT entity FROM entity_contracts) THEN 'routed'
            ELSE 'unknown' END AS disposition,
       count(*) AS files
FROM landed_files GROUP BY ALL
"""

INFER_EVENT_SCHEMA_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT file_name, landed_at, line_no, entity, field_names AS columns FROM parsed
"""

SCHEMA_FINGERPRINT_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT entity, md5(field_names) AS fingerprint, any_value(field_names) AS columns, count(*) AS records,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM parsed GROUP BY entity, md5(field_names)
"""

ASSIGN_SCHEMA_VERSION_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT file_name, landed_at, line_no, entity, fingerprint, version FROM versioned
"""

SCHEMA_DIFF_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT file_name, landed_at, line_no, entity, version,
       array_to_string(list_sort(list_filter(names, lambda x: NOT list_contains(prev_names, x))), ',') AS added,
       array_to_string(list_sort(list_filter(prev_names, lambda x: NOT list_contains(names, x))), ',') AS dropped
FROM versioned WHERE prev_fp IS NOT NULL AND fingerprint <> prev_fp
"""

DRIFT_LOG_SQL = "WITH " + EVENT_RECORDS_CTE + """,
diffs AS (
  SELECT *, prev_fp IS NOT NULL AND fingerprint <> prev_fp AS changed,
         array_to_string(list_sort(list_filter(names, lambda x: NOT list_contains(prev_names, x))), ',') AS added,
         array_to_string(list_sort(list_filter(prev_names, lambda x: NOT list_contains(names, x))), ',') AS dropped
  FROM versioned
)
SELECT file_name, landed_at, line_no, entity, version,
       CASE WHEN changed THEN 'DRIFT' ELSE 'OK' END AS status,
       CASE WHEN changed THEN concat_ws(' | ', CASE WHEN added <> '' THEN 'added: ' || added END,
                                        CASE WHEN dropped <> '' THEN 'dropped: ' || dropped END)
            ELSE '' END AS detail
FROM diffs
"""

SCHEMA_REGISTRY_SQL = "WITH " + EVENT_RECORDS_CTE + """,
last AS (
  SELECT entity, arg_max(fingerprint, (landed_at, file_name, line_no)) AS fingerprint,
         arg_max(field_names, (landed_at, file_name, line_no)) AS columns,
         max(version) AS version, count(*) AS records
  FROM versioned GROUP BY entity
)
SELECT e.entity, l.fingerprint, coalesce(l.columns, '') AS columns,
       CAST(coalesce(l.version, 0) AS INTEGER) AS version, CAST(coalesce(l.records, 0) AS BIGINT) AS records
FROM (SELECT DISTINCT entity FROM entity_contracts) e LEFT JOIN last l USING (entity)
"""

DRIFTED_TABLES_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT 'bronze.' || entity AS table_name FROM versioned GROUP BY entity HAVING max(version) > 1
"""

DRIFT_RATE_BY_DAY_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT entity, CAST(landed_at AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE prev_fp IS NOT NULL AND fingerprint <> prev_fp) AS drifts,
       count(DISTINCT fingerprint) AS shapes
FROM versioned GROUP BY ALL
"""

LAST_SCHEMA_CHANGE_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT strftime(coalesce(max(landed_at) FILTER (WHERE prev_fp IS NULL OR fingerprint <> prev_fp),
                         TIMESTAMP '2026-05-02 00:00:00'), '%Y-%m-%d %H:%M') AS last_change
FROM versioned
"""

REDELIVERY_REPORT_SQL = """
WITH per_file AS (
  SELECT split_part(file_name, '_', 1) AS prefix, file_name, count(*) AS n,
         (epoch_us(max(landed_at)) - epoch_us(min(landed_at))) / 1e6 AS gap
  FROM landed_files GROUP BY ALL
)
SELECT prefix, CAST(sum(n) AS BIGINT) AS landings, count(*) AS files,
       count(*) FILTER (WHERE n >= 2) AS redelivered_files,
       CAST(coalesce(max(gap) FILTER (WHERE n >= 2), 0) AS DOUBLE) AS max_gap_seconds
FROM per_file GROUP BY prefix
"""
