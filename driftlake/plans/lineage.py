"""Lineage and impact-analysis queries: the warehouse map and drift's reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.operators import drift, lineage
from driftlake.plans.common import ingest_run, tables
from driftlake.plans.run import DEFAULT_CLOCK
from driftlake.session import shared_dir


def column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of each bronze, silver and gold table in ordinal order, counted."""
    catalog, = tables(spark, folder, "catalog_columns")
    return lineage.column_catalog(catalog)


def view_lineage_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Table-level lineage edges extracted from view definition text."""
    scripts, = tables(spark, folder, "view_scripts")
    return lineage.view_edges(scripts)


def _seeds(spark: SparkSession, folder: str) -> DataFrame:
    drifted = drift.drifted_tables(ingest_run(spark, folder).registry_state)
    return drifted.select(F.col("table_name").alias("node"))


def blast_radius_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Tables downstream of a drifted table, the drifted ones excluded."""
    scripts, = tables(spark, folder, "view_scripts")
    return lineage.blast_radius(lineage.view_edges(scripts), _seeds(spark, folder))


def blast_radius_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage edges leaving a drifted or affected table."""
    scripts, = tables(spark, folder, "view_scripts")
    edges = lineage.view_edges(scripts)
    seeds = _seeds(spark, folder)
    return lineage.drift_edges(edges, seeds, lineage.blast_radius(edges, seeds))


def impact_map(spark: SparkSession, folder: str, now=DEFAULT_CLOCK,
               registry_state: DataFrame | None = None) -> dict[str, DataFrame]:
    """The warehouse map: node and edge statuses and the summary.

    ``registry_state`` is a stored registry (entity, version, changed_at, ...);
    without one the registry is derived from the landed files.
    """
    scripts, catalog = tables(spark, folder, "view_scripts", "catalog_columns")
    run = ingest_run(spark, folder)
    return warehouse_map(scripts, catalog, run.entities, registry_state if registry_state is not None else run.registry_state, now)


def warehouse_map(scripts: DataFrame, catalog: DataFrame, entities: DataFrame, registry: DataFrame, now) -> dict[str, DataFrame]:
    """Node and edge statuses and the summary, from view definitions, the column catalog and the registry."""
    # One row per entity, which every part reads.
    shared_dir(registry.sparkSession)
    state = registry.checkpoint()
    drifted = drift.drifted_tables(state)
    seeds = drifted.select(F.col("table_name").alias("node"))
    edges = lineage.view_edges(scripts)
    affected = lineage.blast_radius(edges, seeds)
    carrying = lineage.drift_edges(edges, seeds, affected)
    catalog_tables = lineage.column_catalog(catalog)
    nodes = lineage.node_status(catalog_tables, entities, drifted, affected)
    edge_table = lineage.edge_status(entities, drifted, edges, carrying)
    return {"nodes": nodes, "edges": edge_table, "summary": warehouse_summary(catalog_tables, state, now)}


def warehouse_summary(catalog_tables: DataFrame, registry: DataFrame, now) -> DataFrame:
    """One row: tables and columns of the three layers, and the last schema change."""
    last = drift.last_schema_change(registry, now)
    summary = catalog_tables.agg(F.count(F.lit(1)).alias("tables"),
                                 F.coalesce(F.sum("column_count"), F.lit(0)).cast("bigint").alias("columns"))
    return summary.withColumn("_one", F.lit(1)).join(
        F.broadcast(last.withColumn("_one", F.lit(1))), "_one").drop("_one")


def lineage_node_status(spark: SparkSession, folder: str) -> DataFrame:
    """Map nodes with layer level and drift status."""
    return impact_map(spark, folder)["nodes"]


def lineage_edge_status(spark: SparkSession, folder: str) -> DataFrame:
    """Map edges, raw-to-bronze and view lineage, flagged when carrying drift."""
    return impact_map(spark, folder)["edges"]


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Tables and columns of the three layers, and the last schema change."""
    catalog, = tables(spark, folder, "catalog_columns")
    return warehouse_summary(lineage.column_catalog(catalog), ingest_run(spark, folder).registry_state, DEFAULT_CLOCK)


def lineage_upstream_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For every view, the bronze tables it depends on directly or transitively."""
    scripts, = tables(spark, folder, "view_scripts")
    return lineage.upstream_sources(lineage.view_edges(scripts))


def lineage_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Each lineage node's shortest distance in edges from a bronze table."""
    scripts, = tables(spark, folder, "view_scripts")
    return lineage.depth_from(lineage.view_edges(scripts))


def lineage_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Views that depend on themselves, grouped by strongly connected set."""
    scripts, = tables(spark, folder, "view_scripts")
    return lineage.strongly_connected(lineage.view_edges(scripts))


def catalog_script_mismatch(spark: SparkSession, folder: str, layers=("silver", "gold")) -> DataFrame:
    """Silver and gold views defined in scripts but not catalogued, and the reverse."""
    scripts, catalog = tables(spark, folder, "view_scripts", "catalog_columns")
    defined = lineage.view_targets(scripts).withColumn("_d", F.lit(True))
    catalogued = (catalog.filter(F.col("table_schema").isin(list(layers)))
                  .select(F.concat_ws(".", "table_schema", "table_name").alias("node")).distinct()
                  .withColumn("_c", F.lit(True)))
    layer = F.substring_index(F.col("node"), ".", 1)
    both = defined.join(catalogued, "node", "full").filter(layer.isin(list(layers)))
    return both.filter(F.col("_d").isNull() | F.col("_c").isNull()).select(
        F.col("node").alias("table_name"),
        F.when(F.col("_c").isNull(), "no_catalog").otherwise("no_script").alias("issue"))


# ---- expected results as SQL (DuckDB, input tables as views under their names) ----

VIEW_BLOCKS_CTE = r"""
blocks AS (
  SELECT unnest(b[2:]) AS block
  FROM (SELECT regexp_split_to_array(sql_text, '(?i)CREATE (?:OR REPLACE )?VIEW ') AS b FROM view_scripts)
),
targeted AS (
  SELECT regexp_extract(block, '^\s*([a-zA-Z0-9_]+\.[a-zA-Z0-9_]+)', 1) AS dst, block FROM blocks
),
edges AS (
  SELECT DISTINCT src, dst FROM (
    SELECT dst, unnest(regexp_extract_all(block, '\b((?:bronze|silver|gold)\.[a-zA-Z0-9_]+)\b', 1)) AS src
    FROM targeted WHERE dst <> '')
  WHERE src <> dst
)
"""

VIEW_LINEAGE_EDGES_SQL = "WITH " + VIEW_BLOCKS_CTE + "SELECT src, dst FROM edges"

COLUMN_CATALOG_SQL = """
SELECT table_schema, table_name, count(*) AS column_count,
       string_agg(column_name || ' ' || replace(replace(data_type, 'character varying', 'varchar'),
                                                'timestamp without time zone', 'timestamp'),
                  ', ' ORDER BY ordinal_position) AS columns
FROM (SELECT DISTINCT * FROM catalog_columns WHERE table_schema IN ('bronze', 'silver', 'gold'))
GROUP BY table_schema, table_name
"""

CATALOG_SCRIPT_MISMATCH_SQL = "WITH " + VIEW_BLOCKS_CTE + """,
defined AS (SELECT DISTINCT dst AS node FROM targeted WHERE dst <> ''),
catalogued AS (SELECT DISTINCT table_schema || '.' || table_name AS node FROM catalog_columns
               WHERE table_schema IN ('silver', 'gold'))
SELECT coalesce(d.node, c.node) AS table_name, CASE WHEN c.node IS NULL THEN 'no_catalog' ELSE 'no_script' END AS issue
FROM defined d FULL JOIN catalogued c ON d.node = c.node
WHERE (d.node IS NULL OR c.node IS NULL) AND split_part(coalesce(d.node, c.node), '.', 1) IN ('silver', 'gold')
"""

LINEAGE_DEPTH_SQL = "WITH RECURSIVE " + VIEW_BLOCKS_CTE + """,
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
walk(node, depth) AS (
  SELECT node, 0 FROM nodes WHERE starts_with(node, 'bronze.')
  UNION
  SELECT e.dst, w.depth + 1 FROM walk w JOIN edges e ON e.src = w.node
  WHERE w.depth < (SELECT count(*) FROM nodes)
)
SELECT n.node, CAST(min(w.depth) AS INTEGER) AS depth FROM nodes n LEFT JOIN walk w USING (node) GROUP BY n.node
"""

LINEAGE_UPSTREAM_SOURCES_SQL = "WITH RECURSIVE " + VIEW_BLOCKS_CTE + """,
reach(source, node) AS (
  SELECT src, dst FROM edges WHERE starts_with(src, 'bronze.')
  UNION
  SELECT r.source, e.dst FROM reach r JOIN edges e ON e.src = r.node
),
targets AS (SELECT DISTINCT dst AS node FROM edges)
SELECT t.node, coalesce(string_agg(DISTINCT r.source, ',' ORDER BY r.source), '') AS bronze_sources,
       count(DISTINCT r.source) AS source_count
FROM targets t LEFT JOIN reach r USING (node) GROUP BY t.node
"""
