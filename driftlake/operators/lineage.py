"""Table-level lineage of warehouse views and the reach of schema drift.

Edges come from view definition text: each script is cut before every
``CREATE VIEW`` / ``CREATE OR REPLACE VIEW`` (any case); a block's target is
the ``schema.name`` right after the header, and every lower-case, unquoted
``layer.name`` in the block is a source. Lineage is textual, so comments and
trailing statements add edges, as they would for a reader of the script.

Graph walks are iterative DataFrame jobs over node and edge tables of any
size: each round joins the frontier with the edges, drops what was already
visited and checkpoints the state, until the frontier is empty. Nothing is
collected to the driver except the frontier's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlake.session import shared_dir

LAYERS = ("bronze", "silver", "gold")
LEVELS = {"raw": 0, "bronze": 1, "silver": 2, "gold": 3}
OTHER_LEVEL = 4

# Header that starts a view block, matched in any case.
VIEW_HEADER = r"(?i)CREATE (?:OR REPLACE )?VIEW "
# Target right after the header: schema.name of letters, digits, underscores.
VIEW_TARGET = r"^\s*([a-zA-Z0-9_]+\.[a-zA-Z0-9_]+)"
# Type names shortened in the catalog.
TYPE_SHORT_NAMES = (("character varying", "varchar"), ("timestamp without time zone", "timestamp"))


def source_pattern(layers=LAYERS) -> str:
    """Whole-word, lower-case, unquoted ``layer.name`` references."""
    return r"\b((?:" + "|".join(layers) + r")\.[a-zA-Z0-9_]+)\b"


def view_edges(scripts: DataFrame, layers=LAYERS) -> DataFrame:
    """Distinct (src, dst) lineage edges of the view scripts, src != dst."""
    blocks = scripts.select(F.posexplode(F.split("sql_text", VIEW_HEADER, -1)).alias("pos", "block"))
    blocks = blocks.filter(F.col("pos") > 0).select(
        F.regexp_extract("block", VIEW_TARGET, 1).alias("dst"), "block")
    blocks = blocks.filter(F.col("dst") != "")
    refs = blocks.select("dst", F.explode(F.regexp_extract_all("block", F.lit(source_pattern(layers)), F.lit(1)))
                         .alias("src"))
    return refs.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def view_targets(scripts: DataFrame) -> DataFrame:
    """Targets of all view blocks, whether or not they have sources."""
    blocks = scripts.select(F.posexplode(F.split("sql_text", VIEW_HEADER, -1)).alias("pos", "block"))
    return (blocks.filter(F.col("pos") > 0)
            .select(F.regexp_extract("block", VIEW_TARGET, 1).alias("node"))
            .filter(F.col("node") != "").distinct())


def _settle(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def reachable(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Nodes reachable from any seed along one or more edges (column ``node``).

    A seed is included only when a path leads back to it.
    """
    e = edges.select("src", "dst").distinct()
    frontier = _settle(seeds.select("node").distinct())
    visited = None
    while True:
        step = frontier.join(e, frontier["node"] == e["src"]).select(F.col("dst").alias("node")).distinct()
        new = step if visited is None else step.join(visited, "node", "left_anti")
        new = _settle(new)
        if new.isEmpty():
            break
        visited = new if visited is None else _settle(visited.unionByName(new))
        frontier = new
    if visited is None:
        return seeds.sparkSession.createDataFrame([], "node string")
    return visited


def blast_radius(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Nodes downstream of a seed, seeds themselves excluded."""
    return reachable(edges, seeds).join(seeds.select("node"), "node", "left_anti")


def drift_edges(edges: DataFrame, seeds: DataFrame, affected: DataFrame) -> DataFrame:
    """Edges leaving a seed or an affected node."""
    carriers = seeds.select("node").unionByName(affected.select("node")).distinct()
    return edges.join(carriers, edges["src"] == carriers["node"], "left_semi").select("src", "dst")


def depth_from(edges: DataFrame, start_prefix: str = "bronze.") -> DataFrame:
    """Each node's least number of edges from a node named ``start_prefix*``;
    0 for such nodes, NULL when unreachable."""
    e = edges.select("src", "dst").distinct()
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    found = _settle(nodes.filter(F.col("node").startswith(start_prefix)).withColumn("depth", F.lit(0)))
    frontier, d = found, 0
    while True:
        d += 1
        step = (frontier.join(e, frontier["node"] == e["src"]).select(F.col("dst").alias("node")).distinct()
                .join(found, "node", "left_anti").withColumn("depth", F.lit(d)))
        step = _settle(step)
        if step.isEmpty():
            break
        found = _settle(found.unionByName(step))
        frontier = step
    return nodes.join(found, "node", "left").select("node", F.col("depth").cast("int"))


def upstream_sources(edges: DataFrame, source_prefix: str = "bronze.") -> DataFrame:
    """For each edge target: the ``source_prefix*`` nodes it is reachable from,
    sorted and comma-joined, and their number."""
    e = edges.select("src", "dst").distinct()
    pairs = _settle(e.filter(F.col("src").startswith(source_prefix))
                    .select(F.col("src").alias("source"), F.col("dst").alias("node")).distinct())
    frontier = pairs
    while True:
        step = (frontier.join(e, frontier["node"] == e["src"])
                .select("source", F.col("dst").alias("node")).distinct()
                .join(pairs, ["source", "node"], "left_anti"))
        step = _settle(step)
        if step.isEmpty():
            break
        pairs = _settle(pairs.unionByName(step))
        frontier = step
    targets = e.select(F.col("dst").alias("node")).distinct()
    per_node = pairs.groupBy("node").agg(F.array_sort(F.collect_set("source")).alias("s"))
    return targets.join(per_node, "node", "left").select(
        "node", F.coalesce(F.array_join("s", ","), F.lit("")).alias("bronze_sources"),
        F.coalesce(F.size("s"), F.lit(0)).cast("bigint").alias("source_count"))


def _dealt(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that is shuffled, never broadcast.

    A walk joins the graph's tables in every round, and each broadcast would pass one
    of them through the driver.
    """
    return df.hint("merge")


def _within(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges with both ends in ``nodes``."""
    return (edges.join(_dealt(nodes.withColumnRenamed("node", "src")), "src", "left_semi")
            .join(_dealt(nodes.withColumnRenamed("node", "dst")), "dst", "left_semi"))


def _trim(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeatedly drop nodes without an incoming or an outgoing edge: they lie
    on no cycle."""
    while True:
        keep = (edges.select(F.col("src").alias("node")).distinct()
                .join(_dealt(edges.select(F.col("dst").alias("node")).distinct()), "node"))
        keep = _settle(keep.join(_dealt(nodes), "node", "left_semi"))
        if keep.count() == nodes.count():
            return nodes, edges
        nodes = keep
        edges = _settle(_within(edges, nodes))


def strongly_connected(edges: DataFrame) -> DataFrame:
    """Nodes on a cycle with their component: (node, cycle_group, group_size).

    Coloring method: after trimming, every node takes the least node name that
    reaches it (min-label propagation along edges). A node whose color is
    itself is a root; its component is the nodes of its color that reach it,
    found by walking edges backwards within the color. Found components are
    removed and the rest is colored again.
    """
    e = _settle(edges.select("src", "dst").distinct())
    nodes = _settle(e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node")))
                    .distinct())
    found = None
    while True:
        nodes, e = _trim(nodes, e)
        if nodes.isEmpty():
            break
        color = _settle(nodes.withColumn("color", F.col("node")))
        while True:
            pushed = (color.join(_dealt(e), color["node"] == e["src"])
                      .groupBy(F.col("dst").alias("node")).agg(F.min("color").alias("c2")))
            nxt = _settle(color.join(_dealt(pushed), "node", "left")
                          .select("node", F.least("color", F.coalesce("c2", "color")).alias("color")))
            changed = nxt.join(_dealt(color), ["node", "color"], "left_anti")
            color = nxt
            if changed.isEmpty():
                break
        comp = _settle(color.filter(F.col("node") == F.col("color")).select("node", F.col("color").alias("root")))
        same_color = color.select("node", F.col("color").alias("root"))
        frontier = comp
        while True:
            back = (frontier.join(_dealt(e), frontier["node"] == e["dst"])
                    .select(F.col("src").alias("node"), "root")
                    .join(_dealt(same_color), ["node", "root"], "left_semi")
                    .distinct().join(_dealt(comp), ["node", "root"], "left_anti"))
            back = _settle(back)
            if back.isEmpty():
                break
            comp = _settle(comp.unionByName(back))
            frontier = back
        found = comp if found is None else _settle(found.unionByName(comp))
        nodes = _settle(nodes.join(_dealt(comp), "node", "left_anti"))
        e = _settle(_within(e, nodes))
    if found is None:
        return edges.sparkSession.createDataFrame([], "node string, cycle_group string, group_size bigint")
    groups = found.groupBy("root").agg(F.min("node").alias("cycle_group"), F.count(F.lit(1)).alias("group_size"))
    return (found.join(_dealt(groups), "root").filter(F.col("group_size") > 1)
            .select("node", "cycle_group", "group_size"))


def column_catalog(catalog: DataFrame, layers=LAYERS) -> DataFrame:
    """Per layer table: column count and 'name type' pairs in ordinal order."""
    dtype = F.col("data_type")
    for long, short in TYPE_SHORT_NAMES:
        dtype = F.replace(dtype, F.lit(long), F.lit(short))
    cols = catalog.filter(F.col("table_schema").isin(list(layers))).dropDuplicates(
        ["table_schema", "table_name", "column_name"])
    pairs = cols.select("table_schema", "table_name",
                        F.struct("ordinal_position", F.concat_ws(" ", "column_name", dtype).alias("t")).alias("p"))
    # A table's columns are bounded by the database's column limit.
    return pairs.groupBy("table_schema", "table_name").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.array_join(F.transform(F.array_sort(F.collect_list("p")), lambda x: x["t"]), ", ").alias("columns"))


def node_status(catalog_tables: DataFrame, entities: DataFrame, drifted: DataFrame,
                affected: DataFrame) -> DataFrame:
    """Map nodes: one raw node per entity and one per catalogued table, with
    layer, level and status (drifted beats affected beats ok)."""
    level_expr = F.coalesce(*[F.when(F.col("layer") == k, F.lit(v)) for k, v in LEVELS.items()],
                            F.lit(OTHER_LEVEL))
    raw = entities.select(F.concat(F.lit("raw."), "entity").alias("node"), F.lit("raw").alias("layer"),
                          F.lit(None).cast("bigint").alias("column_count"))
    tabs = catalog_tables.select(F.concat_ws(".", "table_schema", "table_name").alias("node"),
                                 F.col("table_schema").alias("layer"), "column_count")
    nodes = raw.unionByName(tabs)
    d = drifted.select(F.col("table_name").alias("node"), F.lit(True).alias("_d"))
    a = affected.select("node", F.lit(True).alias("_a"))
    status = (F.when(F.col("layer") == "raw", "ok").when(F.col("_d"), "drifted")
              .when(F.col("_a"), "affected").otherwise("ok"))
    return (nodes.join(d, "node", "left").join(a, "node", "left")
            .select("node", "layer", level_expr.cast("int").alias("level"), "column_count",
                    status.alias("status")))


def edge_status(entities: DataFrame, drifted: DataFrame, edges: DataFrame, carrying: DataFrame) -> DataFrame:
    """Raw-to-bronze edges flagged when the bronze table drifted, and view
    edges flagged when they carry drift."""
    d = drifted.select(F.col("table_name").alias("dst"), F.lit(True).alias("_f"))
    raw = entities.select(F.concat(F.lit("raw."), "entity").alias("src"),
                          F.concat(F.lit("bronze."), "entity").alias("dst"))
    raw = raw.join(d, "dst", "left").select("src", "dst", F.lit("raw").alias("kind"),
                                            F.coalesce("_f", F.lit(False)).alias("flagged"))
    c = carrying.select("src", "dst", F.lit(True).alias("_f"))
    view = edges.join(c, ["src", "dst"], "left").select("src", "dst", F.lit("view").alias("kind"),
                                                         F.coalesce("_f", F.lit(False)).alias("flagged"))
    return raw.unionByName(view)
