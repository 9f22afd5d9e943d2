"""Lineage extraction and graph walks against plain Python versions."""

import re
from collections import deque

import pytest

from driftlake.operators import lineage
from tests.conftest import data_dir

HEADER = re.compile(r"CREATE (?:OR REPLACE )?VIEW ", re.IGNORECASE)
TARGET = re.compile(r"\s*([a-zA-Z0-9_]+\.[a-zA-Z0-9_]+)")
SOURCE = re.compile(r"\b((?:bronze|silver|gold)\.[a-zA-Z0-9_]+)\b")


def py_edges(scripts):
    out = set()
    for text in scripts:
        for block in HEADER.split(text)[1:]:
            m = TARGET.match(block)
            if not m:
                continue
            for src in SOURCE.findall(block):
                if src != m.group(1):
                    out.add((src, m.group(1)))
    return out


def adjacency(edges):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    return adj


def py_reach(edges, seeds):
    adj, seen, q = adjacency(edges), set(), deque(seeds)
    while q:
        for n in adj.get(q.popleft(), ()):
            if n not in seen:
                seen.add(n)
                q.append(n)
    return seen


def py_sccs(edges):
    adj = adjacency(edges)
    nodes = {n for e in edges for n in e}
    index, low, stack, on, out, counter = {}, {}, [], set(), [], [0]

    def visit(v):
        index[v] = low[v] = counter[0]
        counter[0] += 1
        stack.append(v)
        on.add(v)
        for w in adj.get(v, ()):
            if w not in index:
                visit(w)
                low[v] = min(low[v], low[w])
            elif w in on:
                low[v] = min(low[v], index[w])
        if low[v] == index[v]:
            comp = []
            while True:
                w = stack.pop()
                on.discard(w)
                comp.append(w)
                if w == v:
                    break
            out.append(comp)

    for n in sorted(nodes):
        if n not in index:
            visit(n)
    return {n: (min(c), len(c)) for c in out if len(c) > 1 for n in c}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scripts(request, spark):
    return spark.read.parquet(data_dir(request.param) + "/view_scripts.parquet")


def test_edges_match_text_rules(spark, scripts):
    got = {tuple(r) for r in lineage.view_edges(scripts).collect()}
    assert got == py_edges([r["sql_text"] for r in scripts.collect()])


def test_walks_match_python(spark, scripts):
    edges = lineage.view_edges(scripts)
    e = {tuple(r) for r in edges.collect()}
    seeds = ["bronze.orders", "bronze.items"]
    seed_df = spark.createDataFrame([(s,) for s in seeds], "node string")
    affected = {r[0] for r in lineage.blast_radius(edges, seed_df).collect()}
    assert affected == py_reach(e, seeds) - set(seeds)
    carrying = {tuple(r) for r in lineage.drift_edges(edges, seed_df, lineage.blast_radius(edges, seed_df)).collect()}
    assert carrying == {(s, d) for s, d in e if s in affected or s in seeds}
    cycles = {r[0]: (r[1], r[2]) for r in lineage.strongly_connected(edges).collect()}
    assert cycles == py_sccs(e)
    bronze = {n for x in e for n in x if n.startswith("bronze.")}
    ups = {r[0]: (r[1], r[2]) for r in lineage.upstream_sources(edges).collect()}
    for node in {d for _, d in e}:
        srcs = sorted(b for b in bronze if node in py_reach(e, [b]))
        assert ups[node] == (",".join(srcs), len(srcs))
    depth = {r[0]: r[1] for r in lineage.depth_from(edges).collect()}
    for node in {n for x in e for n in x}:
        dist = {b: 0 for b in bronze}
        q = deque(bronze)
        adj = adjacency(e)
        while q:
            v = q.popleft()
            for w in adj.get(v, ()):
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
        assert depth[node] == dist.get(node), node


def test_graph_shapes(spark):
    # Made-up graph: a cycle, a diamond, a seed downstream of another seed.
    e = [("bronze.a", "silver.b"), ("silver.b", "silver.c"), ("silver.c", "silver.b"), ("silver.c", "gold.d"),
         ("bronze.a", "silver.x"), ("silver.x", "gold.d"), ("bronze.a", "bronze.z"), ("bronze.z", "gold.y"),
         ("gold.y", "bronze.z")]
    edges = spark.createDataFrame(e, "src string, dst string")
    seeds = spark.createDataFrame([("bronze.a",), ("bronze.z",)], "node string")
    affected = {r[0] for r in lineage.blast_radius(edges, seeds).collect()}
    assert affected == {"silver.b", "silver.c", "silver.x", "gold.d", "gold.y"}
    none = spark.createDataFrame([], "node string")
    assert lineage.blast_radius(edges, none).count() == 0
    cycles = {r[0]: (r[1], r[2]) for r in lineage.strongly_connected(edges).collect()}
    assert cycles == {"silver.b": ("silver.b", 2), "silver.c": ("silver.b", 2),
                      "bronze.z": ("bronze.z", 2), "gold.y": ("bronze.z", 2)}


def test_script_edge_cases(spark):
    # Made-up scripts: comments, upper case and quoted references, unqualified views.
    text = ("-- header\ncreate   view silver.v1 as select 1\n"
            "CREATE VIEW silver.v2 AS SELECT * FROM bronze.orders /* silver.v1 */ JOIN BRONZE.items "
            'JOIN "bronze"."payments" JOIN bronze.customers_x;\nGRANT SELECT ON gold.g1 TO x;\n'
            "create or replace view plain_view as select * from bronze.orders;\n"
            "Create Or Replace View gold.g2 as select * from silver.v2 join gold.g2")
    scripts = spark.createDataFrame([(1, "s.sql", text)], "script_id long, script_name string, sql_text string")
    got = {tuple(r) for r in lineage.view_edges(scripts).collect()}
    assert got == py_edges([text])
    assert got == {("bronze.orders", "silver.v2"), ("silver.v1", "silver.v2"), ("bronze.customers_x", "silver.v2"),
                   ("gold.g1", "silver.v2"), ("silver.v2", "gold.g2"), ("bronze.orders", "silver.v2")}


def test_statuses_and_summary_of_a_small_warehouse(spark):
    import datetime as dt

    from driftlake.plans.lineage import warehouse_map
    # Made-up warehouse: orders have drifted and feed two views, customers feed a third.
    scripts = spark.createDataFrame([("CREATE VIEW silver.a AS SELECT * FROM bronze.orders; CREATE VIEW gold.b AS SELECT * FROM silver.a",),
                                     ("CREATE VIEW silver.c AS SELECT * FROM bronze.customers",)], "sql_text string")
    catalog = spark.createDataFrame(
        [(*t.split("."), c, "text", i + 1) for t in ("bronze.orders", "bronze.customers", "silver.a", "gold.b", "silver.c", "other.d")
         for i, c in enumerate(("x", "y"))], "table_schema string, table_name string, column_name string, data_type string, ordinal_position int")
    entities = spark.createDataFrame([("orders",), ("customers",)], "entity string")
    at = dt.datetime(2026, 3, 4, 5, 6, 7)
    registry = spark.createDataFrame([("orders", "f", ["x"], 3, 9, at), ("customers", "g", ["x"], 1, 9, at - dt.timedelta(days=1))],
                                     "entity string, fingerprint string, columns array<string>, version int, records bigint, changed_at timestamp_ntz")
    found = warehouse_map(scripts, catalog, entities, registry, dt.datetime(2026, 5, 1))
    assert {tuple(r) for r in found["nodes"].collect()} == {
        ("raw.orders", "raw", 0, None, "ok"), ("raw.customers", "raw", 0, None, "ok"), ("bronze.orders", "bronze", 1, 2, "drifted"),
        ("bronze.customers", "bronze", 1, 2, "ok"), ("silver.a", "silver", 2, 2, "affected"), ("gold.b", "gold", 3, 2, "affected"),
        ("silver.c", "silver", 2, 2, "ok")}
    assert {tuple(r) for r in found["edges"].select("src", "dst", "kind", "flagged").collect()} == {
        ("raw.orders", "bronze.orders", "raw", True), ("raw.customers", "bronze.customers", "raw", False),
        ("bronze.orders", "silver.a", "view", True), ("silver.a", "gold.b", "view", True), ("bronze.customers", "silver.c", "view", False)}
    summary = found["summary"].first()
    assert (summary.tables, summary.columns) == (5, 10) and "2026-03-04 05:06" in str(summary)


def test_cycle_search_broadcasts_no_table(spark):
    edges = spark.createDataFrame([("silver.a", "silver.b"), ("silver.b", "silver.a")], "src string, dst string")
    found = lineage.strongly_connected(edges)
    assert sorted(map(tuple, found.collect())) == [("silver.a", "silver.a", 2), ("silver.b", "silver.a", 2)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
