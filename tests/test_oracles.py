"""Queries against their expected-result SQL, run by DuckDB over the same tables."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from driftlake.plans import drift as pd
from driftlake.plans import events as pe
from driftlake.plans import lineage as pl
from tests.conftest import data_dir

CASES = {
    "json_event_source": (pd.json_event_source, pd.JSON_EVENT_SOURCE_SQL),
    "route_entities": (pd.route_entities, pd.ROUTE_ENTITIES_SQL),
    "infer_event_schema": (pd.infer_event_schema, pd.INFER_EVENT_SCHEMA_SQL),
    "schema_fingerprint": (pd.schema_fingerprint, pd.SCHEMA_FINGERPRINT_SQL),
    "assign_schema_version": (pd.assign_schema_version, pd.ASSIGN_SCHEMA_VERSION_SQL),
    "schema_diff": (pd.schema_diff, pd.SCHEMA_DIFF_SQL),
    "drift_log": (pd.drift_log, pd.DRIFT_LOG_SQL),
    "schema_registry": (pd.schema_registry, pd.SCHEMA_REGISTRY_SQL),
    "drifted_tables": (pd.drifted_tables, pd.DRIFTED_TABLES_SQL),
    "drift_rate_by_day": (pd.drift_rate_by_day, pd.DRIFT_RATE_BY_DAY_SQL),
    "last_schema_change": (pd.last_schema_change, pd.LAST_SCHEMA_CHANGE_SQL),
    "redelivery_report": (pd.redelivery_report, pd.REDELIVERY_REPORT_SQL),
    "view_lineage_edges": (pl.view_lineage_edges, pl.VIEW_LINEAGE_EDGES_SQL),
    "column_catalog": (pl.column_catalog, pl.COLUMN_CATALOG_SQL),
    "catalog_script_mismatch": (pl.catalog_script_mismatch, pl.CATALOG_SCRIPT_MISMATCH_SQL),
    "lineage_depth": (pl.lineage_depth, pl.LINEAGE_DEPTH_SQL),
    "lineage_upstream_sources": (pl.lineage_upstream_sources, pl.LINEAGE_UPSTREAM_SOURCES_SQL),
    "composite_event_keys": (pe.composite_event_keys, pe.COMPOSITE_EVENT_KEYS_SQL),
    "backfill_entity_events": (pe.backfill_entity_events, pe.BACKFILL_ENTITY_EVENTS_SQL),
}
TABLES = ["landed_files", "entity_contracts", "view_scripts", "catalog_columns", "raw_orders", "raw_customers",
          "raw_order_items", "raw_payments"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, duck, name):
    folder, con = duck
    fn, sql = CASES[name]
    got = fn(spark, folder)
    want = con.execute(sql)
    assert [d[0] for d in want.description] == got.columns
    assert _rows(got.collect()) == _rows(want.fetchall())
