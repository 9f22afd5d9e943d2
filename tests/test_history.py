"""Change histories, restated revenue, field promotion and replayed source tables
against a sequential model or SQL."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from driftlake.plans import history
from tests import model
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    landed = [r.asDict() for r in spark.read.parquet(folder + "/landed_files.parquet").collect()]
    contracts = [r.asDict() for r in spark.read.parquet(folder + "/entity_contracts.parquet").collect()]
    return folder, landed, contracts, model.ingest(landed, contracts)


def test_entity_history(spark, case):
    folder, _, _, m = case
    records = {}
    for r in m["statuses"]:
        if r["status"] == "ok":
            typed = model.conform(r, m["specs"][r["entity"]])[0]
            at = typed["emitted_at"] or r["landed_at"]
            records.setdefault((r["entity"], r["record_key"]), []).append(
                ((at, r["landed_at"], r["file_name"], r["line_no"]), typed))
    want = {}
    for key, rows in records.items():
        versions = []
        for order, typed in sorted(rows, key=lambda r: r[0]):
            values = {c: v for c, v in typed.items() if c not in ("emitted_at", "schema_version")}
            if versions and versions[-1][0] == values:
                versions[-1][2] += 1
                continue
            changed = ",".join(sorted(c for c in values if values[c] != versions[-1][0][c])) if versions else None
            versions.append([values, order[0], 1, changed])
        for i, (_, start, n, changed) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            want[(*key, i + 1)] = (start, end, n, changed)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in history.entity_history(spark, folder).collect()}
    assert got == want
    assert any(k[2] > 1 for k in want)


def _per_day(silver):
    days = {}
    for r in silver.values():
        if r["event_timestamp"] is not None:
            a = days.setdefault(r["event_timestamp"].date(), [0, Decimal(0)])
            a[0] += 1
            a[1] += r["total_value"]
    return days


def test_revenue_restatement(spark, case):
    folder, landed, contracts, m = case
    want = {}
    for day, (orders, revenue) in _per_day(model.silver(m["bronze"])).items():
        by_then = [r for r in landed if r["landed_at"].date() <= day]
        first = _per_day(model.silver(model.ingest(by_then, contracts)["bronze"])).get(day, [0, Decimal(0)])
        want[day] = (*first, orders, revenue, revenue - first[1])
    got = {r["day"]: tuple(r)[1:] for r in history.revenue_restatement(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("recent_days", [1, 30])
def test_promotion_candidates(spark, case, recent_days):
    folder, _, _, m = case
    found = []
    for e, rows in m["bronze"].items():
        rows = list(rows.values())
        times = [r["emitted_at"] for r in rows if r["emitted_at"]]
        if not times:
            continue
        start = max(times) - dt.timedelta(days=recent_days)
        recent = [r["_rescued_data"] for r in rows if r["emitted_at"] and r["emitted_at"] > start]
        taken = {c["name"].lower() for c in m["specs"][e]["columns"]} | {"_rescued_data", "_ingested_at", "_schema_version"}
        for name in {n for r in recent for n in r if n.lower() not in taken}:
            kinds = {model._kind(r["_rescued_data"][name]) for r in rows if name in r["_rescued_data"]} - {"null"}
            n = sum(name in r for r in recent)
            if len(kinds) == 1:
                found.append((-n / len(recent), e, name, kinds.pop(), n))
    want = [(i + 1, e, name, kind, n, -share) for i, (share, e, name, kind, n) in enumerate(sorted(found))]
    got = history.rescued_field_promotion_candidates(spark, folder, recent_days).orderBy("rank").collect()
    assert [tuple(r) for r in got] == want


def test_backfill_reconciliation(spark, case):
    folder = case[0]
    con = duckdb.connect()
    for t in ("raw_orders", "raw_customers", "raw_order_items", "raw_payments"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = sorted(con.execute(history.BACKFILL_RECONCILIATION_SQL).fetchall())
    assert sorted(tuple(r) for r in history.backfill_reconciliation(spark, folder).collect()) == want
