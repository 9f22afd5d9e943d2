"""Whole-table checks of ingestion, drift and the layers against a
sequential Python model of the same rules."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from driftlake.operators import commerce, drift
from driftlake.plans.common import ingest_run
from tests import model

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = data_dir(request.param)
    landed = [r.asDict() for r in spark.read.parquet(folder + "/landed_files.parquet").collect()]
    contracts = [r.asDict() for r in spark.read.parquet(folder + "/entity_contracts.parquet").collect()]
    return folder, model.ingest(landed, contracts)


def _key(r):
    return (r["file_name"], r["landed_at"], r["line_no"])


def test_records_match(spark, case):
    folder, m = case
    got = ingest_run(spark, folder).records.select("file_name", "landed_at", "line_no", "entity",
                                                   "parse_ok", "field_names").collect()
    want = sorted((r["file_name"], r["landed_at"], r["line_no"], r["entity"], r["parse_ok"],
                   model.names(r["fields"]) if r["parse_ok"] else None) for r in m["records"])
    assert sorted(tuple(r) for r in got) == want


@pytest.mark.parametrize("slices", [1, 7])
def test_versions_match_sequential_pass(spark, case, slices):
    folder, m = case
    run = ingest_run(spark, folder, slices=slices)
    got = run.versioned.select("file_name", "landed_at", "line_no", "entity", "fingerprint", "version",
                               "changed").collect()
    want = sorted((r["file_name"], r["landed_at"], r["line_no"], r["entity"], r["fingerprint"], r["version"],
                   r["changed"]) for r in m["versioned"])
    assert sorted(tuple(r) for r in got) == want


def test_registry_and_drifted_tables(spark, case):
    folder, m = case
    run = ingest_run(spark, folder)
    reg = {r["entity"]: r for r in drift.registry_report(run.registry_state, run.entities).collect()}
    for e in m["specs"]:
        if e in m["registry"]:
            fp, version, cols, _ = m["registry"][e]
            assert (reg[e]["fingerprint"], reg[e]["version"], reg[e]["columns"]) == (fp, version, ",".join(cols))
        else:
            assert reg[e]["version"] == 0 and reg[e]["records"] == 0
    drifted = {r[0] for r in drift.drifted_tables(run.registry_state).collect()}
    assert drifted == {f"bronze.{e}" for e, v in m["registry"].items() if v[1] > 1}


def test_statuses_and_rejects(spark, case):
    folder, m = case
    run = ingest_run(spark, folder)
    got = sorted(tuple(r) for r in run.statuses.select("file_name", "landed_at", "line_no", "record_key",
                                                       "status").collect())
    want = sorted((r["file_name"], r["landed_at"], r["line_no"], r["record_key"], r["status"])
                  for r in m["statuses"])
    assert got == want
    got_rej = sorted(tuple(r) for r in run.rejects.select("file_name", "landed_at", "line_no", "reason").collect())
    want_rej = sorted((r["file_name"], r["landed_at"], r["line_no"], reason) for r, reason in m["rejects"])
    assert got_rej == want_rej


def test_bronze_tables(spark, case):
    folder, m = case
    run = ingest_run(spark, folder)
    for e, spec in m["specs"].items():
        cols = [c["name"] for c in spec["columns"]]
        got = {r[spec["key"]]: r for r in run.bronze(e).withColumn("_rescued_data", F.to_json("_rescued_data"))
               .collect()}
        want = m["bronze"][e]
        assert set(got) == set(want), e
        for k, w in want.items():
            g = got[k]
            for c in cols:
                assert g[c] == w[c], (e, k, c, g[c], w[c])
            assert g["_schema_version"] == w["_schema_version"]
            import json
            rescued = json.loads(g["_rescued_data"], parse_float=Decimal)
            assert rescued == w["_rescued_data"], (e, k)


def test_accounting_partitions_records(spark, case):
    folder, m = case
    acct = {r["entity"]: r for r in ingest_run(spark, folder).accounting.collect()}
    for e, r in acct.items():
        assert r["records"] == r["loaded"] + r["duplicates"] + r["rejected"]
        assert r["loaded"] == (len(m["bronze"][e]) if e in m["bronze"] else 0)


def test_silver_and_gold(spark, case):
    folder, m = case
    run = ingest_run(spark, folder)
    want_silver = model.silver(m["bronze"])
    got = {r["order_id"]: r.asDict() for r in run.silver.collect()}
    assert set(got) == set(want_silver)
    for k, w in want_silver.items():
        for c, v in w.items():
            assert got[k][c] == v, (k, c, got[k][c], v)
    want_gold = model.gold_state(want_silver)
    gold = {r["customer_state"]: r.asDict() for r in commerce.state_revenue(run.silver).collect()}
    assert set(gold) == set(want_gold)
    for k, w in want_gold.items():
        for c, v in w.items():
            assert gold[k][c] == v, (k, c, gold[k][c], v)
    tiers = commerce.tier_metrics(run.silver).agg(F.sum("total_revenue")).first()[0]
    assert tiers == sum(w["total_revenue"] for w in want_gold.values())


def test_derived_record_queries(spark, case):
    from driftlake.plans import drift as pd
    folder, m = case
    known = [r for r in m["records"] if r["parse_ok"] and r["entity"] in m["specs"]]
    nan = {}
    types = {}
    for r in known:
        for k, v in r["fields"].items():
            if v is model.NAN:
                nan[(r["entity"], k)] = nan.get((r["entity"], k), 0) + 1
            t = types.setdefault((r["entity"], k), [0, set()])
            t[0] += 1
            t[1].add(model._kind(v))
    contract_cols = {(e, c["name"]) for e, s in m["specs"].items() for c in s["columns"]}
    got = {(r[0], r[1]): (r[2], r[3]) for r in pd.normalize_nulls(spark, folder).collect()}
    assert got == {k: (n, k in contract_cols) for k, n in nan.items()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in pd.field_type_drift(spark, folder).collect()}
    assert got == {k: (n, ",".join(sorted(ts))) for k, (n, ts) in types.items()}
    got = sorted(tuple(r) for r in pd.rescue_unknown_fields(spark, folder).select(
        "file_name", "landed_at", "line_no", "rescued_fields").collect())
    names = {e: {c["name"] for c in s["columns"]} for e, s in m["specs"].items()}
    want = sorted((r["file_name"], r["landed_at"], r["line_no"],
                   ",".join(sorted(k for k in r["fields"] if k not in names[r["entity"]]))) for r in known)
    assert got == want
    pv = {}
    for r in m["versioned"]:
        v = r["fields"].get("schema_version")
        prod = None
        if model._kind(v) == "number" and not isinstance(v, bool) and v == int(v) and -2**31 <= int(v) < 2**31:
            prod = int(v)
        a = pv.setdefault((r["entity"], prod), [0, set(), 0])
        a[0] += 1
        a[1].add(r["fingerprint"])
        a[2] = max(a[2], r["version"])
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in pd.producer_version_shapes(spark, folder).collect()}
    assert got == {k: (a[0], len(a[1]), a[2]) for k, a in pv.items()}


def test_derived_bronze_queries(spark, case):
    from driftlake.plans import commerce as pc
    from driftlake.plans import ingest as pi
    folder, m = case
    got = {(r[0], r[1]): r[5] for r in pi.dedup_first_write(spark, folder).collect()}
    assert got == {(e, k): n for e, keys in m["valid"].items() for k, n in keys.items()}
    winners = {(e, k): row for e, rows in m["bronze"].items() for k, row in rows.items()}
    lost = {}
    for r in m["statuses"]:
        if r["status"] != "ok":
            continue
        spec = m["specs"][r["entity"]]
        typed, _, key, _ = model.conform(r, spec)
        w = winners[(r["entity"], key)]
        cols = [c["name"] for c in spec["columns"] if c["name"] not in ("emitted_at", "schema_version")]
        if any(typed[c] != w[c] for c in cols):
            a = lost.setdefault((r["entity"], key), [0, None])
            a[0] += 1
            a[1] = r["landed_at"] if a[1] is None else max(a[1], r["landed_at"])
    got = {(r[0], r[1]): (r[2], r[3]) for r in pi.lost_corrections(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in lost.items()}
    b = m["bronze"]
    orders = set(b["orders"])
    want = {("items", k): r["order_id"] for k, r in b["items"].items() if r["order_id"] not in orders}
    want.update({("payments", k): r["order_id"] for k, r in b["payments"].items() if r["order_id"] not in orders})
    assert {(r[0], r[1]): r[2] for r in pc.orphan_children(spark, folder).collect()} == want
    missing = {k: r["customer_id"] for k, r in b["orders"].items()
               if r["customer_id"] is None or r["customer_id"] not in b["customers"]}
    assert {r[0]: r[1] for r in pc.orders_missing_customer(spark, folder).collect()} == missing
    silver = model.silver(b)
    daily = {}
    for r in silver.values():
        k = (r["customer_state"], r["event_timestamp"].date() if r["event_timestamp"] else None)
        a = daily.setdefault(k, [0, Decimal(0)])
        a[0] += 1
        a[1] += r["total_value"]
    assert {(r[0], r[1]): (r[2], r[3]) for r in pc.daily_state_revenue(spark, folder).collect()} == \
        {k: tuple(v) for k, v in daily.items()}
    counts = {}
    for r in b["items"].values():
        if r["order_id"] is not None:
            counts[r["order_id"]] = counts.get(r["order_id"], 0) + 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r[0], r[1], r[2]) for r in pc.hot_order_keys_topk(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, k, n) for i, (k, n) in enumerate(top)]


def test_registry_history(spark, case):
    from driftlake.plans import drift as pd
    folder, m = case
    want = sorted((r["entity"], r["version"], r["fingerprint"], model.names(r["fields"]), r["landed_at"],
                   r["file_name"], r["line_no"]) for r in m["versioned"] if r["changed"] or r["is_first"])
    got = sorted(tuple(r) for r in pd.registry_history(spark, folder).collect())
    assert got == want
    last = {}
    for r in got:
        last[r[0]] = max(last.get(r[0], 0), r[1])
    assert last == {e: v[1] for e, v in m["registry"].items()}
