"""A hand-worked case of seventeen events and the edge cases of parsing,
conforming and repair, on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from driftlake.contracts import load_contracts
from driftlake.operators import commerce, drift
from driftlake.plans.run import IngestRun

CONTRACT = [
    ("customers", "customer_id", 1, "string", 255, True), ("customers", "customer_state", 2, "string", 50, False),
    ("customers", "customer_city", 3, "string", 255, False), ("customers", "emitted_at", 4, "timestamp_ntz", None, False),
    ("customers", "schema_version", 5, "int", None, False),
    ("orders", "order_id", 1, "string", 255, True), ("orders", "customer_id", 2, "string", 255, False),
    ("orders", "order_status", 3, "string", 50, False), ("orders", "emitted_at", 4, "timestamp_ntz", None, False),
    ("orders", "schema_version", 5, "int", None, False),
    ("items", "order_item_id", 1, "string", 255, True), ("items", "order_id", 2, "string", 255, False),
    ("items", "price", 3, "decimal(20,6)", None, False), ("items", "freight_value", 4, "decimal(20,6)", None, False),
    ("items", "emitted_at", 5, "timestamp_ntz", None, False), ("items", "schema_version", 6, "int", None, False),
    ("payments", "payment_id", 1, "string", 255, True), ("payments", "order_id", 2, "string", 255, False),
    ("payments", "payment_type", 3, "string", 50, False), ("payments", "payment_installments", 4, "int", None, False),
    ("payments", "emitted_at", 5, "timestamp_ntz", None, False), ("payments", "schema_version", 6, "int", None, False),
]

# Made-up events for the test: (seq, entity, payload without the two stamps).
EVENTS = [
    (1, "customers", '"customer_id":"c1","customer_state":"SP","customer_city":"campinas"'),
    (2, "orders", '"order_id":"o1","customer_id":"c1","order_status":"delivered"'),
    (3, "items", '"order_item_id":"o1_1","order_id":"o1","price":100.00,"freight_value":10.00'),
    (4, "items", '"order_item_id":"o1_2","order_id":"o1","price":50.00'),
    (5, "payments", '"payment_id":"o1_1","order_id":"o1","payment_type":"voucher","payment_installments":1'),
    (6, "payments", '"payment_id":"o1_2","order_id":"o1","payment_type":"card","payment_installments":6'),
    (7, "orders", '"order_id":"o2","customer_id":"c1","order_status":"shipped","loyalty_tier":"gold"'),
    (8, "items", '"order_item_id":"o2_1","order_id":"o2","item_price":20.05,"freight_value":2.00'),
    (9, "orders", '"order_id":"o3","customer_id":"c9","order_status":"delivered","late_arrival":true,'
                  '"original_timestamp":"2024-01-15T08:00:00"'),
    (10, "items", '"order_item_id":"o3_1","order_id":"o3","price":5.00,"freight_value":1.00,"burst_flag":true'),
    (11, "orders", '"order_id":"o1","customer_id":"c1","order_status":"canceled"'),
    (12, "customers", '"customer_id":"c2","customer_state":"RJ","customer_city":"niteroi"'),
    (13, "orders", '"order_id":"o4","customer_id":"c2","order_status":"created"'),
    (14, "items", '"order_item_id":"o3_2","order_id":"o3","price":"abc","freight_value":1.00'),
    (15, "reviews", '"review_id":"r1"'),
    (16, "orders", None),
    (17, "orders", '"order_id":null,"customer_id":"c2","order_status":"created"'),
]


def landing(seq, entity, payload):
    t = dt.datetime(2024, 3, 1, 10, 0, seq)
    if payload is None:
        body = '{"order_id":'
    else:
        body = "{" + payload + f',"schema_version":1,"emitted_at":"2024-03-01T10:00:{seq:02d}+00:00"' + "}"
    return (f"{entity}_{seq:04d}_k.json", t, body)


@pytest.fixture(scope="module")
def golden(spark):
    landed = spark.createDataFrame([landing(*e) for e in EVENTS], "file_name string, landed_at timestamp_ntz, body string")
    contracts = spark.createDataFrame(CONTRACT, "entity string, column_name string, ordinal int, spark_type string, "
                                                "max_length int, is_key boolean")
    return IngestRun(landed, load_contracts(contracts), slices=3)


def test_versions_and_log(golden):
    log = {r["line_no"] and int(r["file_name"].split("_")[1]): (r["version"], r["status"], r["detail"])
           for r in drift.drift_log(golden.versioned).collect()}
    assert log[4] == (2, "DRIFT", "dropped: freight_value")
    assert log[8] == (3, "DRIFT", "added: freight_value,item_price | dropped: price")
    assert log[9] == (3, "DRIFT", "added: late_arrival,original_timestamp | dropped: loyalty_tier")
    assert log[10] == (4, "DRIFT", "added: burst_flag,price | dropped: item_price")
    assert log[11] == (4, "DRIFT", "dropped: late_arrival,original_timestamp")
    assert log[13] == (4, "OK", "")
    assert log[14] == (5, "DRIFT", "dropped: burst_flag")
    assert log[17] == (4, "OK", "")
    assert 15 not in log and 16 not in log
    reg = {r["entity"]: r["version"] for r in golden.registry_state.collect()}
    assert reg == {"orders": 4, "items": 5, "customers": 1, "payments": 1}


def test_outcomes(golden):
    acct = {r["entity"]: (r["records"], r["loaded"], r["duplicates"], r["rejected"])
            for r in golden.accounting.collect()}
    assert sum(v[1] for v in acct.values()) == 12
    assert sum(v[2] for v in acct.values()) == 1
    assert sum(v[3] for v in acct.values()) == 4
    reasons = {int(r["file_name"].split("_")[1]): r["reason"] for r in golden.rejects.collect()}
    assert reasons == {14: "bad_type", 15: "unknown_entity", 16: "malformed_json", 17: "null_key"}


def test_silver(golden):
    rows = {r["order_id"]: r for r in golden.silver.collect()}
    o1, o2, o3, o4 = rows["o1"], rows["o2"], rows["o3"], rows["o4"]
    assert (o1["customer_state"], o1["order_status"], o1["item_count"], o1["total_value"], o1["freight_value"],
            o1["payment_type"], o1["payment_installments"], o1["loyalty_tier"], o1["is_burst_event"]) == \
        ("SP", "delivered", 2, Decimal("150.000000"), Decimal("10.000000"), "voucher", 6, None, False)
    assert (o2["total_value"], o2["loyalty_tier"], o2["payment_type"]) == (Decimal("20.050000"), "gold", None)
    assert (o3["customer_state"], o3["total_value"], o3["is_burst_event"], o3["event_timestamp"]) == \
        (None, Decimal("5.000000"), True, dt.datetime(2024, 1, 15, 8, 0))
    assert (o4["item_count"], o4["total_value"], o4["event_timestamp"]) == \
        (0, Decimal("0.000000"), dt.datetime(2024, 3, 1, 10, 0, 13))


def test_gold(golden):
    gold = {r["customer_state"]: r for r in commerce.state_revenue(golden.silver).collect()}
    assert (gold["SP"]["total_orders"], gold["SP"]["total_revenue"], gold["SP"]["avg_order_value"]) == \
        (2, Decimal("170.050000"), Decimal("85.03"))
    assert (gold["RJ"]["total_orders"], gold["RJ"]["avg_order_value"]) == (1, Decimal("0.00"))
    assert (gold[None]["total_orders"], gold[None]["suspicious_burst_count"]) == (1, 1)
    tiers = {r["tier"]: (r["order_count"], r["total_revenue"]) for r in commerce.tier_metrics(golden.silver).collect()}
    assert tiers == {"unassigned": (3, Decimal("155.000000")), "gold": (1, Decimal("20.050000"))}


def test_late_customer_moves_null_group(spark, golden):
    # A later batch delivers customer c9: stored bronze plus the new rows.
    stored = {e: golden.bronze(e).cache() for e in golden.specs}
    later = spark.createDataFrame([landing(18, "customers", '"customer_id":"c9","customer_state":"RJ",'
                                                            '"customer_city":"rio"')],
                                  "file_name string, landed_at timestamp_ntz, body string")
    run2 = IngestRun(later, golden.specs, prior=golden.registry_state, stored=stored)
    gold = {r["customer_state"]: r for r in commerce.state_revenue(run2.silver).collect()}
    assert None not in gold
    assert (gold["RJ"]["total_orders"], gold["RJ"]["total_revenue"], gold["RJ"]["avg_order_value"],
            gold["RJ"]["suspicious_burst_count"]) == (2, Decimal("5.000000"), Decimal("2.50"), 1)


@pytest.fixture(scope="module")
def odd_rows(spark):
    # Made-up landings for the test, covering parser and conform edge cases.
    t = dt.datetime(2024, 5, 1)
    rows = [
        ("items_1_a.json", '{"order_item_id":"a","order_id":"o","price":" 7 ","freight_value":NaN,"Price":1,'
                           '"_ingested_at":"x","tags":["gift"],"note":"NaN here"}'),
        ("items_2_b.json", '{"order_item_id":"b","order_id":"o","price":12.3456785}\n\n{"order_item_id":"c",'
                           '"order_id":"o","item_price":"abc"}'),
        ("items_3_c.json", '{\n  "order_item_id": "d",\n  "order_id": "o",\n  "price": 1e2\n}'),
        ("items_4_d.json", '{"order_item_id":"e"}\n{"order_item_id":'),
        ("items_5_e.json", "[1, 2]"), ("items_6_f.json", "null"), ("items_7_g.json", ""),
        ("payments_1_a.json", '{"payment_id":"p1","payment_installments":2.5}'),
        ("payments_2_b.json", '{"payment_id":"p2","payment_installments":"two"}'),
        ("payments_3_c.json", '{"payment_id":"p3","payment_type":"' + "x" * 51 + '"}'),
        ("payments_4_d.json", '{"payment_id":"p4","payment_type":{"a":1}}'),
        ("Orders_1_a.json", '{"order_id":"z"}'), ("orders_1_a.json.tmp", '{"order_id":"z"}'),
        ("customers_1_a.json", '{"customer_id":7,"customer_city":"  Sâo PAULO ","emitted_at":"2024-05-01T09:00:00-03:00"}'),
        ("orders_2_a.json", '{"order_id":"q","loyalty_tier":" Gold ","original_timestamp":"2024-04-01T10:00:00-03:00"}'),
        ("orders_3_a.json", '{"order_id":"r","loyalty_tier":null,"original_timestamp":"not a time"}'),
    ]
    landed = spark.createDataFrame([(n, t + dt.timedelta(seconds=i), b) for i, (n, b) in enumerate(rows)],
                                   "file_name string, landed_at timestamp_ntz, body string")
    contracts = spark.createDataFrame(CONTRACT, "entity string, column_name string, ordinal int, spark_type string, "
                                                "max_length int, is_key boolean")
    return IngestRun(landed, load_contracts(contracts))


def test_parse_edge_cases(odd_rows):
    recs = {(r["file_name"], r["line_no"]): (r["parse_ok"], r["field_names"]) for r in odd_rows.records.collect()}
    assert recs[("items_1_a.json", 1)] == (
        True, "Price,_ingested_at,freight_value,note,order_id,order_item_id,price,tags")
    assert recs[("items_2_b.json", 2)] == (True, "item_price,order_id,order_item_id")
    assert recs[("items_3_c.json", 1)] == (True, "order_id,order_item_id,price")
    for name in ("items_4_d.json", "items_5_e.json", "items_6_f.json", "items_7_g.json"):
        assert recs[(name, 1)] == (False, None)
    assert ("orders_1_a.json.tmp", 1) not in recs
    reasons = {r["file_name"]: r["reason"] for r in odd_rows.rejects.collect()}
    assert reasons["Orders_1_a.json"] == "unknown_entity"
    assert reasons["items_4_d.json"] == "malformed_json"
    assert reasons["payments_2_b.json"] == "bad_type"
    assert reasons["payments_3_c.json"] == "too_long"
    assert reasons["payments_4_d.json"] == "bad_type"


def test_conform_edge_cases(odd_rows):
    items = {r["order_item_id"]: r for r in odd_rows.bronze("items").withColumn(
        "_rescued_data", F.to_json("_rescued_data")).collect()}
    assert items["a"]["price"] == Decimal("7.000000") and items["a"]["freight_value"] is None
    assert items["a"]["_rescued_data"] == '{"Price":1,"_ingested_at":"x","note":"NaN here","tags":["gift"]}'
    assert items["b"]["price"] == Decimal("12.345679")
    assert items["d"]["price"] == Decimal("100.000000")
    assert items["c"]["price"] is None
    repaired = {r["order_item_id"]: r["repaired_price"] for r in commerce.repaired_items(odd_rows.bronze("items")).collect()}
    assert repaired["c"] is None and repaired["a"] == Decimal("7.000000")
    pays = {r["payment_id"]: r for r in odd_rows.bronze("payments").collect()}
    assert pays["p1"]["payment_installments"] == 3
    cust = odd_rows.bronze("customers").collect()[0]
    assert (cust["customer_id"], cust["customer_city"], cust["emitted_at"]) == \
        ("7", "  Sâo PAULO ", dt.datetime(2024, 5, 1, 12, 0))
    orders = {r["order_id"]: r for r in commerce.repaired_orders(odd_rows.bronze("orders")).collect()}
    assert orders["q"]["loyalty_tier"] == " Gold "
    assert orders["q"]["event_timestamp"] == dt.datetime(2024, 4, 1, 10, 0)
    assert orders["r"]["loyalty_tier"] is None and orders["r"]["event_timestamp"] is None


def test_strict_repair_fails_on_unreadable(spark, odd_rows):
    from driftlake.plans.commerce import item_price_repair_strict
    with pytest.raises(Exception):
        item_price_repair_strict(odd_rows.bronze("items")).collect()
