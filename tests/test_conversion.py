"""Steps that run for every record of an ingest: value kinds, trimmed text and time slices."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from driftlake.contracts import ContractColumn, EntitySpec
from driftlake.functions.coerce import coerce
from driftlake.functions.json import json_kind
from driftlake.operators.sequence import BUCKET, time_slices
from driftlake.plans import ingest, jobs
from driftlake.plans.run import IngestRun

KINDS = {'{"a": [1]}': "object", "{}": "object", '[1, "a"]': "array", "[]": "array", '"1"': "string", '""': "string",
         "1": "number", "-1.5": "number", "1e300": "number", "12345678901234567890123": "number",
         "true": "boolean", "false": "boolean", "null": "null"}


def test_kind_is_read_without_writing_the_value_as_text(spark):
    values = spark.createDataFrame([(t,) for t in [*KINDS, None]], "text string").select("text", F.parse_json("text").alias("v"))
    found = values.select("text", json_kind(F.col("v")).alias("kind"))
    assert dict(map(tuple, found.collect())) == KINDS | {None: None}
    assert "to_json" not in found._jdf.queryExecution().analyzed().toString().lower()


def test_white_space_around_numbers_and_times_is_trimmed(spark):
    row = (spark.range(1).select(F.parse_json(F.lit('" \\t\\n\\u000b\\f\\r 7.5 \\n"')).alias("n"),
                                 F.parse_json(F.lit('"\\t2026-03-02T01:00:00+01:00\\r\\n"')).alias("t"))
           .select(coerce(F.col("n"), "decimal(20,6)"), coerce(F.col("t"), "timestamp_ntz")).first())
    assert (float(row[0]), row[1]) == (7.5, dt.datetime(2026, 3, 2))


@pytest.mark.parametrize("slices", [1, 2, 4, 8, 32, 128])
def test_slice_is_the_number_of_bounds_passed(spark, slices):
    start = dt.datetime(2026, 1, 1)
    times = spark.createDataFrame([("a", start + dt.timedelta(seconds=i)) for i in range(512)] + [("b", start)],
                                  "entity string, landed_at timestamp_ntz")
    found = {(e, int((t - start).total_seconds())): s for e, t, s in
             time_slices(times, "entity", "landed_at", slices).select("entity", "landed_at", BUCKET).collect()}
    # The i-th bound is the least time that i of n parts of the rows don't exceed.
    bounds = [512 * i // slices - 1 for i in range(1, slices)]
    assert found == {("a", t): sum(b <= t for b in bounds) for t in range(512)} | {("b", 0): slices - 1}


SPECS = {e: EntitySpec(e, (ContractColumn("id", "string", None, True), ContractColumn(own, kind, None, False)))
         for e, own, kind in (("items", "price", "decimal(10,2)"), ("orders", "status", "string"))}
# Made-up landings for the test; the first one comes twice.
LANDINGS = [("items_1.json", '{"id": "a", "price": 1.5, "colour": "red"}')] * 2 + [
    ("items_2.json", '{"id": "b"'), ("orders_1.json", '{"id": "c", "status": "new"}'), ("visits_1.json", "{}")]


def landings(spark):
    at = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(name, at, body) for name, body in LANDINGS], "file_name string, landed_at timestamp_ntz, body string")


def test_records_are_converted_when_they_are_staged(spark):
    staged = jobs.stage_records(landings(spark).withColumn("_batch_id", F.lit(0)), SPECS).collect()
    item, order = {"id": "a", "price": 1.5}, {"id": "c", "status": "new"}
    plain = [(r.file_name, r.status, r.row_items and {"id": r.row_items.id, "price": float(r.row_items.price)},
              r.row_orders and r.row_orders.asDict(), r.body) for r in staged if r.status in ("ok", "unknown_entity")]
    assert sorted(plain, key=str) == [("items_1.json", "ok", item, None, None)] * 2 + [
        ("orders_1.json", "ok", None, order, None), ("visits_1.json", "unknown_entity", None, None, "{}")]
    assert [(r.status, r.body) for r in staged if r.file_name == "items_2.json"] == [("malformed_json", '{"id": "b"')]
    assert len({r.record_no for r in staged}) == len(LANDINGS)


def test_rescued_data_holds_fields_outside_the_contract_alone(spark):
    rows = {e: IngestRun(landings(spark), SPECS).bronze(e, keys_only=True) for e in SPECS}
    assert all(df.columns == ["id", "_rescued_data", "_ingested_at", "_schema_version"] for df in rows.values())
    found = {e: [json.loads(r[0]) for r in df.select(F.to_json("_rescued_data")).collect()] for e, df in rows.items()}
    assert found == {"items": [{"colour": "red"}], "orders": [{}]}


def test_corrections_convert_each_record_once(spark, tmp_path):
    landings(spark).write.parquet(f"{tmp_path}/landed_files.parquet")
    spark.createDataFrame([(e, c.name, i, c.spark_type, None, c.is_key) for e, s in SPECS.items() for i, c in enumerate(s.columns)],
                          "entity string, column_name string, ordinal int, spark_type string, max_length int, is_key boolean"
                          ).write.parquet(f"{tmp_path}/entity_contracts.parquet")
    found = ingest.lost_corrections(spark, str(tmp_path))
    assert "body" not in found._jdf.queryExecution().optimizedPlan().toString() and found.count() == 0
