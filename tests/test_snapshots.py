"""What readers find after each batch, in the landing folder, and without any input."""

from pathlib import Path

import pytest

from driftlake.contracts import load_contracts
from driftlake.plans import events, jobs
from driftlake.plans.common import ingest_run
from driftlake.session import read_table, scratch_dir
from tests.conftest import data_dir

FOLDER = "sf0.001"
TABLES = ("landed_files", "entity_contracts", "raw_orders", "raw_customers", "raw_order_items", "raw_payments")


def test_readers_see_no_half_batch(spark):
    folder, root = data_dir(FOLDER), scratch_dir(spark, "half")
    landed = read_table(spark, folder, "landed_files")
    specs = load_contracts(read_table(spark, folder, "entity_contracts"))

    def stop(path):
        if path.endswith("/quarantine"):
            raise InterruptedError(path)

    with pytest.raises(InterruptedError):
        jobs.ingest_batch(landed, specs, root, 0, on_write=stop)
    assert all(df.isEmpty() for df in jobs.stored_tables(spark, root, specs).values())
    assert jobs.accounting(root, spark).isEmpty()
    jobs.ingest_batch(landed, specs, root, 0)
    run = ingest_run(spark, folder)
    assert {e: df.count() for e, df in jobs.stored_tables(spark, root, specs).items()} == {e: run.winners(e).count() for e in specs}


@pytest.mark.parametrize("empty, queries", [
    ("raw_payments", [events.backfill_replay_gold]),
    ("raw_order_items", [events.backfill_replay_gold]),
])
def test_empty_tables_give_a_result(spark, tmp_path, empty, queries):
    for name in TABLES:
        df = read_table(spark, data_dir(FOLDER), name)
        (df.limit(0) if name == empty else df).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in queries:
        assert query(spark, str(tmp_path)).count() >= 0


@pytest.mark.parametrize("number", ["1.50", "1.0", "1e5", "-0", "12345678901234567890.10"])
def test_numbers_in_text_columns_keep_their_spelling(spark, number):
    from driftlake.operators.ingest import conform
    from driftlake.sources.landed import event_records
    # Made-up events for the test.
    body = f'{{"device": {{"order_id": 7}}, "x": "order_id\\": 3", "order_id": {number}, "emitted_at": "12:30:00", "n": NaN}}'
    landed = spark.createDataFrame([("orders_1.json", None, body), ("orders_2.json", None, f"{body}\n{body}")],
                                   "file_name string, landed_at timestamp_ntz, body string")
    specs = load_contracts(read_table(spark, data_dir(FOLDER), "entity_contracts"))
    found = conform(event_records(landed, keep_text=True), specs["orders"]).collect()
    assert [(r.record_key, r.status, r.text) for r in found] == [(number, "bad_type", body)] * 3
