"""Republished events load anew without drift and give the same layers."""

import json

import pytest

from driftlake.plans import events
from driftlake.plans.common import ingest_run
from driftlake.plans.run import IngestRun
from driftlake.session import read_table, scratch_dir
from tests.conftest import data_dir


def rows_of(df):
    return sorted(map(str, df.drop("_ingested_at").collect()))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_republished_events_have_one_shape(spark, name):
    folder, out = data_dir(name), scratch_dir(spark, "canonical")
    feed = events.canonical_event_feed(spark, folder, out).collect()
    first = ingest_run(spark, folder)
    rescued = {(e, r[0]): json.loads(r[1]) for e, s in first.specs.items()
               for r in first.table(e).selectExpr(f"cast(`{s.key}` as string)", "to_json(_rescued_data)").collect()}
    assert {(r.entity, r.record_key): json.loads(r.payload)["rescued"] for r in feed} == rescued and len(feed) == len(rescued)

    again = IngestRun(read_table(spark, out, "landed_files"), first.specs)
    found = again.accounting.collect()
    assert sum(r.loaded for r in found) == len(feed) and all(r.records == r.loaded for r in found)
    assert {r.version for r in again.registry_state.collect()} == {1}
    assert rows_of(again.silver) == rows_of(first.silver)
