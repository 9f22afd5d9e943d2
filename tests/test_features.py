"""Features of orders against a pass over all earlier orders."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from driftlake.operators.features import order_features

SCHEMA = ("order_id string, customer_id string, customer_state string, event_timestamp timestamp_ntz, "
          "total_value decimal(38,6), is_burst_event boolean, extra int")


def history(row, rows):
    """What the order may know, worked out from all rows."""
    at = row[3]
    own = [r for r in rows if row[1] is not None and r[1] == row[1] and r[3] is not None and r[3] < at]
    state = [r for r in rows if r[2] == row[2] and r[3] is not None and r[3] < at]
    since = (at - max(r[3] for r in own)).total_seconds() if own else None
    return (len(own), sum((r[4] for r in own), Decimal(0)), since, len(state), sum((r[4] for r in state), Decimal(0)),
            sum(r[5] for r in state), sum(r[3] >= at - dt.timedelta(hours=1) for r in state))


@pytest.mark.parametrize("slices", [1, 5])
def test_orders_know_earlier_orders_alone(spark, slices):
    rng = random.Random(slices)
    start = dt.datetime(2026, 1, 31, 23, 0)
    # Few instants and one frequent state and customer: many ties, and orders exactly an hour apart.
    rows = [(f"o{i}", rng.choice(["a", "a", "a", "b", "c", None]), rng.choice(["SP", "SP", "SP", "RJ", "", None]),
             rng.choice([None, *[start + dt.timedelta(minutes=20 * k, microseconds=k % 2) for k in range(30)]]),
             Decimal(rng.randrange(-10 ** 9, 10 ** 12)).scaleb(-6), rng.random() < 0.3, i) for i in range(300)]
    found = {r.order_id: r for r in order_features(spark.createDataFrame(rows, SCHEMA).repartition(4), slices).collect()}
    assert set(found) == {r[0] for r in rows if r[3] is not None}
    for row in rows:
        if row[3] is not None:
            got = found[row[0]]
            assert (got.customer_id, got.customer_state, got.event_timestamp, got.total_value, got.is_burst_event) == row[1:6]
            assert (got.customer_orders, got.customer_revenue, got.seconds_since_last, got.state_orders, got.state_revenue,
                    got.state_bursts, got.state_orders_hour) == history(row, rows)


def test_no_orders_have_no_features(spark):
    assert order_features(spark.createDataFrame([], SCHEMA)).count() == 0
