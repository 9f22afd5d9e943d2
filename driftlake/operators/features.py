"""Features of orders as they stood at the moment of each order.

A model trained on figures that include later orders learns from the future. Here each
order sees strictly earlier ones alone, so orders added later never change its row.

Orders are first summed per customer or state and instant. All orders of an instant
share one history, so running totals go over instants, in contiguous slices that divide
a large state or customer among many tasks (``operators.sequence``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlake.operators.commerce import MONEY
from driftlake.operators.sequence import running_totals

AT = "event_timestamp"
MICRO = Decimal("0.000001")


def _instants(orders: DataFrame, group: str) -> DataFrame:
    """Orders, revenue and bursts per group and instant. Revenue is parted into whole units and
    millionths, which are exact as long numbers."""
    sums = orders.groupBy(group, AT).agg(F.count(F.lit(1)).alias("orders"), F.sum("total_value").alias("revenue"),
                                         F.count_if("is_burst_event").alias("bursts"))
    whole = F.floor("revenue")
    return sums.select(group, AT, "orders", whole.cast("long").alias("units"),
                       ((F.col("revenue") - whole) * 1_000_000).cast("long").alias("millionths"), "bursts")


def _money(units: Column, millionths: Column) -> Column:
    exact = units.cast("decimal(20,0)") + millionths.cast("decimal(20,0)") * F.lit(MICRO)
    return F.coalesce(exact, F.lit(0)).cast(MONEY)


def customer_history(orders: DataFrame, slices: int | None = None) -> DataFrame:
    """Per customer and instant of an order: earlier orders, their revenue, and the time since the last of them."""
    totals = {"past_orders": F.col("orders"), "past_units": F.col("units"), "past_millionths": F.col("millionths"), "number": F.lit(1)}
    known = running_totals(_instants(orders.where("customer_id is not null"), "customer_id"), ["customer_id"], [AT], totals, slices)
    last = known.select("customer_id", (F.col("number") + 1).alias("number"), F.col(AT).alias("last_at"))
    micros = F.unix_micros(F.col(AT).cast("timestamp")) - F.unix_micros(F.col("last_at").cast("timestamp"))
    return known.join(last, ["customer_id", "number"], "left").select(
        "customer_id", AT, F.col("past_orders").alias("customer_orders"),
        _money(F.col("past_units"), F.col("past_millionths")).alias("customer_revenue"), (micros / 1_000_000).alias("seconds_since_last"))


def state_history(orders: DataFrame, slices: int | None = None) -> DataFrame:
    """Per customer state and instant of an order: earlier orders, their revenue and bursts, and those of the last hour.

    A second row an hour before each instant counts the orders up to there.
    """
    instants = _instants(orders, "customer_state")
    marks = instants.select("customer_state", AT, (F.col(AT) - F.expr("interval 1 hour")).alias("at"), F.lit(0).alias("counts"))
    totals = {"past_orders": F.col("orders"), "past_units": F.col("units"), "past_millionths": F.col("millionths"), "past_bursts": F.col("bursts")}
    known = running_totals(instants.withColumns({"at": F.col(AT), "counts": F.lit(1)}).unionByName(marks, allowMissingColumns=True),
                           ["customer_state"], ["at", "counts"], totals, slices)

    def at_instant(name: str) -> Column:
        return F.max(F.when(F.col("counts") == 1, F.col(name)))

    before_hour = F.max(F.when(F.col("counts") == 0, F.col("past_orders")))
    return known.groupBy("customer_state", AT).agg(
        at_instant("past_orders").alias("state_orders"), _money(at_instant("past_units"), at_instant("past_millionths")).alias("state_revenue"),
        at_instant("past_bursts").alias("state_bursts"), (at_instant("past_orders") - before_hour).alias("state_orders_hour"))


def order_features(orders: DataFrame, slices: int | None = None) -> DataFrame:
    """Silver orders that have an event time, with their customer's and state's history up to it.

    ``orders`` carry their ``customer_id``. An order without one has no customer history;
    orders without a state form one group.
    """
    orders = orders.select("order_id", "customer_id", "customer_state", AT, "total_value", "is_burst_event").where(F.col(AT).isNotNull())
    states = state_history(orders, slices).withColumnsRenamed({"customer_state": "_state", AT: "_at"})
    same = F.col("customer_state").eqNullSafe(F.col("_state")) & (F.col(AT) == F.col("_at"))
    zero = F.lit(0).cast("long")
    return orders.join(customer_history(orders, slices), ["customer_id", AT], "left").join(states, same).select(
        "order_id", "customer_id", "customer_state", AT, "total_value", F.coalesce("customer_orders", zero).alias("customer_orders"),
        F.coalesce("customer_revenue", zero.cast(MONEY)).alias("customer_revenue"), "seconds_since_last",
        "state_orders", "state_revenue", "state_bursts", "state_orders_hour", "is_burst_event")
