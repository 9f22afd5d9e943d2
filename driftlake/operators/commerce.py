"""Silver and gold layers of the commerce entities.

Children are rolled up per order *before* joining, so an order never fans out
and orphan children drop out. Every rollup is a single-key aggregation with a
map-side partial step, so a bulk order holding a large share of the items is
combined per input partition before the shuffle. All joins are equi-joins on
keys; adaptive execution picks broadcast or sort-merge from runtime sizes.

Money stays in exact decimals: contract prices are ``decimal(20,6)``, sums
are ``decimal(38,6)`` and the mean order value is rounded half away from zero
from the exact sum and count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlake.operators.repair import decimal_value, read_flag, text_value, wall_time_value, with_rescued

MONEY = "decimal(38,6)"
UNASSIGNED = "unassigned"


def _own_column(df: DataFrame, name: str) -> list[Column]:
    """The column that a rescued field has been given, if any."""
    return [F.col(name)] if name in df.columns else []


def repaired_items(items: DataFrame) -> DataFrame:
    """Items with ``repaired_price`` (price, else the rescued ``item_price``) and
    ``is_burst`` (the rescued ``burst_flag``, false when absent). A column of a
    field's name, as a migration makes it, comes before the rescued value."""
    looked_up = with_rescued(items, {"_item_price": "item_price", "_burst_flag": "burst_flag"})
    return looked_up.select(
        *items.columns,
        F.coalesce(F.col("price"), *_own_column(items, "item_price"), decimal_value(F.col("_item_price"))).alias("repaired_price"),
        F.coalesce(*_own_column(items, "burst_flag"), read_flag(F.col("_burst_flag")), F.lit(False)).alias("is_burst"))


def item_rollup(items: DataFrame, *within: str) -> DataFrame:
    """Per order: items, sum of repaired price, sum of freight, any burst flag.

    Columns named in ``within`` divide an order's items further.
    """
    own = _own_column(items, "item_price") + _own_column(items, "burst_flag")
    repaired = repaired_items(items.select("order_id", *within, "price", "freight_value", "_rescued_data", *own)).select(
        "order_id", *within, F.col("repaired_price").alias("_price"), "freight_value", F.col("is_burst").alias("_burst"))
    return repaired.groupBy("order_id", *within).agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("_price").cast(MONEY).alias("total_value"),
        F.sum("freight_value").cast(MONEY).alias("freight_value"),
        F.bool_or("_burst").alias("is_burst_event"))


def payment_rollup(payments: DataFrame, *within: str) -> DataFrame:
    """Per order: greatest payment type (binary order) and greatest installments,
    taken independently. Columns named in ``within`` divide an order's payments further."""
    return payments.groupBy("order_id", *within).agg(
        F.max("payment_type").alias("payment_type"),
        F.max("payment_installments").cast("int").alias("payment_installments"))


def enrich_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with their customer's state and city; NULL when none loaded."""
    c = customers.select("customer_id", "customer_state", "customer_city")
    return orders.join(c, "customer_id", "left")


def attach_child_rollups(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with item and payment rollups; NULL when the order has none."""
    return (orders.join(item_rollup(items), "order_id", "left")
            .join(payment_rollup(payments), "order_id", "left"))


def repaired_orders(orders: DataFrame) -> DataFrame:
    """Orders with ``event_timestamp`` (the rescued ``original_timestamp`` as
    wall time, else ``emitted_at``) and ``loyalty_tier`` (rescued, as text)."""
    looked_up = with_rescued(orders, {"_original": "original_timestamp", "_tier": "loyalty_tier"})
    return looked_up.select(
        *[c for c in orders.columns if c not in ("original_timestamp", "loyalty_tier")],
        F.coalesce(*_own_column(orders, "original_timestamp"), wall_time_value(F.col("_original")), F.col("emitted_at")).alias("event_timestamp"),
        F.coalesce(*_own_column(orders, "loyalty_tier"), text_value(F.col("_tier"))).alias("loyalty_tier"))


SILVER_COLUMNS = ["order_id", "customer_state", "customer_city", "order_status", "item_count",
                  "total_value", "freight_value", "payment_type", "payment_installments",
                  "event_timestamp", "loyalty_tier", "is_burst_event", "schema_version", "_ingested_at"]


def cleaned_orders(orders: DataFrame, customers: DataFrame, items: DataFrame,
                   payments: DataFrame) -> DataFrame:
    """One repaired row per bronze order (the silver layer)."""
    # Repairs read _rescued_data before the joins, so it never travels through them.
    base = repaired_orders(orders.select("order_id", "customer_id", "order_status", "emitted_at",
                                         "schema_version", "_ingested_at", "_rescued_data",
                                         *_own_column(orders, "original_timestamp"), *_own_column(orders, "loyalty_tier"))).drop(
        "_rescued_data", "emitted_at")
    joined = enrich_with_customer(attach_child_rollups(base, items, payments), customers)
    zero = F.lit(0).cast(MONEY)
    return joined.select(
        "order_id", "customer_state", "customer_city", "order_status",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce("total_value", zero).alias("total_value"),
        F.coalesce("freight_value", zero).alias("freight_value"),
        "payment_type", "payment_installments", "event_timestamp", "loyalty_tier",
        F.coalesce("is_burst_event", F.lit(False)).alias("is_burst_event"),
        "schema_version", "_ingested_at")


def mean_half_away(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact mean of a ``decimal(38,6)`` sum, rounded half away from zero.

    Decimal division rounds at a fixed scale first, which can move a value
    sitting just below a rounding boundary; integer arithmetic on the unscaled
    sum avoids that double rounding.
    """
    unscaled = (F.abs(total) * F.lit(10 ** 6)).cast("decimal(38,0)")
    step = F.lit(10 ** (6 - scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    num = (unscaled * 2 + n * step).cast("decimal(38,0)")
    den = (n * step * 2).cast("decimal(38,0)")
    # num - (num mod den) is an exact multiple of den, so this division is exact.
    whole = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    return (F.signum(total).cast("decimal(38,0)") * whole / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")


def state_revenue(silver: DataFrame) -> DataFrame:
    """Revenue features per customer state (NULL state is one group)."""
    g = silver.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_value").cast(MONEY).alias("total_revenue"),
        F.count(F.when(F.col("is_burst_event"), True)).alias("suspicious_burst_count"),
        F.max("event_timestamp").alias("latest_activity_at"))
    return g.select("customer_state", "total_orders", "total_revenue",
                    mean_half_away(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
                    "suspicious_burst_count", "latest_activity_at")


def tier_metrics(silver: DataFrame) -> DataFrame:
    """Orders and revenue per loyalty tier; no tier is 'unassigned'."""
    return silver.groupBy(F.coalesce("loyalty_tier", F.lit(UNASSIGNED)).alias("tier")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_value").cast(MONEY).alias("total_revenue"))


def daily_state_revenue(silver: DataFrame) -> DataFrame:
    """Orders and revenue per customer state and event day."""
    return silver.groupBy("customer_state", F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_value").cast(MONEY).alias("revenue"))
