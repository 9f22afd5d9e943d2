"""Queries over the silver and gold layers built from landed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftlake.operators import commerce
from driftlake.operators.repair import rescued_decimal, rescued_text
from driftlake.plans.common import ingest_run


def gold_state_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue features per customer state from drifting events: orders, revenue,
    mean order value, orders the producer flagged as bursts, latest activity."""
    return commerce.state_revenue(ingest_run(spark, folder).silver)


def gold_loyalty_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per loyalty tier; orders without a tier are 'unassigned'."""
    return commerce.tier_metrics(ingest_run(spark, folder).silver)


def silver_cleaned_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One repaired row per bronze order."""
    return ingest_run(spark, folder).silver


def daily_state_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per customer state and event day (late orders count on
    their original day)."""
    return commerce.daily_state_revenue(ingest_run(spark, folder).silver)


def item_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: item count, repaired price total, freight total, any burst flag."""
    return commerce.item_rollup(ingest_run(spark, folder).table("items"))


def payment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: greatest payment type and greatest installments, independently."""
    return commerce.payment_rollup(ingest_run(spark, folder).table("payments"))


def enrich_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze order with its loaded customer's state and city."""
    run = ingest_run(spark, folder)
    orders = run.table("orders").select("order_id", "customer_id")
    return commerce.enrich_with_customer(orders, run.table("customers")).select(
        "order_id", "customer_id", "customer_state", "customer_city")


def attach_child_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze order with its item and payment rollups, NULL when none."""
    run = ingest_run(spark, folder)
    orders = run.table("orders").select("order_id")
    return commerce.attach_child_rollups(orders, run.table("items"), run.table("payments")).select(
        "order_id", "item_count", "total_value", "freight_value", "payment_type", "payment_installments")


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze order's item measures with defaults (0, false, 'unassigned')."""
    run = ingest_run(spark, folder)
    orders = run.table("orders").select("order_id", "_rescued_data")
    j = orders.join(commerce.item_rollup(run.table("items")), "order_id", "left")
    zero = F.lit(0).cast(commerce.MONEY)
    return j.select("order_id", F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
                    F.coalesce("total_value", zero).alias("total_value"),
                    F.coalesce("freight_value", zero).alias("freight_value"),
                    F.coalesce("is_burst_event", F.lit(False)).alias("is_burst_event"),
                    F.coalesce(rescued_text(F.col("_rescued_data"), "loyalty_tier"),
                               F.lit(commerce.UNASSIGNED)).alias("tier"))


def promote_rescued_field(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze order's rescued loyalty_tier as a text column."""
    orders = ingest_run(spark, folder).table("orders")
    return commerce.repaired_orders(orders).select("order_id", "loyalty_tier")


def repair_renamed_field(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze item's price, recovered from the rescued item_price when empty."""
    items = ingest_run(spark, folder).table("items")
    return commerce.repaired_items(items).select("order_item_id", "order_id", F.col("repaired_price").alias("price"))


def restore_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze order's business time: rescued original_timestamp, else emitted_at."""
    orders = ingest_run(spark, folder).table("orders")
    return commerce.repaired_orders(orders).select("order_id", "event_timestamp")


def rescued_flag_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze item's rescued burst_flag as a boolean, false when absent."""
    items = ingest_run(spark, folder).table("items")
    return commerce.repaired_items(items).select("order_item_id", "is_burst")


def orphan_children(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze items and payments whose order never loaded."""
    run = ingest_run(spark, folder)
    orders = run.table("orders").select("order_id")
    items = run.table("items").select(F.lit("items").alias("entity"),
                                      F.col("order_item_id").alias("record_key"), "order_id")
    pays = run.table("payments").select(F.lit("payments").alias("entity"),
                                        F.col("payment_id").alias("record_key"), "order_id")
    return items.unionByName(pays).join(orders, "order_id", "left_anti").select("entity", "record_key", "order_id")


def orders_missing_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze orders whose customer never loaded (the NULL-state group of gold)."""
    run = ingest_run(spark, folder)
    orders = run.table("orders").select("order_id", "customer_id")
    customers = run.table("customers").select("customer_id")
    return orders.join(customers, "customer_id", "left_anti").select("order_id", "customer_id")


def hot_order_keys_topk(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k orders with the most bronze items, with their share of all items."""
    items = ingest_run(spark, folder).table("items")
    counts = items.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"))
    total = items.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    top = counts.orderBy(F.col("items").desc(), F.col("order_id").asc()).limit(k).withColumn("_one", F.lit(1))
    w = Window.orderBy(F.col("items").desc(), F.col("order_id").asc())
    # The window runs over at most k rows left by the top-k limit; the total is one row.
    return (top.join(F.broadcast(total), "_one").withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "order_id", "items", (F.col("items") / F.col("_total")).alias("share")))


def approx_customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and approximate distinct customers per customer state in silver."""
    run = ingest_run(spark, folder)
    silver = run.silver.select("order_id", "customer_state")
    orders = run.table("orders").select("order_id", "customer_id")
    return silver.join(orders, "order_id").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", 0.01).alias("approx_customers"))


def item_price_repair_strict(items: DataFrame) -> DataFrame:
    """Repaired prices that fail on an unreadable rescued item_price."""
    return items.select("order_item_id", F.coalesce(
        F.col("price"), rescued_decimal(F.col("_rescued_data"), "item_price", strict=True)).alias("price"))
