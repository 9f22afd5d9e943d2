"""Queries on corrections, late data, field promotion and replayed source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.contracts import load_contracts
from driftlake.operators import history, ingest, promotion
from driftlake.operators.events import composite_key
from driftlake.plans import jobs
from driftlake.plans.common import ingest_run, tables
from driftlake.plans.events import replay_landings, source_events
from driftlake.session import scratch_dir


def entity_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The change history of every key, corrections included. One table per entity,
    with its contract columns, is written under ``root``."""
    run = ingest_run(spark, folder)
    root = root or scratch_dir(spark, "entity-history")
    parts = []
    for e, spec in run.specs.items():
        valid = run.conformed(e).filter("status = 'ok'")
        history.entity_versions(valid, spec).write.parquet(f"{root}/{e}")
        parts.append(spark.read.parquet(f"{root}/{e}").select(
            F.lit(e).alias("entity"), F.col(spec.key).cast("string").alias("record_key"),
            *[F.col(f"_{c}").alias(c) for c in ("version_no", "valid_from", "valid_to", "records", "changed")]))
    return reduce(DataFrame.unionByName, parts)


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How far late data changed each day's orders and revenue after its first report."""
    run = ingest_run(spark, folder)
    orders, items = [ingest.bronze_rows(run.winners(e), run.specs[e], run.clock, keep=["landed_at"])
                     for e in ("orders", "items")]
    return history.restated_revenue(orders, items)


def rescued_field_promotion_candidates(spark: SparkSession, folder: str, recent_days: int = 30) -> DataFrame:
    """Rescued fields of recent bronze rows with one stable JSON type, ranked."""
    run = ingest_run(spark, folder)
    return promotion.promotion_candidates({e: run.table(e) for e in run.specs}, run.specs, recent_days)


def backfill_reconciliation(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replay the source tables into bronze and account for every source row.

    Rows that are missing from bronze or differ there are written to
    ``differences`` under ``root`` with their entity and key.
    """
    contracts, orders, customers, items, payments = tables(
        spark, folder, "entity_contracts", "raw_orders", "raw_customers", "raw_order_items", "raw_payments")
    specs = load_contracts(contracts)
    root = root or scratch_dir(spark, "reconciliation")
    jobs.ingest_batch(replay_landings(source_events(spark, folder)), specs, root, 0)
    bronze = jobs.stored_tables(spark, root, specs)
    sources = {
        "customers": customers, "orders": orders,
        "items": items.withColumn("order_item_id", composite_key(F.col("order_id"), F.col("order_item_id"))),
        "payments": payments.withColumn("payment_id", composite_key(F.col("order_id"), F.col("payment_sequential"))),
    }
    outcomes, totals = [], []
    for e, source in sources.items():
        spec = specs[e]
        types = {c.name: c.spark_type for c in spec.columns}
        names = history.described_columns(spec)
        rows = source.select(F.col(spec.key).cast("string").alias("record_key"),
                             F.struct(*[F.col(c).try_cast(types[c]).alias(c) for c in names]).alias("sent"))
        totals.append(source.agg(F.count(F.lit(1)).alias("source_rows")).select(F.lit(e).alias("entity"), "source_rows"))
        outcome = F.lit("missing")
        if bronze[e] is not None:
            rows = rows.join(bronze[e].select(F.col(spec.key).cast("string").alias("record_key"),
                                              F.struct(*names).alias("loaded")), "record_key", "left")
            outcome = (F.when(F.col("loaded").isNull(), "missing")
                       .when(~F.col("sent").eqNullSafe(F.col("loaded")), "differing"))
        outcomes.append(rows.select(F.lit(e).alias("entity"), "record_key", outcome.alias("outcome")))
    reduce(DataFrame.unionByName, outcomes).filter("outcome is not null").write.parquet(f"{root}/differences")
    found = spark.read.parquet(f"{root}/differences").groupBy("entity").agg(
        F.count_if(F.col("outcome") == "differing").alias("differing"),
        F.count_if(F.col("outcome") == "missing").alias("missing"))
    counts = reduce(DataFrame.unionByName, totals).join(found, "entity", "left").na.fill(0, ["differing", "missing"])
    return counts.select("entity", "source_rows", (F.col("source_rows") - F.col("differing") - F.col("missing")).alias("matched"),
                         "differing", "missing")


# ---- expected results as SQL (DuckDB, input tables as views under their names) ----

BACKFILL_RECONCILIATION_SQL = """
WITH sent AS (SELECT o.order_id, o.customer_id FROM raw_orders o JOIN raw_customers c ON c.customer_id = o.customer_id),
lines AS (
  SELECT i.order_id, i.order_item_id, CAST(i.price AS DECIMAL(20, 6)) AS price,
         CAST(i.freight_value AS DECIMAL(20, 6)) AS freight, i.order_id IN (SELECT order_id FROM sent) AS is_sent
  FROM raw_order_items i
),
kept AS (
  SELECT *, first_value(price) OVER w AS kept_price, first_value(freight) OVER w AS kept_freight FROM lines
  WINDOW w AS (PARTITION BY order_id, order_item_id ORDER BY price NULLS FIRST, freight NULLS FIRST)
),
outcomes AS (
  SELECT 'customers' AS entity, customer_id IN (SELECT customer_id FROM sent) AS is_sent, true AS is_equal FROM raw_customers
  UNION ALL
  SELECT 'orders', order_id IN (SELECT order_id FROM sent), true FROM raw_orders
  UNION ALL
  SELECT 'items', is_sent, price IS NOT DISTINCT FROM kept_price AND freight IS NOT DISTINCT FROM kept_freight FROM kept
  UNION ALL
  SELECT 'payments', order_id IN (SELECT order_id FROM sent), true FROM raw_payments
)
SELECT entity, count(*) AS source_rows, count(*) FILTER (is_sent AND is_equal) AS matched,
       count(*) FILTER (is_sent AND NOT is_equal) AS differing, count(*) FILTER (NOT is_sent) AS missing
FROM outcomes GROUP BY entity
"""
