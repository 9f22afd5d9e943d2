"""Queries that turn the source tables into entity events and replay them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.contracts import load_contracts
from driftlake.functions.json import field
from driftlake.operators import commerce, events
from driftlake.plans import jobs
from driftlake.plans.common import ingest_run, tables
from driftlake.session import scratch_dir
from driftlake.sources.landed import read_event_folder

SOURCES = ("raw_orders", "raw_customers", "raw_order_items", "raw_payments")


def source_events(spark: SparkSession, folder: str, schema_version: int = 1) -> DataFrame:
    """Backfill events of the folder's source tables."""
    return events.backfill(*tables(spark, folder, *SOURCES), schema_version=schema_version)


def backfill_entity_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: its customer, the order, its items and its payments as events."""
    ev = source_events(spark, folder)
    return ev.select("order_id", "position", "entity", "event_key",
                     events.field_names(F.col("payload")).alias("field_names"))


def composite_event_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child event keys ``{order_id}_{sequence}`` of item lines and payments."""
    items, pays = tables(spark, folder, "raw_order_items", "raw_payments")
    i = items.select(F.lit("items").alias("entity"), "order_id", F.col("order_item_id").cast("int").alias("seq"))
    p = pays.select(F.lit("payments").alias("entity"), "order_id",
                    F.col("payment_sequential").cast("int").alias("seq"))
    both = i.unionByName(p)
    return both.select("entity", "order_id", "seq",
                       events.composite_key(F.col("order_id"), F.col("seq")).alias("event_key"))


def edit_payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill events with rehearsed producer drift: items of orders bought on
    day 10 lose freight_value, day 20 rename price to item_price, and orders
    bought on day 30 gain loyalty_tier 'gold'."""
    ev = source_events(spark, folder)
    day = F.dayofmonth("emitted_at")
    ev = events.edit_fields(ev, (F.col("entity") == "items") & (day == 10), drop=["freight_value"])
    ev = events.edit_fields(ev, (F.col("entity") == "items") & (day == 20), rename={"price": "item_price"})
    ev = events.edit_fields(ev, (F.col("entity") == "orders") & (day == 30), add={"loyalty_tier": "gold"})
    return ev.select("order_id", "position", "entity", events.field_names(F.col("payload")).alias("field_names"))


def sample_orders(spark: SparkSession, folder: str, n: int | None = 10, seed: int = 7) -> DataFrame:
    """A repeatable random sample of n source orders (all when n is 0 or None)."""
    orders, = tables(spark, folder, "raw_orders")
    return events.sample_orders(orders, n, seed)


def json_event_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write backfill events as JSON Lines per entity folder and read them back:
    events, distinct keys and shapes per entity as read back."""
    path = out or scratch_dir(spark, "event-files")
    events.write_event_files(source_events(spark, folder), path)
    back = read_event_folder(spark, path)
    key = F.coalesce(*[F.when(F.col("entity") == e, F.try_variant_get(field(F.col("fields"), k), "$", "string"))
                       for e, k in events.ENTITY_KEYS.items()])
    return back.groupBy("entity").agg(F.count(F.lit(1)).alias("events"),
                                      F.countDistinct(key).alias("distinct_keys"),
                                      F.countDistinct("field_names").alias("shapes"))


def kafka_event_sink(spark: SparkSession, folder: str, prefix: str = "shop",
                     bootstrap_servers: str | None = None) -> DataFrame:
    """Frame backfill events as keyless records of one topic per entity; send
    them when a broker is given. Returns records and keyless records per topic."""
    records = events.kafka_records(source_events(spark, folder), prefix)
    if bootstrap_servers:
        events.send_to_kafka(records, bootstrap_servers)
    return records.groupBy("topic").agg(F.count(F.lit(1)).alias("records"),
                                        F.count(F.when(F.col("key").isNull(), True)).alias("keyless"))


def replay_landings(ev: DataFrame) -> DataFrame:
    """Events as landings in arrival order (emitted_at, order_id, position)."""
    name = F.concat_ws("_", "entity", "order_id", F.lpad(F.col("position").cast("string"), 9, "0"))
    return ev.select(F.concat(name, F.lit(".json")).alias("file_name"),
                     F.col("emitted_at").cast("timestamp_ntz").alias("landed_at"),
                     F.col("payload").alias("body"))


def backfill_replay_gold(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replay the source tables as events through bronze and silver to revenue per state."""
    contracts, = tables(spark, folder, "entity_contracts")
    specs = load_contracts(contracts)
    root = root or scratch_dir(spark, "replay")
    jobs.ingest_batch(replay_landings(source_events(spark, folder)), specs, root, 0)
    bronze = jobs.stored_tables(spark, root, specs)
    silver = commerce.cleaned_orders(bronze["orders"], bronze["customers"], bronze["items"], bronze["payments"])
    return commerce.state_revenue(silver)


def canonical_event_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Republish the loaded events in one unchanging shape per entity.

    They are written to ``out`` as a landing log, ``landed_files.parquet``, with a file per
    event. Every job that reads landed files can thus read them.
    """
    run = ingest_run(spark, folder)
    feed = reduce(DataFrame.unionByName, [events.canonical_events(run.table(e), spec) for e, spec in run.specs.items()])
    path = f"{out or scratch_dir(spark, 'canonical')}/landed_files.parquet"
    feed.select(F.concat("entity", F.lit("_"), "record_key", F.lit(".json")).alias("file_name"),
                F.lit(run.clock).cast("timestamp_ntz").alias("landed_at"), F.col("payload").alias("body"), "entity", "record_key").write.parquet(path)
    return spark.read.parquet(path).select("entity", "record_key", F.col("body").alias("payload"))


# ---- expected results as SQL (DuckDB, input tables as views under their names) ----

COMPOSITE_EVENT_KEYS_SQL = """
SELECT 'items' AS entity, order_id, CAST(order_item_id AS INTEGER) AS seq,
       order_id || '_' || CAST(order_item_id AS VARCHAR) AS event_key FROM raw_order_items
UNION ALL
SELECT 'payments', order_id, CAST(payment_sequential AS INTEGER),
       order_id || '_' || CAST(payment_sequential AS VARCHAR) FROM raw_payments
"""

BACKFILL_ENTITY_EVENTS_SQL = """
WITH matched AS (
  SELECT o.order_id, o.customer_id FROM raw_orders o JOIN raw_customers c ON c.customer_id = o.customer_id
),
items AS (
  SELECT i.order_id, i.order_item_id,
         row_number() OVER (PARTITION BY i.order_id ORDER BY i.order_item_id, i.price, i.freight_value) AS n
  FROM raw_order_items i JOIN matched m USING (order_id)
),
counts AS (SELECT order_id, count(*) AS k FROM items GROUP BY order_id),
pays AS (
  SELECT p.order_id, p.payment_sequential,
         row_number() OVER (PARTITION BY p.order_id ORDER BY p.payment_sequential, p.payment_type,
                            p.payment_installments) AS n
  FROM raw_payments p JOIN matched m USING (order_id)
)
SELECT order_id, 0 AS position, 'customers' AS entity, customer_id AS event_key,
       'customer_city,customer_id,customer_state,emitted_at,schema_version' AS field_names FROM matched
UNION ALL
SELECT order_id, 1, 'orders', order_id, 'customer_id,emitted_at,order_id,order_status,schema_version' FROM matched
UNION ALL
SELECT order_id, CAST(1 + n AS INTEGER), 'items', order_id || '_' || CAST(order_item_id AS VARCHAR),
       'emitted_at,freight_value,order_id,order_item_id,price,schema_version' FROM items
UNION ALL
SELECT p.order_id, CAST(1 + p.n + coalesce(c.k, 0) AS INTEGER), 'payments',
       p.order_id || '_' || CAST(p.payment_sequential AS VARCHAR),
       'emitted_at,order_id,payment_id,payment_installments,payment_type,schema_version'
FROM pays p LEFT JOIN counts c USING (order_id)
"""
