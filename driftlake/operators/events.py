"""Entity events from source and bronze tables: backfills, keys, payload edits, samples.

A backfill turns the commerce source tables into the events a producer would
have sent: per order its customer, the order, its item lines and its payments,
in that order, each a flat JSON payload stamped with the order's purchase
time and a producer schema version. Orders without a matching customer emit
nothing. Positions within an order come from a skew-safe ordinal
(``operators.sequence``), so a bulk order with many lines does not land in one
task.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlake.contracts import EntitySpec
from driftlake.operators.commerce import repaired_items
from driftlake.operators.repair import text_value, wall_time_value, with_rescued
from driftlake.operators.sequence import ordinal

# Key field of each backfilled entity.
ENTITY_KEYS = {"customers": "customer_id", "orders": "order_id", "items": "order_item_id",
               "payments": "payment_id"}
EVENT_COLUMNS = ["order_id", "position", "entity", "event_key", "emitted_at", "payload"]
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def composite_key(order_id: Column, seq: Column) -> Column:
    """``{order_id}_{seq}``; NULL when either part is NULL."""
    return F.concat(order_id, F.lit("_"), seq.cast("string"))


def _payload(*cols: Column) -> Column:
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def backfill(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
             schema_version: int = 1) -> DataFrame:
    """Events of the source tables, one row per event:
    (order_id, position, entity, event_key, emitted_at, payload)."""
    o = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    c = customers.select("customer_id", "customer_state", "customer_city")
    matched = o.join(c, "customer_id")
    stamp = [F.date_format(F.col("order_purchase_timestamp").cast("timestamp"), TS_FORMAT).alias("emitted_at"),
             F.lit(schema_version).alias("schema_version")]
    ts = F.col("order_purchase_timestamp").alias("emitted_at")

    cust_ev = matched.select("order_id", F.lit(0).alias("position"), F.lit("customers").alias("entity"),
                             F.col("customer_id").alias("event_key"), ts,
                             _payload(F.col("customer_id"), F.col("customer_state"), F.col("customer_city"),
                                      *stamp).alias("payload"))
    order_ev = matched.select("order_id", F.lit(1).alias("position"), F.lit("orders").alias("entity"),
                              F.col("order_id").alias("event_key"), ts,
                              _payload(F.col("order_id"), F.col("customer_id"), F.col("order_status"),
                                       *stamp).alias("payload"))

    heads = matched.select("order_id", "order_purchase_timestamp")
    lines = items.select("order_id", "order_item_id", "price", "freight_value").join(heads, "order_id")
    lines = ordinal(lines, ["order_id"], ["order_item_id", "price", "freight_value"], "n")
    key = composite_key(F.col("order_id"), F.col("order_item_id"))
    item_ev = lines.select("order_id", (F.col("n") + 1).alias("position"), F.lit("items").alias("entity"),
                           key.alias("event_key"), ts,
                           _payload(key.alias("order_item_id"), F.col("order_id"), F.col("price"),
                                    F.col("freight_value"), *stamp).alias("payload"))

    n_items = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_items"))
    pays = payments.select("order_id", "payment_sequential", "payment_type", "payment_installments").join(
        heads, "order_id")
    pays = ordinal(pays, ["order_id"], ["payment_sequential", "payment_type", "payment_installments"], "n")
    pays = pays.join(n_items, "order_id", "left")
    pkey = composite_key(F.col("order_id"), F.col("payment_sequential"))
    pay_ev = pays.select("order_id", (F.col("n") + 1 + F.coalesce("_items", F.lit(0))).alias("position"),
                         F.lit("payments").alias("entity"), pkey.alias("event_key"), ts,
                         _payload(pkey.alias("payment_id"), F.col("order_id"), F.col("payment_type"),
                                  F.col("payment_installments"), *stamp).alias("payload"))
    out = cust_ev.unionByName(order_ev).unionByName(item_ev).unionByName(pay_ev)
    return out.withColumn("position", F.col("position").cast("int"))


def payload_map(payload: Column) -> Column:
    return F.parse_json(payload).try_cast("map<string, variant>")


def field_names(payload: Column) -> Column:
    return F.array_join(F.array_sort(F.map_keys(payload_map(payload))), ",")


def edit_fields(events: DataFrame, where: Column, add: dict | None = None, drop: list[str] | None = None,
                rename: dict[str, str] | None = None) -> DataFrame:
    """Add, drop or rename payload fields of the events matching ``where``.

    Dropping an absent field does nothing; adding an existing field overwrites
    it; renaming onto an existing name replaces it.
    """
    def without(m, *names):
        banned = F.array(*[F.lit(n) for n in names])
        return F.map_filter(m, lambda k, v: ~F.array_contains(banned, k))

    m = payload_map(F.col("payload"))
    for name in drop or []:
        m = without(m, name)
    for old, new in (rename or {}).items():
        val = F.try_element_at(m, F.lit(old))
        m = F.when(val.isNotNull(), F.map_concat(without(m, old, new), F.create_map(F.lit(new), val))).otherwise(m)
    for name, value in (add or {}).items():
        m = F.map_concat(without(m, name), F.create_map(F.lit(name), F.parse_json(F.lit(json.dumps(value)))))
    edited = F.to_json(F.to_variant_object(m))
    return events.withColumn("payload", F.when(where, edited).otherwise(F.col("payload")))


def sample_orders(orders: DataFrame, n: int | None, seed: int = 0) -> DataFrame:
    """A repeatable random sample of ``n`` order ids; all when ``n`` is 0 or None.

    Orders are ranked by a hash of (seed, order_id), so one seed's sample of n
    is contained in its sample of n + 1.
    """
    ids = orders.select("order_id").distinct()
    if not n:
        return ids
    ranked = ids.withColumn("_rank", F.md5(F.concat(F.lit(f"{seed}:"), F.col("order_id"))))
    total = ids.count()
    # Hashes are even, so that few more than n lie below this share of them; only those are sorted.
    share = (n + 6 * n ** 0.5 + 50) / max(1, total)
    if share < 1:
        lowest = ranked.where(F.col("_rank") < f"{int(share * 2 ** 128):032x}")
        ranked = lowest if lowest.count() >= n else ranked
    numbered = ordinal(ranked, [], ["_rank", "order_id"], "_n")
    return numbered.filter(F.col("_n") <= n).select("order_id")


def kafka_records(events: DataFrame, prefix: str = "shop") -> DataFrame:
    """Message records: topic ``{prefix}_{entity}``, no key, JSON payload as value."""
    return events.select(F.concat(F.lit(prefix + "_"), F.col("entity")).alias("topic"),
                         F.lit(None).cast("binary").alias("key"),
                         F.col("payload").cast("binary").alias("value"))


def send_to_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Send records to a Kafka broker (needs the Spark Kafka connector)."""
    (records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())


def write_event_files(events: DataFrame, path: str) -> None:
    """Write events as JSON Lines files, one folder per entity, into a new
    folder (an existing one is refused, never replaced)."""
    events.select("entity", "payload").write.mode("errorifexists").partitionBy("entity").text(path)


def canonical_events(bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """Bronze rows as events (entity, record_key, payload) whose payloads all have the same fields.

    These are the contract columns, with renamed and rescued values back in their place,
    and ``rescued``, which keeps all that producers sent beyond them. A missing value is
    JSON null. Loaded anew, the events give the same silver and gold rows.
    """
    values = {c.name: F.date_format(c.name, UTC_FORMAT) if c.spark_type.startswith("timestamp") else F.col(c.name) for c in spec.columns}
    if spec.name == "items":
        bronze = repaired_items(bronze)
        values |= {"price": F.col("repaired_price"), "burst_flag": F.col("is_burst")}
    elif spec.name == "orders":
        bronze = with_rescued(bronze, {"_tier": "loyalty_tier", "_original": "original_timestamp"})
        used = wall_time_value(F.col("_original")).isNotNull()
        values |= {"loyalty_tier": text_value(F.col("_tier")),
                   "original_timestamp": F.when(used, F.try_variant_get("_original", "$", "string"))}
    values["rescued"] = F.col("_rescued_data")
    return bronze.select(F.lit(spec.name).alias("entity"), F.col(spec.key).cast("string").alias("record_key"),
                         _payload(*[v.alias(n) for n, v in values.items()]).alias("payload"))
