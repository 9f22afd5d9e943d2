"""What changed after the first report: versions of each key and restated revenue.

Bronze keeps the first valid record of a key. ``entity_versions`` keeps the later
ones too, as periods in which the values stood still. ``restated_revenue`` compares
each day's orders and revenue as first reported with what they are now.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlake.contracts import EntitySpec
from driftlake.operators.commerce import MONEY, repaired_items, repaired_orders
from driftlake.sources.landed import ARRIVAL_ORDER

#: Contract columns that describe the sending of a record, not the thing it is about.
SENDING_COLUMNS = ("emitted_at", "schema_version")


def described_columns(spec: EntitySpec) -> list[str]:
    return [c for c in spec.column_names if c not in SENDING_COLUMNS]


def _differs(a: Column, b: Column, name: str) -> Column:
    return ~a.getField(name).eqNullSafe(b.getField(name))


def entity_versions(valid: DataFrame, spec: EntitySpec) -> DataFrame:
    """The versions of each key: contract columns of the version's first record, then
    ``_version_no``, ``_valid_from``, ``_valid_to``, ``_records`` and ``_changed``.

    ``valid`` holds the entity's valid conformed records. They are ordered by
    emission (by landing where that is unknown), so a late record takes its place in
    the past. Equal neighbours are first merged within each hour, which spreads a key
    with very many records over many tasks; the whole key's window then sees changes
    and hours, not records.
    """
    names = described_columns(spec)
    row = F.col("row")
    emitted = [row.getField("emitted_at")] if "emitted_at" in spec.column_names else []
    order = ["at", *ARRIVAL_ORDER]
    rows = (valid.select("record_key", *ARRIVAL_ORDER, "row",
                         F.coalesce(*emitted, F.col("landed_at").cast("timestamp_ntz")).alias("at"))
            .withColumn("hour", F.date_trunc("hour", "at")))

    def up_to_here(window):
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    in_hour = Window.partitionBy("record_key", "hour").orderBy(*order)
    before = F.col("before")
    starts = before.isNull() | reduce(Column.__or__, [_differs(row, before, c) for c in names])
    runs = (rows.withColumn("before", F.lag("row").over(in_hour))
            .withColumn("run", F.sum(starts.cast("int")).over(up_to_here(in_hour)))
            .groupBy("record_key", "hour", "run")
            .agg(F.min_by("row", F.struct(*order)).alias("row"), F.min("at").alias("at"),
                 F.count(F.lit(1)).alias("records")))

    in_key = Window.partitionBy("record_key").orderBy("hour", "run")
    changed = F.concat_ws(",", *[F.when(_differs(row, before, c), F.lit(c)) for c in sorted(names)])
    versions = (runs.withColumn("before", F.lag("row").over(in_key))
                .withColumn("changed", F.when(before.isNotNull(), changed))
                .withColumn("version_no", F.sum(F.when(F.col("changed") == "", 0).otherwise(1)).over(up_to_here(in_key)))
                .groupBy("record_key", "version_no")
                .agg(F.min_by("row", F.struct("hour", "run")).alias("row"), F.min("at").alias("valid_from"),
                     F.sum("records").alias("records"),
                     F.max(F.when(F.col("changed") != "", F.col("changed"))).alias("changed")))
    following = F.lead("valid_from").over(Window.partitionBy("record_key").orderBy("version_no"))
    return versions.select(
        *[row.getField(c).alias(c) for c in spec.column_names], F.col("version_no").cast("int").alias("_version_no"),
        F.col("valid_from").alias("_valid_from"), following.alias("_valid_to"), F.col("records").alias("_records"),
        F.col("changed").alias("_changed"))


def restated_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per event day, orders and revenue as first reported and as they are now.

    Both tables are bronze rows with the ``landed_at`` of the record that loaded them.
    A day is first reported when the landings up to its end are loaded. Items are
    summed per order and landing day before the join, so a bulk order joins as few rows.
    """
    day, order_day, items_day = F.col("day"), F.col("_order_day"), F.col("_items_day")
    dated = repaired_orders(orders).select(
        "order_id", F.to_date("event_timestamp").alias("day"), F.to_date("landed_at").alias("_order_day"))
    values = (repaired_items(items).groupBy("order_id", F.to_date("landed_at").alias("_items_day"))
              .agg(F.sum("repaired_price").cast(MONEY).alias("_value")))
    per_order = (dated.filter(day.isNotNull()).join(values, "order_id", "left")
                 .groupBy("order_id", "day", "_order_day")
                 .agg(F.sum("_value").alias("_final"),
                      F.sum(F.when((order_day <= day) & (items_day <= day), F.col("_value"))).alias("_first")))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(MONEY)

    return per_order.groupBy("day").agg(
        F.count_if(order_day <= day).alias("first_orders"), total("_first").alias("first_revenue"),
        F.count(F.lit(1)).alias("final_orders"), total("_final").alias("final_revenue")).withColumn(
        "revenue_change", (F.col("final_revenue") - F.col("first_revenue")).cast(MONEY))
