"""Which rescued fields deserve a contract column of their own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftlake.contracts import EntitySpec, bronze_columns
from driftlake.functions.json import json_kind
from driftlake.session import shared_dir


def _field_kinds(table: DataFrame, spec: EntitySpec) -> DataFrame:
    """Entity, emission time and the JSON type of each rescued field not named like a column."""
    taken = F.array(*[F.lit(name.lower()) for name, _ in bronze_columns(spec)])
    fields = F.map_filter(F.col("_rescued_data").try_cast("map<string, variant>"),
                          lambda name, _: ~F.array_contains(taken, F.lower(name)))
    return table.select(F.lit(spec.name).alias("entity"), "emitted_at",
                        F.transform_values(fields, lambda _, value: json_kind(value)).alias("kinds"))


def promotion_candidates(bronze: dict[str, DataFrame], specs: dict[str, EntitySpec], recent_days: int) -> DataFrame:
    """Rescued fields of recent bronze rows that always had one JSON type, most frequent first.

    Recent rows are those emitted less than ``recent_days`` days before the entity's
    latest. A field named like a column of its table, in any case, is no candidate.
    """
    parts = [_field_kinds(bronze[e], spec) for e, spec in specs.items()]
    # Both the latest time and the counts read these rows, so they are stored once.
    shared_dir(parts[0].sparkSession)
    rows = reduce(DataFrame.unionByName, parts).checkpoint()

    latest = rows.groupBy("entity").agg(F.max("emitted_at").alias("latest"))
    recent = F.col("emitted_at") > F.col("latest") - F.make_dt_interval(F.lit(recent_days))
    # One row per entity of the contracts.
    marked = rows.join(F.broadcast(latest), "entity").withColumn("recent", F.coalesce(recent, F.lit(False)))
    totals = marked.groupBy("entity").agg(F.count_if("recent").alias("all_recent"))
    kind = F.when(F.col("kind") != "null", F.col("kind"))
    found = (marked.select("entity", "recent", F.explode("kinds").alias("field_name", "kind"))
             .groupBy("entity", "field_name")
             .agg(F.count_if("recent").alias("recent_rows"), F.min(kind).alias("json_type"), F.max(kind).alias("_other"))
             .filter((F.col("recent_rows") > 0) & (F.col("json_type") == F.col("_other"))))
    shares = found.join(F.broadcast(totals), "entity").withColumn("recent_share", F.col("recent_rows") / F.col("all_recent"))
    # The ranking covers field names, not rows.
    ranking = Window.orderBy(F.col("recent_share").desc(), "entity", "field_name")
    return shares.select(F.row_number().over(ranking).alias("rank"), "entity", "field_name", "json_type",
                         "recent_rows", "recent_share")
