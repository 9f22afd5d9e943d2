"""Order-dependent computations that stay balanced under skew.

A window partitioned only by a group key sends the whole group to one task;
with four entities, or one order holding a third of all items, that is one
task for most of the data. Instead the rows are range-partitioned on
``(group, order)``: each range partition holds a contiguous slice of the
order, so a hot group spans several partitions. Work done per
``(group, slice)`` is then stitched together through a per-slice summary whose
size is bounded by groups times slices, not by rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlake.session import shared_dir

BUCKET = "_slice"
TIE = "_tie"


def default_slices(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_slices(df: DataFrame, order: list[str], slices: int | None = None) -> DataFrame:
    """Range-partition ``df`` along ``order`` and add ``_slice``, the partition's number.

    The sliced rows are checkpointed, because range bounds are sampled anew
    whenever a plan runs: two readers of an uncheckpointed result may put a row
    into different slices. Equal rows are told apart by their input position, so
    that any number of them spreads over several slices.
    """
    shared_dir(df.sparkSession)
    n = slices or default_slices(df)
    return (df.withColumn(TIE, F.monotonically_increasing_id())
            .repartitionByRange(n, *[F.col(c) for c in [*order, TIE]])
            .withColumn(BUCKET, F.spark_partition_id()).checkpoint())


def running_totals(df: DataFrame, group: list[str], order: list[str], totals: dict[str, Column],
                   slices: int | None = None) -> DataFrame:
    """Add running totals along ``order`` within ``group``.

    ``totals`` maps each new column to the long expression that it sums over all
    earlier rows, the row itself excluded. Null group values form one group.
    Rows that tie on all ordering columns follow each other in input order.

    Slices are contiguous, so at most one group crosses each slice's start; only
    those groups need an offset, and the offsets table that is broadcast has
    fewer rows than there are slices.
    """
    sliced = with_slices(df.withColumns({f"_v_{c}": F.coalesce(v.cast("long"), F.lit(0)) for c, v in totals.items()}),
                         [*group, *order], slices)
    per_slice = sliced.groupBy(*group, BUCKET).agg(*[F.sum(f"_v_{c}").alias(f"_v_{c}") for c in totals])
    earlier = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_slice.select(F.col(BUCKET).alias("_at"), *[F.col(c).alias(f"_g_{c}") for c in group],
                                *[F.sum(f"_v_{c}").over(earlier).alias(f"_o_{c}") for c in totals])
               .where(F.col(f"_o_{next(iter(totals))}").isNotNull()))
    same = F.col(BUCKET) == F.col("_at")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    within = (Window.partitionBy(*group, BUCKET).orderBy(*order, TIE)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = sliced.withColumns({c: F.coalesce(F.sum(f"_v_{c}").over(within), F.lit(0)) for c in totals})
    return (local.join(F.broadcast(offsets), same, "left")
            .withColumns({c: F.col(c) + F.coalesce(F.col(f"_o_{c}"), F.lit(0)) for c in totals})
            .select(*df.columns, *totals))


def time_slices(df: DataFrame, group: str, ts: str, slices: int | None = None,
                arrivals: DataFrame | None = None) -> DataFrame:
    """Add ``_slice`` from approximate quantiles of ``ts`` within ``group``.

    Quantile bounds balance the slices however bursty the arrivals; rows with
    equal ``ts`` share a slice, and slice numbers never decrease along ``ts``.
    Bounds come from ``arrivals`` (columns ``group`` and ``ts``) when given, so
    that they can be computed from a cheaper, narrower source. The bounds table
    has one row per group and ``slices - 1`` values, which is what is
    broadcast. They stand in short runs, so that a row is compared with the last
    bound of each run and with the bounds of one run, not with all of them.
    """
    n = slices or default_slices(df)
    if n <= 1:
        return df.withColumn(BUCKET, F.lit(0))
    src = arrivals if arrivals is not None else df
    probs = [i / n for i in range(1, n)]
    bounds = src.groupBy(group).agg(
        F.percentile_approx(F.unix_micros(F.col(ts).cast("timestamp")), probs, 10_000).alias("_bounds"))
    length = math.isqrt(n - 1)
    runs = F.transform(F.sequence(F.lit(1), F.lit(n - 1), F.lit(length)), lambda i: F.slice("_bounds", i, length))
    bounds = (bounds.select(group, runs.alias("_runs"))
              .select(group, "_runs", F.transform("_runs", lambda r: F.element_at(r, -1)).alias("_ends")))
    micros = F.unix_micros(F.col(ts).cast("timestamp"))

    def passed(values) -> Column:
        return F.greatest(F.size(F.filter(values, lambda b: b <= micros)), F.lit(0))

    return (df.join(F.broadcast(bounds), group, "left")
            .withColumn("_passed", passed("_ends"))
            .withColumn(BUCKET, F.least(F.col("_passed") * length, F.lit(n - 1)) + passed(F.get("_runs", F.col("_passed"))))
            .drop("_runs", "_ends", "_passed"))


def ordinal(df: DataFrame, group: list[str], order: list[str], name: str = "ordinal",
            slices: int | None = None) -> DataFrame:
    """Add a 1-based row number within ``group`` along ``order``; ties follow input order."""
    numbered = running_totals(df, group, order, {name: F.lit(1)}, slices)
    return numbered.withColumn(name, (F.col(name) + 1).cast("int"))
