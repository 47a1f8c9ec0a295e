"""Numbering and running totals over tables of any size.

A window over a large key sorts all its rows in one task. Here the rows of a key are
dealt into many buckets first; each bucket is numbered on its own and starts where
the ones before it end. Only the bucket totals, one row per key and bucket, meet in
one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def default_buckets(df: DataFrame) -> int:
    """Enough buckets to keep every shuffle partition busy with one key."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_sums(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order: list[Column],
    value: Column,
    name: str,
    totals: DataFrame | None = None,
) -> DataFrame:
    """``df`` with column ``name``: the sum of ``value`` over earlier rows of the same keys.

    Rows are ordered by ``bucket`` and then by ``order``. ``bucket`` and ``order`` must be
    functions of the row's own values, so that a repeated task finds the same order, and
    rows that tie in both must be interchangeable. Keys may be null. ``totals`` may
    hold the columns ``keys`` and extra ones to attach to every row of a key.
    """
    b, v, start = f"{name}_bucket", f"{name}_value", f"{name}_start"
    dealt = df.withColumns({b: bucket, v: value})
    sums = dealt.groupBy(*keys, b).agg(F.sum(v).alias(v))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn(start, F.coalesce(F.sum(v).over(earlier), F.lit(0))).drop(v)
    if totals is not None:
        named = totals.withColumnsRenamed({k: f"{k}_of_total" for k in keys})
        same = [F.col(k).eqNullSafe(F.col(f"{k}_of_total")) for k in keys]
        starts = starts.join(named, same, "left").drop(*(f"{k}_of_total" for k in keys))
    within = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn(name, F.coalesce(F.sum(v).over(within), F.lit(0)))
    right = starts.withColumnsRenamed({k: f"{k}_of_start" for k in [*keys, b]})
    on = [F.col(k).eqNullSafe(F.col(f"{k}_of_start")) for k in [*keys, b]]
    joined = placed.join(right, on, "left")
    return joined.withColumn(name, F.col(name) + F.col(start)).drop(b, v, start, *(f"{k}_of_start" for k in [*keys, b]))
