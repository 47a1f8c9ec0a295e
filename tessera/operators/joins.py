"""Joins of a large fact table to a keyed dimension, safe against hot keys.

A plain shuffle join sends every row of one key to one task. When a single
client, hotel or department holds a large share of the fact rows, that task
does a large share of the whole job. ``dimension_join``:

1. broadcasts the dimension when a measurement of its rows and bytes proves
   it small, so the fact side is never shuffled at all; otherwise
2. joins with ``spread_join``: keys that hold more than one task's share of the fact
   rows are spread over as many tasks as they hold shares, and their
   dimension rows are copied once for each of those tasks.

The salt of a fact row is a hash of its own values, so a repeated task deals
its rows exactly as before and retries neither drop nor repeat rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    ShortType,
    StringType,
)

# Dimensions measured at no more than this many bytes are broadcast to every
# executor.
BROADCAST_BYTES = 64 * 1024 * 1024
# Bytes counted per row on top of its values (row header, hash entry).
_ROW_OVERHEAD = 16
_SALT = "__salt"
COPIES = "__copies"


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def key_copies(fact: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """The keys that hold more than a ``tasks``-th of the rows, with a number of copies each.

    There are fewer than ``tasks`` of them, whatever the size of ``fact``.
    """
    known = reduce(and_, (F.col(k).isNotNull() for k in keys))
    counts = fact.where(known).groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    total = counts.agg(F.sum("__rows").alias("__total"))
    shares = F.col("__rows") * tasks / F.col("__total")
    return (
        counts.join(F.broadcast(total))  # one row
        .where(shares > 1)
        .select(*keys, F.ceil(shares).cast("int").alias(COPIES))
    )


def row_hash(df: DataFrame) -> Column:
    """A hash of a row's own values, the same wherever and however often it is computed."""
    hashable = [f.name for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    return F.xxhash64(*(F.col(f"`{c}`") for c in hashable))


def spread_join(
    fact: DataFrame, dim: DataFrame, keys: list[str], how: str = "inner", tasks: int | None = None
) -> DataFrame:
    """Shuffle join on ``keys`` that spreads the keys too large for one of ``tasks`` tasks
    (default: the number of shuffle partitions). ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``. Rows with null keys match nothing and are spread too."""
    tasks = tasks or max(2, _shuffle_partitions(fact))
    large = F.broadcast(key_copies(fact, keys, tasks))
    # Rows without a key match nothing, so they may go anywhere.
    unlisted = F.when(reduce(and_, (F.col(k).isNotNull() for k in keys)), 1).otherwise(tasks)
    salted = (
        fact.join(large, keys, "left")
        .withColumn(_SALT, F.pmod(row_hash(fact), F.coalesce(COPIES, unlisted)).cast("int"))
        .drop(COPIES)
    )
    copied = (
        dim.join(large, keys, "left")
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(COPIES, F.lit(1)) - 1)))
        .drop(COPIES)
    )
    return salted.join(copied, [*keys, _SALT], how).drop(_SALT)


def _fixed_width(dt: DataType) -> int:
    """Bytes a value of a fixed-width type takes in a row."""
    if isinstance(dt, (BooleanType, ByteType)):
        return 1
    if isinstance(dt, ShortType):
        return 2
    if isinstance(dt, (IntegerType, FloatType, DateType)):
        return 4
    if isinstance(dt, DecimalType) and dt.precision > 18:
        return 16
    return 8


def measured_bytes(df: DataFrame) -> int:
    """The size of ``df``'s rows in bytes, measured in one aggregation.

    Text and binary values count their real length; other values their
    type's fixed width. Only the columns of ``df`` are read.
    """
    widths = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        if isinstance(f.dataType, (StringType, BinaryType))
        else F.lit(_fixed_width(f.dataType))
        for f in df.schema.fields
    ]
    row_width = F.lit(_ROW_OVERHEAD)
    for w in widths:
        row_width = row_width + w
    total = df.agg(F.sum(row_width.cast("bigint"))).first()[0]
    return int(total or 0)


def _fits_broadcast(dim: DataFrame, limit: int) -> bool:
    """Whether ``dim`` measures at most ``limit`` bytes.

    The row count comes first (Parquet answers it from file footers): when
    the rows alone, at their smallest width, exceed the limit, the byte
    measurement, a pass over every text value, is skipped.
    """
    narrowest = _ROW_OVERHEAD + sum(
        0 if isinstance(f.dataType, (StringType, BinaryType)) else _fixed_width(f.dataType)
        for f in dim.schema.fields
    )
    if dim.count() * narrowest > limit:
        return False
    return measured_bytes(dim) <= limit


def dimension_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key`` (``inner``, ``left``, ``left_semi``
    or ``left_anti``), broadcasting ``dim`` only when its measured size is at
    most ``broadcast_bytes`` (default :data:`BROADCAST_BYTES`); a larger
    dimension takes the spread shuffle join.
    """
    limit = BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    if _fits_broadcast(dim, limit):
        return fact.join(F.broadcast(dim), key, how)
    return spread_join(fact, dim, [key], how)
