"""Consecutive row numbers over a global order without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartercast.session import materialize

# monotonically_increasing_id() keeps the record number within a partition
# in its lower 33 bits and the partition id above them.
_ROW_BITS = 33


def consecutive_index(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in the order of ``order_cols`` (which must be unique).

    The rows are range-partitioned and sorted, each row takes its position
    within its partition, and a per-partition offset is added. The offsets
    table has one row per partition, so its size is bounded by the partition
    count and it is broadcast. The sorted rows are materialized once so that
    both passes see the same partitioning.
    """
    ordered = df.orderBy(*order_cols)
    tagged = materialize(ordered.select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid")))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    in_part = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + in_part).cast("long"))
            .drop("_part", "_mid", "_off"))
