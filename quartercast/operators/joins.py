"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Non-NULL values of ``key`` held by more than ``share`` of ``df``'s rows.

    At most 1 / share keys can qualify. Counting is a partial aggregate; the
    total is a one-row aggregate joined on a constant key.
    """
    counts = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("_n")).withColumn("_g", F.lit(1)))
    total = df.agg(F.count(F.lit(1)).alias("_total")).withColumn("_g", F.lit(1))
    return (counts.join(F.broadcast(total), "_g")
            .where(F.col("_n") > F.col("_total") * F.lit(float(share)))
            .select(key))


def hot_key_values(df: DataFrame, key: str, share: float) -> list:
    """The hot keys as a list: one small job, and never more than 1 / share values."""
    bound = int(1 / share) + 1
    return [r[0] for r in hot_keys(df, key, share).limit(bound).collect()]


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                            share: float = 0.01) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` joined by broadcast.

    Rows of ``big`` whose key holds more than ``share`` of its rows meet the
    matching rows of ``small`` in a broadcast join, so no task receives a hot
    key's rows from a shuffle. ``small`` must hold each key at most once, which
    bounds its hot part by 1 / share rows. Every other row takes the ordinary
    join, where adaptive execution may still broadcast or split. Without hot
    keys this is the ordinary join.
    """
    if how == "left":
        # Rows without a key match nothing; a shuffle would send them all to one task.
        extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in small.schema if f.name != key]
        keyless = big.where(F.col(key).isNull()).select("*", *extra)
        big = big.where(F.col(key).isNotNull())
        return _join_keyed(big, small, key, how, share).unionByName(keyless)
    return _join_keyed(big.where(F.col(key).isNotNull()), small, key, how, share)


def _join_keyed(big: DataFrame, small: DataFrame, key: str, how: str, share: float) -> DataFrame:
    hot = hot_key_values(big, key, share)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.where(is_hot).join(F.broadcast(small.where(is_hot)), key, how)
    cold_part = big.where(~is_hot).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)


# Largest dimension table, in rows, that is broadcast whole.
MAX_BROADCAST_ROWS = 1_000_000


def join_dimension(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                   share: float = 0.01) -> DataFrame:
    """Join a large table to a dimension table holding each key at most once.

    The dimension's row count is checked first: within ``max_broadcast_rows``
    it is broadcast, so the large side is never shuffled and no key can pile
    up in one task. A larger dimension is joined by
    ``join_splitting_hot_keys``.
    """
    if small.count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), key, how)
    return join_splitting_hot_keys(big, small, key, how, share)
