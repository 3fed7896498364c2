"""Approximate and sampled estimates that stay cheap at any scale."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two-sided 95% normal quantile.
Z_95 = 1.959963984540054


def frequent_values(df: DataFrame, column: str, min_share: float, id_col: str | None = None) -> DataFrame:
    """Values of ``column`` in at least ``min_share`` of the counted rows, with counts.

    Null values are not counted.  With ``id_col``, rows are first reduced to
    one per id.  Rows are counted per 64-bit hash of the value, so only
    (hash, count) pairs cross the shuffle — never the (possibly very long)
    texts.  At most ``1 / min_share`` hashes qualify, so the texts of the
    qualifying hashes are fetched with a broadcast whose size is bounded by
    the threshold, not by the data.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    valued = df.where(F.col(column).isNotNull())
    hashed = valued.select(*([id_col] if id_col else []), F.xxhash64(column).alias("__h"))
    if id_col:
        hashed = hashed.distinct()
    total = hashed.count()
    floor = max(1, math.ceil(min_share * total - 1e-9))
    heavy = hashed.groupBy("__h").agg(F.count(F.lit(1)).alias("approx_count")).where(
        F.col("approx_count") >= F.lit(floor)
    )
    texts = valued.select(F.xxhash64(column).alias("__h"), column).join(F.broadcast(heavy), "__h")
    return texts.select(column, "approx_count").distinct()


def key_sample(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Bernoulli sample keeping each key with probability ``fraction``.

    Membership is decided by a seeded hash of the key, so copies of a row
    are kept or dropped together and the same seed gives the same sample on
    every run and partitioning.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    buckets = 1 << 20
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets))
    return df.where(u < F.lit(int(round(fraction * buckets))))


def total_estimate(values: Column, fraction: float, z: float = Z_95) -> list[Column]:
    """Horvitz-Thompson total of a Bernoulli sample, its standard error and interval.

    For inclusion probability f, the total is sum(y)/f with variance
    (1 - f)/f^2 * sum(y^2).  Aggregate expressions: sampled_entries,
    estimated_hours, std_error, ci_low, ci_high.
    """
    y = F.coalesce(values, F.lit(0.0))
    est = F.sum(y) / F.lit(fraction)
    se = F.sqrt(F.sum(y * y) * F.lit((1 - fraction) / (fraction * fraction)))
    return [
        F.count(F.lit(1)).alias("sampled_entries"),
        est.alias("estimated_hours"),
        se.alias("std_error"),
        (est - F.lit(z) * se).alias("ci_low"),
        (est + F.lit(z) * se).alias("ci_high"),
    ]
