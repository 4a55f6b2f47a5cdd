"""Running totals and global positions that stay parallel when one key holds a third of the rows.

A window partitioned only by member (or not partitioned at all) would put a hot member, or everything, in one task.
Both helpers split the order into coarse buckets (for example days or hours): the heavy work runs in windows
partitioned by (key, bucket), and only the small table of per-bucket totals is ordered as a whole per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(
    df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str], value: str, out: str = "running_total"
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to and including this one, and ``rows_before``.

    Rows are ordered by ``order`` within a key; ``bucket`` must be non-decreasing in that order (such as the day of
    a timestamp that leads ``order``).
    """
    keys = list(keys)
    staged = df.withColumn("_bucket", bucket)
    w_local = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.withColumn("_local_sum", F.sum(value).over(w_local)).withColumn(
        "_local_n", F.count(F.lit(1)).over(w_local)
    )
    totals = staged.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_b_sum"), F.count(F.lit(1)).alias("_b_n"))
    w_prev = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_b_sum").over(w_prev), F.lit(0)).alias("_off_sum"),
        F.coalesce(F.sum("_b_n").over(w_prev), F.lit(0)).alias("_off_n"),
    )
    joined = local.join(offsets, [*keys, "_bucket"])
    return joined.withColumn(out, F.col("_off_sum") + F.col("_local_sum")).withColumn(
        "rows_before", F.col("_off_n") + F.col("_local_n") - 1
    ).drop("_bucket", "_local_sum", "_local_n", "_off_sum", "_off_n")


def global_position(df: DataFrame, bucket: Column, order: Sequence[str], out: str = "position") -> DataFrame:
    """Add ``out``: the 1-based position of each row in the total order ``order`` over the whole table.

    ``bucket`` must be non-decreasing in that order; only the per-bucket counts are ordered in one task.
    """
    return running_sum(df.withColumn("_one", F.lit(1)), [], bucket, order, "_one", out).drop("_one", "rows_before")
