"""Pick one row per key by an explicit total order.

``min(struct(order..., rest...))`` is an ordinary aggregate: Spark computes a partial minimum in every map task
before the shuffle, so a key holding a third of all rows still sends one row per task across the network. Struct
comparison puts null fields first, which gives "null sorts lowest" for free.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (nulls equal): the smallest by ``order``, then by every remaining column.

    Nulls sort first in every ordering column. The output keeps the input's column order.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])
