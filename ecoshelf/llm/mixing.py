"""Mixing sources to target weights: how often each document is taken so that every source meets its budget.

Each document gets a hash-random key. Within a source, documents are ordered by that key; a distributed prefix sum of
their sizes tells where the source's budget ends. Keys are cut into ranges, and only the small table of range totals is
summed over a whole source, so a source with a third of all documents is spread over thousands of windows.
A budget above the source's size takes the whole source once per epoch, then starts over from the first key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecoshelf.llm.common import WORD, read_documents, written
from ecoshelf.session import run_dir

KEY_RANGES = 12  # bits: 4096 ranges of keys per source


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``target`` words per source from ``sizes(source, source_size)``.

    Sources in code-point order, null last, take the weights in turn. Together they get ``share`` times all words. No
    target exceeds ``most`` times its source's size; what is above goes to the other sources by weight. That is one
    common level: each source gets ``level * weight`` or its own limit, whichever is less. Going through the sources
    from the first to reach its limit, a source is full if its limit is below the level that the rest would have.
    """
    in_order, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    filling = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    turns = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sizes.withColumn("_turn", F.row_number().over(in_order) - 1)
        .withColumn("weight", F.get(turns, F.col("_turn") % len(weights)))
        .withColumn("_limit", F.col("source_size") * float(most))
        .withColumn("_ratio", F.col("_limit") / F.col("weight"))
        .withColumn("_all", F.sum("source_size").over(everything) * float(share))
    )
    before = F.coalesce(F.sum("_limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("_level", (F.col("_all") - before) / rest)
    full = F.col("_ratio") <= F.col("_level")
    # after the first source that is not full the computed levels only fall, so the largest of them is the common one
    level = F.max(F.when(~full, F.col("_level"))).over(everything)
    return levels.withColumn("target", F.when(full, F.col("_limit")).otherwise(level * F.col("weight"))).select(
        "source", "source_size", "weight", "target"
    )


def mix(
    docs: DataFrame, work_dir: str, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """``taken`` words per document of ``docs(doc_id, source, text)``, repeats counted.

    A null text has no words and is never taken; a null source is a source of its own. The document at which a budget
    ends is taken in part: its first words. Rows that repeat are separate documents. The same seed gives the same mix.
    """
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("key"),
    ).withColumn("key_range", F.shiftright("key", 64 - KEY_RANGES))
    sized = written(sized, f"{work_dir}/sizes")
    ranges = sized.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    ranges = written(ranges, f"{work_dir}/ranges")
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, most
    )
    earlier = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    same = starts["source"].eqNullSafe(targets["source"])
    starts = starts.join(targets, same).select(
        starts["source"].alias("_source"), F.col("key_range").alias("_range"), "range_start", "source_size", "target"
    )
    placed = sized.join(
        starts, sized["source"].eqNullSafe(starts["_source"]) & (sized["key_range"] == starts["_range"])
    )
    inside = Window.partitionBy("source", "key_range").orderBy("key", "doc_id", "size")
    start = F.col("range_start") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return (
        placed.withColumn("epochs", epochs.cast("long"))
        .withColumn("_left", F.floor(F.col("target") - F.col("epochs") * F.col("source_size")))
        .withColumn("_part", F.least("size", F.greatest(F.lit(0), F.col("_left") - start)))
        .select(
            "doc_id", "size", "source_size", "target",
            (F.col("epochs") * F.col("size") + F.col("_part")).cast("long").alias("taken"), "source", "epochs",
        )
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document of ``documents`` the training mix takes."""
    return mix(read_documents(spark, tables_dir), run_dir(spark, "mixed_sources"))
