"""Exact deduplication through an extendible-hash index kept in shared files.

Every text has a 64-bit hash key. The index holds one entry per different text, in buckets that own a prefix of the
key space. The directory starts with one bucket and doubles where a bucket is overfull: that bucket splits on the next
bit of the key. Entries whose keys collide are chained in one index row; texts are compared by their bytes when the
entries are made, and a document finds its own entry in the chain by digest.

Copies are combined in the map tasks before any shuffle, so a text that a third of all rows share costs one entry per
task. The probe joins narrow rows (id, key, digest), which adaptive execution can split when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoshelf.llm.common import read_documents, written
from ecoshelf.session import run_dir

DIRECTORY_DEPTH = 16  # the directory never has more than 2**16 cells, so it fits everywhere
BUCKET_ENTRIES = 200_000


def split_buckets(cells: dict[int, int], capacity: int, depth: int = DIRECTORY_DEPTH) -> list[tuple[int, int]]:
    """(cell, bucket) for each of the ``2**depth`` cells: buckets split in half while they hold over ``capacity``.

    ``cells`` has the number of entries per cell. A bucket is named by its first cell.
    """
    out: list[tuple[int, int]] = []
    open_buckets = [(0, 2**depth)]
    while open_buckets:
        first, width = open_buckets.pop()
        if width > 1 and sum(cells.get(c, 0) for c in range(first, first + width)) > capacity:
            open_buckets += [(first, width // 2), (first + width // 2, width // 2)]
        else:
            out += [(c, first) for c in range(first, first + width)]
    return out


def _cell(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - DIRECTORY_DEPTH).cast("int")


def build_index(docs: DataFrame, work_dir: str, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The index of ``docs(doc_id, text)``: bucket, key and the chain of (digest, keep_id, group_size)."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    entries = (
        docs.select("doc_id", text.alias("text"))
        .groupBy(F.xxhash64("text").alias("key"), "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.struct(F.sha2("text", 256).alias("digest"), "keep_id", "group_size").alias("entry"))
    )
    entries = written(entries, f"{work_dir}/entries")
    counts = entries.groupBy(_cell(F.col("key")).alias("cell")).count().collect()
    directory = spark.createDataFrame(
        split_buckets({r["cell"]: r["count"] for r in counts}, bucket_entries), "cell int, bucket int"
    )
    chained = entries.groupBy("key").agg(F.collect_list("entry").alias("chain"))
    placed = chained.withColumn("cell", _cell(F.col("key"))).join(F.broadcast(directory), "cell").drop("cell")
    return written(placed.repartitionByRange("bucket", "key").sortWithinPartitions("key"), f"{work_dir}/index")


def exact_groups(docs: DataFrame, work_dir: str) -> DataFrame:
    """For every row of ``docs``: the row of its group that stays, the group's size and the text's digest.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty. Of equal texts the largest
    doc_id stays; where whole rows repeat, each of them is marked kept. An empty table gives an empty result.
    """
    index = build_index(docs.select("doc_id", "text"), work_dir)
    text = F.coalesce("text", F.lit(""))
    probes = docs.select("doc_id", F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    found = probes.join(index.select("key", "chain"), "key").withColumn(
        "entry", F.expr("filter(chain, e -> e.digest = text_sha256)[0]")
    )
    return found.select(
        "doc_id", "entry.keep_id", "entry.group_size",
        F.coalesce(F.col("doc_id") == F.col("entry.keep_id"), F.lit(True)).alias("kept"), "text_sha256",
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts in ``documents``, one row per document."""
    return exact_groups(read_documents(spark, tables_dir), run_dir(spark, "exact_duplicates"))
