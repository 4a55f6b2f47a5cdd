"""Idempotent micro-batch sinks and a runner for streams over landing folders.

Every sink writes one partition per micro-batch (``batch=<id>``) with dynamic partition overwrite, so a batch that
is replayed after a failure replaces its own output instead of adding to it. Together with the stream checkpoint
this gives exactly-once results across stops and restarts. Keyed state that changes over time (totals, window
counts, survivors) is written as a changelog of the keys each batch changed; readers resolve the latest value per
key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ecoshelf.session import read_if_written

BATCH = "batch"


def write_batch(df: DataFrame, path: str, batch_id: int, extra_partitions: Sequence[str] = ()) -> None:
    """Write ``df`` as micro-batch ``batch_id`` of the sink at ``path``, replacing that batch if it ran before."""
    (
        df.withColumn(BATCH, F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*extra_partitions, BATCH)
        .parquet(path)
    )


def read_sink(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """All batches of a sink, or ``None`` before its first batch."""
    return read_if_written(spark, path, schema)


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The value each key had in the latest batch that changed it."""
    rest = [c for c in changes.columns if c not in keys and c != BATCH]
    best = F.max(F.struct(F.col(BATCH), *[F.col(c) for c in rest])).alias("_latest")
    return changes.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])


BUCKET = "bucket"


def newest_buckets(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The table that :func:`replace_rows` keeps at ``path``: each bucket as the latest batch (below ``before``) wrote it."""
    written = read_sink(spark, path)
    if written is None:
        return None
    if before is not None:
        written = written.where(F.col(BATCH) < before)
    newest = written.groupBy(BUCKET).agg(F.max(BATCH).alias(BATCH))
    return written.join(F.broadcast(newest), [BUCKET, BATCH])  # one row per bucket


def replace_rows(changes: DataFrame, path: str, batch_id: int, keys: Sequence[str], buckets: int) -> None:
    """Put ``changes`` (one row per ``keys``, none of them null) into the table at ``path``, in place of rows with their keys.

    Only buckets with a changed key are written, each as a new version beside the old one. Readers never see a bucket half
    done, and a batch that is replayed builds the same versions again from what was there before it.
    """
    rows = changes.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    before = newest_buckets(changes.sparkSession, path, batch_id)
    if before is not None:
        touched = F.broadcast(rows.select(BUCKET).distinct())  # at most one row per bucket
        kept = before.drop(BATCH).join(touched, BUCKET).join(rows.select(*keys), list(keys), "left_anti")
        rows = rows.unionByName(kept)
    write_batch(rows, path, batch_id, extra_partitions=(BUCKET,))


SNAPSHOT_MARK = "upto"


def current_state(spark: SparkSession, changes_path: str, snapshots_path: str, keys: Sequence[str]) -> DataFrame | None:
    """The latest value per key, read from the newest snapshot plus the changelog batches written after it.

    Each call writes a new snapshot (``upto=<last batch>``), so later reads skip the batches it covers and the
    read cost stays bounded by the changes since the last snapshot, not by the stream's whole history.
    """
    changes = read_sink(spark, changes_path)
    if changes is None:
        return None
    snapshots = read_sink(spark, snapshots_path)
    if snapshots is not None:
        upto = snapshots.agg(F.max(SNAPSHOT_MARK)).first()[0]
        newest = snapshots.where(F.col(SNAPSHOT_MARK) == upto).drop(SNAPSHOT_MARK)
        later = changes.where(F.col(BATCH) > upto)
        if later.limit(1).count() == 0:
            return newest
        changes = newest.withColumn(BATCH, F.lit(upto)).select(*changes.columns).unionByName(later)
    last = changes.agg(F.max(BATCH)).first()[0]
    latest = latest_per_key(changes, keys).withColumn(SNAPSHOT_MARK, F.lit(int(last)))
    (
        latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SNAPSHOT_MARK)
        .parquet(snapshots_path)
    )
    return spark.read.parquet(snapshots_path).where(F.col(SNAPSHOT_MARK) == last).drop(SNAPSHOT_MARK)


SHUFFLE_PARTS = "spark.sql.shuffle.partitions"
ROWS_PER_TASK = 200_000


@contextmanager
def parts_for(batch: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> Iterator[int]:
    """While open, what is made of ``batch`` is shuffled into enough parts for its number of rows; tells how many.

    A stream that catches up may read a long log in one batch, and with a fixed number of parts the memory of a task would
    grow with it.
    """
    conf = batch.sparkSession.conf
    before = conf.get(SHUFFLE_PARTS)
    parts = max(int(before), batch.count() // rows_per_task + 1)
    conf.set(SHUFFLE_PARTS, str(parts))
    try:
        yield parts
    finally:
        conf.set(SHUFFLE_PARTS, before)


# Spark's state store that keeps rows on local disk, with one limit on the memory of all its parts in an executor.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def run_until_caught_up(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    output_mode: str = "append",
    state_on_disk: bool = False,
) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop; a later call resumes from ``checkpoint``.

    ``state_on_disk`` is for streams whose state may outgrow the executors' memory. Returns the ended query, which tells
    its progress.
    """
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    conf = stream.sparkSession.conf
    before = {key: conf.get(key, None) for key in DISK_STATE} if state_on_disk else {}
    try:
        for key in before:
            conf.set(key, DISK_STATE[key])
        query = writer.start()  # the query keeps the settings that it starts with
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    query.awaitTermination()
    return query
