"""Streaming catalog work: cleaning raw listings as they land, and scoring searches as they arrive.

Listing ingest keeps the current survivor per (shop, upper-cased title) in Spark's streaming state: the running
minimum of (price text, id, link, image, ...) is exactly the per-title choice of the batch job, so the result does not
depend on how rows are grouped into micro-batches. Every batch cleans its changed survivors and puts them into the clean
stage, rewriting only the buckets that hold them, so the stage is current whenever a batch has ended.

Search scoring fixes the catalog for the run: its index is written once, and every micro-batch of queries is answered from
it and appended per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoshelf.functions import titles as tt
from ecoshelf.operators import catalog as cat
from ecoshelf.operators import search as srch
from ecoshelf.operators.search_index import TOP_K, read_index, write_index
from ecoshelf.plans.catalog import build_catalog
from ecoshelf.session import run_dir
from ecoshelf.sources import listings as io
from ecoshelf.sources.tables import stream_path, stream_table
from ecoshelf.streaming.sinks import BATCH, newest_buckets, parts_for, read_sink, replace_rows, run_until_caught_up, write_batch


def streaming_listing_ingest(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, wide_source: str | None = None,
    narrow_source: str | None = None, max_files_per_trigger: int | None = None, file_format: str = "parquet",
    buckets: int = 32,
) -> DataFrame:
    """Clean raw listing rows as they land; the returned clean stage equals the batch cleaning of all rows.

    The stage is kept in ``buckets`` parts, and a batch rewrites those it changes: choose more for a larger stage.

    Landing folders hold Parquet files or, with ``file_format="csv"``, the raw CSV files with a header, read with
    the declared all-text schema.
    """
    out = run_dir(spark, "streaming_listing_ingest", run_id)
    wide = stream_table(spark, wide_source or stream_path(tables_dir, "listings_wide"), "listings_wide",
                        max_files_per_trigger, file_format)
    narrow = stream_table(spark, narrow_source or stream_path(tables_dir, "listings_narrow"), "listings_narrow",
                          max_files_per_trigger, file_format)
    raw = cat.fold_titles(cat.union_sources(wide, narrow).select(*cat.SURVIVOR_COLUMNS))
    kept = raw.where(F.col("title").isNotNull() & ~tt.is_blocklisted(F.col("title")))
    order = list(cat.ORDER_OF_SURVIVOR)
    rest = [c for c in kept.columns if c not in ("source", "title") and c not in order]
    survivors = kept.groupBy("source", "title").agg(F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_s"))
    flat = survivors.select("source", "title", *[F.col(f"_s.{c}").alias(c) for c in order + rest])

    def process(batch: DataFrame, batch_id: int) -> None:
        cleaned = cat.clean_survivors(batch.withColumn("_key", F.col("title")), keep=("_key",))
        write_batch(cleaned, f"{out}/changes", batch_id)
        changes = read_sink(spark, f"{out}/changes")
        if changes is not None:
            replace_rows(changes.where(F.col(BATCH) == batch_id).drop(BATCH), f"{out}/clean", batch_id, ["source", "_key"], buckets)

    run_until_caught_up(flat, process, f"{out}/checkpoint", f"listing_ingest_{out[-8:]}", "update")
    return clean_stage(spark, out)


def clean_stage(spark: SparkSession, out: str) -> DataFrame:
    """The clean listings that the ingest running in ``out`` has reached so far."""
    stage = newest_buckets(spark, f"{out}/clean")
    if stage is None:
        return spark.createDataFrame([], io.string_schema(io.CLEAN_COLUMNS))
    return stage.select(*io.CLEAN_COLUMNS)


def streaming_search(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None, k: int = TOP_K,
) -> DataFrame:
    """Score logged queries as they arrive against a catalog fixed for the run; hits and refusals per batch."""
    out = run_dir(spark, "streaming_search", run_id)
    # The first start fixes the catalog for the whole run; a restart reuses its index.
    index = read_index(spark, f"{out}/index") or write_index(spark, build_catalog(spark, tables_dir), f"{out}/index", k)
    queries = stream_table(spark, source or stream_path(tables_dir, "search_queries"), "search_queries",
                           max_files_per_trigger)
    hits_path, refused_path = f"{out}/hits", f"{out}/refused"

    def process(batch: DataFrame, batch_id: int) -> None:
        with parts_for(batch):
            hits, refused = srch.search_catalog(batch, index, k)
            write_batch(hits, hits_path, batch_id)
            write_batch(refused, refused_path, batch_id)

    run_until_caught_up(queries, process, f"{out}/checkpoint", f"streaming_search_{out[-8:]}")
    hits = read_sink(spark, hits_path)
    if hits is None:
        return spark.createDataFrame([], "query_id long, rank int, title string, volume string, id string, "
                                         "score double")
    return hits.select("query_id", "rank", "title", "volume", "id", "score")
