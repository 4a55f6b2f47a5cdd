"""Search jobs: the catalog's term table, scoring every logged query, and keyword reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ecoshelf.operators import search as ops
from ecoshelf.operators.search_index import write_index
from ecoshelf.plans.catalog import build_catalog, catalog_frame
from ecoshelf.session import run_dir
from ecoshelf.sources.tables import read_table


def term_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.term_statistics(catalog_frame(spark, tables_dir))


def search_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 best catalog rows for every logged query; refused queries are written with their id.

    The catalog is built and indexed first, so that scoring reads stable tables instead of recomputing it.
    """
    out = run_dir(spark, "search_catalog")
    index = write_index(spark, build_catalog(spark, tables_dir), f"{out}/index")
    hits, refused = ops.search_catalog(read_table(spark, tables_dir, "search_queries"), index)
    refused.write.parquet(f"{out}/refused")
    hits.write.parquet(f"{out}/hits")
    return spark.read.parquet(f"{out}/hits")


def zero_hit_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.zero_hit_keywords(read_table(spark, tables_dir, "search_queries"), catalog_frame(spark, tables_dir))


def keyword_catalog_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searched terms that no catalog title or volume contains, with how often and by how many users."""
    return ops.term_gaps(read_table(spark, tables_dir, "search_queries"), catalog_frame(spark, tables_dir))


def keyword_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.keyword_daily_counts(read_table(spark, tables_dir, "search_queries"))


def approx_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_keywords(read_table(spark, tables_dir, "search_queries"))
