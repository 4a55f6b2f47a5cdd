"""Partitioned scans of the service's relational tables (members, point ledger) through Spark's JDBC source.

A numeric key splits the scan into ranges read in parallel, one query per partition; filters on the returned
DataFrame are pushed into those queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The key that splits each table's scan.
SPLIT_KEYS = {"members": "id", "point_ledger": "row_id"}


def read_relational(
    spark: SparkSession, url: str, table: str, lower: int, upper: int, partitions: int,
    properties: dict[str, str] | None = None, column: str | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` ranges of ``column`` between ``lower`` and ``upper``."""
    return spark.read.jdbc(
        url=url, table=table, column=column or SPLIT_KEYS.get(table, "id"), lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=properties or {},
    )


def member_summary_from_store(
    spark: SparkSession, url: str, member_bounds: tuple[int, int], ledger_bounds: tuple[int, int],
    partitions: int, properties: dict[str, str] | None = None,
) -> DataFrame:
    """The member summary computed from the relational store instead of Parquet tables."""
    from ecoshelf.operators.points import member_summary

    members = read_relational(spark, url, "members", *member_bounds, partitions, properties)
    ledger = read_relational(spark, url, "point_ledger", *ledger_bounds, partitions, properties)
    return member_summary(members, ledger)
