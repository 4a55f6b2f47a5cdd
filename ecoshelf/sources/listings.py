"""Raw listing files, the clean stage and the catalog export.

Raw listings are CSV with a header, every column text. Quoted fields may hold commas, doubled quotes and newlines,
so files are read with ``multiLine`` and ``escape='"'`` (a multi-line CSV file cannot be split, so land many files
and convert them to Parquet once). The clean stage is Parquet partitioned by shop; the catalog is Parquet with a
JSON Lines export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WIDE_COLUMNS = ("id", "title", "category1", "category2", "category3", "price", "upload_date", "link", "img_link")
NARROW_COLUMNS = ("id", "title", "price", "link", "img_link")
RAW_COLUMNS = ("source",) + WIDE_COLUMNS
CLEAN_COLUMNS = ("source", "id", "title", "volume", "quantity", "price", "link", "img_link")
CATALOG_COLUMNS = ("id", "title", "volume", "quantity", "price", "price_unit", "link", "img_link")

# Read-side null marker: written nulls are bare empty fields and empty strings are quoted (""), so with a marker
# that never stands alone in a field, bare empty fields read as null and quoted ones as empty strings.
NULL_MARKER = "\u0001"

# Which raw layout each shop's crawler writes: ssg writes the narrow one, the others the wide one.
NARROW_SHOPS = ("ssg",)


def string_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def layout_of(source: str) -> tuple[str, ...]:
    return NARROW_COLUMNS if source in NARROW_SHOPS else WIDE_COLUMNS


def read_listings_csv(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read one shop's raw listing files with a declared all-text schema; quoted fields may span lines."""
    return (
        spark.read.schema(string_schema(layout_of(source)))
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_listings_csv(df: DataFrame, path: str, source: str, mode: str = "append") -> None:
    """Write one shop's raw listings as UTF-8 CSV with a header; later batches append new files.

    Fields holding commas, quotes or newlines are quoted with quotes doubled, so they read back intact; empty
    strings are written quoted and nulls bare, so both survive. Leading and trailing white space is kept.
    """
    (
        df.select(*layout_of(source))
        .write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_stage(df: DataFrame, path: str) -> None:
    """Write clean listings partitioned by shop, replacing only the shops present in ``df``."""
    (
        df.select(*CLEAN_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source")
        .parquet(path)
    )


def read_stage(spark: SparkSession, path: str, sources=None) -> DataFrame:
    """Read clean listings, optionally of some shops only (pruned to their partitions)."""
    schema = string_schema(CLEAN_COLUMNS[1:] + ("source",))
    df = spark.read.schema(schema).parquet(path)
    if sources:
        df = df.where(df.source.isin(list(sources)))
    return df.select(*CLEAN_COLUMNS)


def write_catalog(df: DataFrame, path: str) -> None:
    """Replace the catalog table."""
    df.select(*CATALOG_COLUMNS).write.mode("overwrite").parquet(path)


def export_catalog_json(df: DataFrame, path: str) -> None:
    """Export the catalog as JSON Lines, one record per row with the catalog's fields (nulls kept)."""
    df.select(*CATALOG_COLUMNS).write.mode("overwrite").option("ignoreNullFields", False).json(path)
