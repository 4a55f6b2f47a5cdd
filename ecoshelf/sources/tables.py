"""Declared schemas of the service's raw tables and a reader for them.

Each table is one Parquet dataset named ``<tables_dir>/<name>.parquet``. Schemas are declared, never inferred; times
are naive local wall-clock timestamps (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_pages": _schema(("page_id", L), ("source", S), ("url", S), ("fetched_at", TS), ("body", S)),
    "listings_wide": _schema(
        ("source", S), ("id", S), ("title", S), ("category1", S), ("category2", S), ("category3", S),
        ("price", S), ("upload_date", S), ("link", S), ("img_link", S),
    ),
    "listings_narrow": _schema(("id", S), ("title", S), ("price", S), ("link", S), ("img_link", S)),
    "members": _schema(
        ("id", L), ("user_nm", S), ("user_id", S), ("age_nb", I), ("gender_kb", S), ("email_txt", S),
        ("phone_nb", S), ("region_kb", S), ("reg_date", TS),
    ),
    "signups": _schema(
        ("signup_id", L), ("user_id", S), ("user_nm", S), ("age_nb", I), ("gender_kb", S), ("email_txt", S),
        ("phone_nb", S), ("region_kb", S), ("submitted_at", TS),
    ),
    "point_ledger": _schema(("row_id", L), ("user_nb", L), ("save_tm", TS), ("point_amt", L)),
    "photo_results": _schema(("submission_id", L), ("user_nb", L), ("submitted_at", TS), ("payload", S)),
    "receipt_results": _schema(("submission_id", L), ("user_nb", L), ("submitted_at", TS), ("payload", S)),
    "places": _schema(
        ("_id", S), ("name", S),
        ("location", _schema(("type", S), ("coordinates", T.ArrayType(D)))),
        ("kind", S),
    ),
    "probes": _schema(("probe_id", L), ("user_nb", L), ("probed_at", TS), ("userLat", S), ("userLng", S)),
    "activity_log": _schema(("log_id", L), ("received_at", TS), ("line", S)),
    "search_queries": _schema(("query_id", L), ("keyword", S), ("asked_at", TS), ("user_nb", L)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None, file_format: str = "parquet"
) -> DataFrame:
    """Read a landing folder (or a glob of files) of table ``name`` as a stream of arriving rows.

    ``file_format`` may be ``csv`` for text files with a header; quoted fields may span lines.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "csv":
        return (
            reader.option("header", True).option("multiLine", True).option("escape", '"')
            .option("nullValue", "\u0001").csv(path)
        )
    return reader.parquet(path)


def stream_path(tables_dir: str, name: str) -> str:
    """A file-source path for a table stored as a single Parquet file or a folder.

    The streaming file source needs a folder or a glob, so a single file is addressed by a one-file glob.
    """
    path = table_path(tables_dir, name)
    return path[:-1] + "[" + path[-1] + "]"
