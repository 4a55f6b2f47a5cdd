"""Place documents (zero-waste shops, recycling boxes) stored as JSON, one collection per kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoshelf.sources.tables import SCHEMAS

PLACE_DOCUMENT = SCHEMAS["places"]


def read_places(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """Read place documents with a declared schema; ``kind`` tags a collection stored without one."""
    docs = spark.read.schema(PLACE_DOCUMENT).json(path)
    if kind is not None:
        docs = docs.withColumn("kind", F.coalesce(F.col("kind"), F.lit(kind)))
    return docs


def union_places(*collections: DataFrame) -> DataFrame:
    """Both collections served from one table, each row keeping its kind."""
    out = collections[0]
    for c in collections[1:]:
        out = out.unionByName(c)
    return out


def write_places(places: DataFrame, path: str) -> None:
    places.select(*[f.name for f in PLACE_DOCUMENT.fields]).write.mode("overwrite").json(path)
