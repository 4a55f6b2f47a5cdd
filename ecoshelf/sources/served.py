"""The served catalog: versioned folders behind an append-only pointer table.

A publish writes the complete new version to its own folder first and only then appends a pointer row naming it,
so a reader that resolves the pointer sees either the previous or the new catalog, never a mix. Merging applies a
change report (inserts, updates, deletes) to the current version as a new version, the way a table-format ``MERGE``
would, with anti-join and union.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecoshelf.sources.listings import CATALOG_COLUMNS

POINTER_SCHEMA = T.StructType([T.StructField("version", T.LongType(), False)])
KEY = ["title", "volume"]


class ServedCatalog:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _pointer_path(self) -> str:
        return f"{self.base}/_pointer"

    def current_version(self) -> int | None:
        """The version that readers see; ``None`` only if no pointer was ever written, other faults are raised."""
        try:
            pointers = self.spark.read.schema(POINTER_SCHEMA).json(self._pointer_path())
        except AnalysisException as fault:
            if fault.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return pointers.agg(F.max("version")).first()[0]

    def read(self) -> DataFrame:
        """The catalog that readers see now (empty before the first publish)."""
        version = self.current_version()
        if version is None:
            empty = T.StructType(
                [T.StructField(c, T.DoubleType() if c == "price_unit" else T.StringType()) for c in CATALOG_COLUMNS]
            )
            return self.spark.createDataFrame([], empty)
        return self.spark.read.parquet(f"{self.base}/v{version}")

    def publish(self, catalog: DataFrame) -> int:
        """Write ``catalog`` as the next version, then switch readers to it."""
        version = (self.current_version() or 0) + 1
        catalog.select(*CATALOG_COLUMNS).write.mode("overwrite").parquet(f"{self.base}/v{version}")
        self.spark.createDataFrame([(version,)], POINTER_SCHEMA).coalesce(1).write.mode("append").json(
            self._pointer_path()
        )
        return version

    def merge(self, changes: DataFrame) -> int:
        """Upsert ``insert``/``update`` rows, remove ``delete`` keys, keep the rest; publish as a new version."""
        current = self.read()
        touched = changes.where(F.col("action") != "same").select(*KEY)
        untouched = current.join(touched, [current[k].eqNullSafe(touched[k]) for k in KEY], "left_anti")
        upserts = changes.where(F.col("action").isin("insert", "update")).select(*CATALOG_COLUMNS)
        return self.publish(untouched.select(*CATALOG_COLUMNS).unionByName(upserts))
