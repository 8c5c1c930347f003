"""Stored tables kept by key, of which a change rewrites only the parts it touches.

Rows are dealt to buckets by a hash of their key.  A change reads the buckets of the
touched keys, writes them anew under a version of their own, and then records in the
table's log which version of each bucket counts.  Readers take recorded versions only, so
a change that stops part-way leaves the table as it was, and files of other buckets are
never touched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir, path_exists

BUCKETS = 64


class KeyedTable:
    """A table in a folder, with a schema in DDL and a key column."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, buckets: int = BUCKETS) -> None:
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def versions(self) -> dict[int, str | None]:
        """The version of each bucket that counts; None for one without rows."""
        if not path_exists(self.spark, f"{self.path}/log"):
            return {}
        log = self.spark.read.schema("change int, bucket int, version string").parquet(f"{self.path}/log")
        latest = log.groupBy("bucket").agg(F.max(F.struct("change", "version"))["version"].alias("version"))
        return dict(latest.collect())

    def rows(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        versions = self.versions()
        wanted = versions if buckets is None else buckets
        folders = [f"{self.path}/data/{versions[b]}/bucket={b}" for b in wanted if versions.get(b)]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def change(self, keys: DataFrame, to: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the rows of all buckets that hold ``keys`` by ``to`` of them.

        ``keys`` has the key column.  ``to`` must leave rows of other keys as they are.
        """
        touched = [row.bucket for row in keys.select(self.bucket().alias("bucket")).distinct().collect()]
        if not touched:
            return
        checkpoint_dir(self.spark)
        number = self.changes() + 1
        version = f"change={number}"
        rows = to(self.rows(touched)).withColumn("bucket", self.bucket()).checkpoint()
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/data/{version}")
        filled = {row.bucket for row in rows.select("bucket").distinct().collect()}
        log = [(number, bucket, version if bucket in filled else None) for bucket in touched]
        entries = self.spark.createDataFrame(log, "change int, bucket int, version string")
        entries.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def changes(self) -> int:
        """Number of the last recorded change."""
        if not path_exists(self.spark, f"{self.path}/log"):
            return 0
        return self.spark.read.parquet(f"{self.path}/log").agg(F.max("change")).first()[0]
