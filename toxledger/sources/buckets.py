"""Parquet folders bucketed by a key, so that Spark can join them without a shuffle.

Spark reads bucketing metadata only from its catalog. This module stores the bucket spec in a marker
file in the folder, and registers a catalog entry only while writing or opening the folder. No
metastore is required, and other tools can still read the folder as plain Parquet.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from toxledger.sources import filesystem

_BUCKET_MARKER_FILE = "_BUCKETS"
_INPUT_BYTES_PER_BUCKET = 128 << 20


class Buckets(NamedTuple):
    """Bucket spec: ``count`` buckets, hashed on the column ``key``."""

    key: str
    count: int

    @classmethod
    def for_input(cls, spark: SparkSession, key: str, input_bytes: int) -> "Buckets":
        """Choose a bucket count for tables derived from ``input_bytes`` of input.

        The count is a divisor of the shuffle partition count, so each partition of a shuffle on
        the key maps to a single bucket and is written as one file.
        """
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        min_buckets = max(
            input_bytes // _INPUT_BYTES_PER_BUCKET,
            spark.sparkContext.defaultParallelism,
        )
        divisors = (
            count
            for count in range(min_buckets, num_partitions)
            if num_partitions % count == 0
        )
        return cls(key, next(divisors, num_partitions))

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str) -> "Buckets | None":
        """Return the bucket spec that ``folder`` was written with, or None if it is unbucketed."""
        for marker_path in filesystem.glob(
            spark, filesystem.join(folder, f"{_BUCKET_MARKER_FILE}-*")
        ):
            _, count, key = marker_path.rpartition("/")[2].split("-", 2)
            return cls(key, int(count))
        return None

    def write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` to a new ``folder``. Partition it by the key first; this does not shuffle."""
        spark = df.sparkSession
        # The catalog would resolve a relative path against the warehouse directory.
        folder = filesystem.qualify_path(spark, folder)
        with _temporary_table_name(spark) as table_name:
            df.write.bucketBy(self.count, self.key).saveAsTable(
                table_name, "parquet", path=folder
            )
        if not filesystem.glob(spark, filesystem.join(folder, "part-*")):
            # Spark writes no bucket files for empty input; an unbucketed file preserves the schema.
            spark.createDataFrame([], df.schema).limit(0).write.mode("append").parquet(
                folder
            )
            return
        marker_path = filesystem.join(
            folder, f"{_BUCKET_MARKER_FILE}-{self.count}-{self.key}"
        )
        filesystem.write_bytes(spark, marker_path, b"")

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read ``folder`` as a bucketed table, so that Spark knows it is partitioned by the key."""
        storage_clause = (
            f"USING parquet CLUSTERED BY (`{self.key}`) INTO {self.count} BUCKETS"
        )
        location = (
            filesystem.qualify_path(spark, folder)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temporary_table_name(spark) as table_name:
            schema_ddl = schema.toNullable().toDDL()
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) {storage_clause} LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    table_name = f"spark_catalog.default.toxledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
