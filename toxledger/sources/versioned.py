"""Versioned tables that support incremental writes without a full rewrite.

A table is a sequence of numbered Parquet directories: a snapshot, followed by one delta per later
version. Each write adds a directory and never modifies an existing one, so writes are atomic and a
failure leaves the table unchanged. Every ``snapshot_every`` versions the table is compacted into a
new snapshot to keep reads fast; directories older than the latest snapshot can then be expired.
Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from toxledger.operators.joins import lookup
from toxledger.operators.ordered import keep_first_per_group
from toxledger.operators.rows import union_all
from toxledger.sources import filesystem
from toxledger.sources.tables import MissingTableError

SNAPSHOT_INTERVAL = 16


class _VersionStore:
    """Manages the version directories of one table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def live(self) -> dict[int, str]:
        """Return the paths of the latest snapshot and later deltas, keyed by ascending version."""
        live_versions = {}
        for path in reversed(
            filesystem.glob(self.spark, filesystem.join(self.folder, "[0-9]*"))
        ):
            if filesystem.is_committed(self.spark, path):
                version, kind = path.rpartition("/")[2].split("-")
                live_versions[int(version)] = path
                if kind == "snapshot":
                    break
        return dict(sorted(live_versions.items()))

    def paths(self) -> list[str]:
        """Return the live version paths, or raise ``MissingTableError`` if there are none."""
        paths = list(self.live().values())
        if not paths:
            raise MissingTableError(f"No table is stored in {self.folder}")
        return paths

    def write(self, df: DataFrame, version: int, kind: str) -> None:
        path = filesystem.join(self.folder, f"{version:012d}-{kind}")
        filesystem.publish_folder(self.spark, path, df.write.parquet)


class UpsertTable:
    """A merge-on-read table that keeps the latest row for each ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        self._versions = _VersionStore(spark, folder)
        self._key = list(key)
        self._snapshot_every = snapshot_every

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._versions.live())

    def has(self, version: int) -> bool:
        """Return whether ``version`` or a later version has been committed."""
        return version <= max(self._versions.live(), default=-1)

    def read(self) -> DataFrame:
        """Return the current rows. Later upserts do not affect the returned DataFrame."""
        spark = self._versions.spark
        snapshot_path, *delta_paths = self._versions.paths()
        snapshot_df = spark.read.parquet(snapshot_path)
        if not delta_paths:
            return snapshot_df
        deltas_df = union_all(
            spark.read.schema(snapshot_df.schema)
            .parquet(path)
            .withColumn("_age", lit(age))
            for age, path in enumerate(reversed(delta_paths))
        )
        changed_df = keep_first_per_group(deltas_df, self._key, ["_age"]).drop("_age")
        unchanged_df = lookup(
            snapshot_df, deltas_df.select(*self._key), *self._key, how="left_anti"
        )
        return changed_df.unionByName(unchanged_df)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, which must have one row per key.

        This is a no-op if ``version`` is already committed. Files are sorted by key, so reads that
        filter on the key can skip most Parquet pages.
        """
        live_versions = self._versions.live()
        latest_version = max(live_versions, default=-1)
        version = latest_version + 1 if version is None else version
        if version > latest_version:
            self._write(df, version, "changes" if live_versions else "snapshot")
            if len(live_versions) >= self._snapshot_every:
                self._write(self.read(), version, "snapshot")

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        self._versions.write(df.sortWithinPartitions(*self._key), version, kind)


class AggregateTable:
    """A table of partial aggregates, which ``combine`` merges into one row per key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        self._versions = _VersionStore(spark, folder)
        self._combine = combine
        self._snapshot_every = snapshot_every

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._versions.live())

    def _parts(self) -> DataFrame:
        return self._versions.spark.read.parquet(*self._versions.paths())

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        return self._combine(self._parts())

    def add(self, df: DataFrame, version: int) -> None:
        """Merge ``df`` into the aggregates, unless ``version`` is already committed.

        Streaming jobs pass the batch ID as the version, making replays after a failure idempotent.
        """
        live_versions = self._versions.live()
        if version <= max(live_versions, default=-1):
            return
        if len(live_versions) >= self._snapshot_every:
            partials_df = df.unionByName(self._parts())
            self._versions.write(self._combine(partials_df), version, "snapshot")
        else:
            self._versions.write(
                self._combine(df), version, "changes" if live_versions else "snapshot"
            )


class AppendTable:
    """An append-only table. Each version is a plain partition, so no snapshots are needed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(filesystem.list_committed_folders(self._spark, self._path("*")))

    def follow(self, schema: StructType) -> DataFrame:
        """Read the table as a stream. The query must not run while an append is in progress."""
        return self._spark.readStream.schema(schema).parquet(self._path("*"))

    def read(self) -> DataFrame:
        """Return the rows of all committed versions."""
        committed_paths = filesystem.list_committed_folders(
            self._spark, self._path("*")
        )
        if not committed_paths:
            raise MissingTableError(f"No table is stored in {self._folder}")
        return self._spark.read.parquet(*committed_paths)

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df``, unless ``version`` is already committed."""
        if filesystem.is_committed(self._spark, self._path(version)):
            # A replayed batch must still be evaluated for the query's state store to advance.
            df.write.format("noop").mode("append").save()
        else:
            filesystem.publish_folder(
                self._spark, self._path(version), df.write.parquet
            )

    def _path(self, version: int | str) -> str:
        return filesystem.join(self._folder, f"version={version}")
