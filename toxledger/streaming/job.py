"""Base class, source reader and default configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from toxledger.sources.scratch import new_scratch_path, short_lived_scratch
from toxledger.sources.workspace import Workspace

# State is unbounded without a watermark, so use RocksDB to keep it off the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A run of only a few batches takes no snapshot, so the next run would replay the entire changelog.
# These settings make each task snapshot and unload its state store, which also frees its memory.
_SNAPSHOT_STATE_CONF = {
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": "1",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


@contextmanager
def _default_stream_conf(spark: SparkSession, snapshots: bool) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    defaults = _ROCKSDB_STATE_CONF | (_SNAPSHOT_STATE_CONF if snapshots else {})
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and 200 state stores are excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in the directory ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


class StreamJob(ABC):
    """Base class for jobs that stream into a table and resume from a checkpoint in the workspace.

    The output table and the checkpoint share the directory ``name``, because neither is usable
    without the other.
    """

    name: str

    # Whether most input rows add a state entry and entries are never evicted.
    state_keeps_growing = False

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self.spark = workspace.spark

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on raw input streams.

        ``every`` is a trigger interval such as ``"5 minutes"``. If omitted, the query processes
        only the data currently available.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(*streams).option(
            "checkpointLocation", self._path("progress")
        )
        with _default_stream_conf(
            self.spark, snapshots=self.state_keeps_growing and not every
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Transform the input streams and return a writer for the job's sink."""

    def _for_each_batch(
        self, stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a sink that runs a multi-step ``batch_fn``, then deletes its intermediate tables.

        Each batch is materialized once, even if ``batch_fn`` skips it, and is read back in the
        job's own session. In a stateful query's session, AQE could not split a skewed key.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.spark):
                path = new_scratch_path(self.spark)
                batch_df.write.parquet(path)
                batch_fn(
                    self.spark.read.schema(batch_df.schema).parquet(path), batch_id
                )

        return stream_df.writeStream.foreachBatch(process_batch)

    def _path(self, *parts: str) -> str:
        return self.workspace.path(self.name, *parts)
