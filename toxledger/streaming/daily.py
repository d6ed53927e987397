"""Run Spark's stateful operators on skewed feeds without dropping late data.

Keyed state and stream-stream joins send all rows for a key to one task and drop rows behind the
watermark. To handle both, two queries run in lockstep. The first pre-aggregates each micro-batch to
one row per study and day, and flags days that are already closed as late. The second streams only
the on-time daily aggregates, so its groups stay small and its watermark drops nothing.
"""

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_millis,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from toxledger.analytics import deadlines
from toxledger.sources.versioned import AppendTable, AggregateTable
from toxledger.sources.workspace import Workspace
from toxledger.streaming.job import StreamJob

MILLIS_PER_DAY = 86_400_000


class DailyJob(StreamJob):
    """Run a stateful query over each study's daily aggregates and append each result exactly once.

    A day is late if the watermark passed it before its batch arrived. Late data cannot change
    results that were already emitted, so it is reflected in :meth:`result` but not in
    :meth:`verdicts`. Rows with a null study ID or timestamp are ignored.
    """

    feeds: tuple[str, ...]

    def __init__(
        self, workspace: Workspace, delay_days: int = deadlines.WATERMARK_DELAY_DAYS
    ) -> None:
        super().__init__(workspace)
        self._delay_days = delay_days
        self._days = AppendTable(self.spark, self._path("days"))
        self._clock = AggregateTable(
            self.spark, self._path("clock"), _get_latest_day, snapshot_every=1
        )
        self._follower = _StatefulQuery(
            Workspace(self.spark, self._path()), self._judge_stream
        )

    def verdicts(self) -> DataFrame:
        """Return the stateful query's output. Each row is emitted once and never retracted."""
        return self._follower.result()

    def late_days(self) -> DataFrame:
        """Return the daily aggregates that arrived too late for the stateful query."""
        return deadlines.aggregate_feeds_by_day(self._days.read().where("is_late"))

    def result(self) -> DataFrame:
        """Return results, recomputed for studies with late data so batching does not affect them."""
        late_studies_df = self.late_days().select("study_id")
        daily_df = deadlines.aggregate_feeds_by_day(
            self._days.read().join(late_studies_df, "study_id", "left_semi")
        )
        unaffected_df = self.verdicts().join(late_studies_df, "study_id", "left_anti")
        return unaffected_df.unionByName(
            self._judge_batch(daily_df, self._first_open_day())
        )

    @abstractmethod
    def _as_feeds(self, *streams: DataFrame) -> DataFrame:
        """Transform the raw input streams into a single DataFrame of the job's ``feeds``."""

    @abstractmethod
    def _judge_stream(self, *feeds: DataFrame) -> DataFrame:
        """Compute results from each feed's on-time daily aggregates, watermarked on ``midnight``."""

    @abstractmethod
    def _judge_batch(self, daily_df: DataFrame, watermark_day: Column) -> DataFrame:
        """Compute the batch equivalent of :meth:`_judge_stream` from stored daily aggregates."""

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(self._as_feeds(*streams), self._admit)

    def _admit(self, feeds_df: DataFrame, batch_id: int) -> None:
        if self._clock.exists():
            # Spark loses per-feed watermarks on restart, so re-emit each feed's latest day.
            feeds_df = feeds_df.unionByName(self._clock.read())
        is_closed = coalesce(col("day") < self._first_open_day(), lit(False))
        is_late = is_closed | ~deadlines.is_in_valid_date_range(col("day"))
        daily_df = deadlines.aggregate_feeds_by_day(feeds_df).withColumn(
            "is_late", is_late
        )
        self._days.append(daily_df, batch_id)
        # Update the max event time after the append, so a replayed batch is either already
        # committed or evaluated against the same lateness threshold.
        self._clock.add(feeds_df, batch_id)
        daily_stream = self._days.follow(daily_df.schema)
        self._follower.catch_up(
            *(self._timely(daily_stream, feed) for feed in self.feeds)
        )

    def _timely(self, daily_df: DataFrame, feed: str) -> DataFrame:
        midnight = timestamp_millis(unix_date("day").cast("long") * MILLIS_PER_DAY)
        on_time_df = daily_df.where((col("feed") == feed) & ~col("is_late"))
        # Add 1 ms so the watermark stays just before the start of the first open day.
        delay = f"{self._delay_days * MILLIS_PER_DAY + 1} milliseconds"
        return on_time_df.withColumn("midnight", midnight).withWatermark(
            "midnight", delay
        )

    def _first_open_day(self) -> Column:
        if not self._clock.exists():
            return lit(None).cast("date")
        latest_df = self._clock.read()
        return deadlines.get_watermark_day(
            latest_df, *self.feeds, delay_days=self._delay_days
        )

    def _state(self, operator_name: str, **options: str) -> DataFrame:
        """Read the ``key`` and ``value`` rows from the named operator's state store."""
        checkpoint_path = self._path(self._follower.name, "progress")
        metadata_df = self.spark.read.format("state-metadata").load(checkpoint_path)
        operator_id = (
            metadata_df.where(col("operatorName") == operator_name).first().operatorId
        )
        return self.spark.read.load(
            checkpoint_path, "statestore", operatorId=operator_id, **options
        )


class _StatefulQuery(StreamJob):
    """The downstream query that applies the stateful transformation and appends its output."""

    name = "follower"

    def __init__(
        self, workspace: Workspace, transform: Callable[..., DataFrame]
    ) -> None:
        super().__init__(workspace)
        self._judge = transform
        self._verdicts = AppendTable(self.spark, self._path("verdicts"))

    def result(self) -> DataFrame:
        return self._verdicts.read()

    def _writer(self, *feeds: DataFrame) -> DataStreamWriter:
        return self._judge(*feeds).writeStream.foreachBatch(self._verdicts.append)


def _get_latest_day(feeds: DataFrame) -> DataFrame:
    """Return one row per feed, taken from its latest day in the valid date range."""
    by_feed = feeds.where(deadlines.is_in_valid_date_range(col("day"))).groupBy("feed")
    latest_row = F.max(struct("day", "study_id", "last")).alias("newest")
    return by_feed.agg(latest_row).select("feed", "newest.*")
