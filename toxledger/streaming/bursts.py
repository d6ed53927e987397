"""Detect reporting bursts per study using event-time session windows.

A watermark lets Spark evict closed sessions from state, but it also silently drops late rows. To
avoid data loss, two queries run in lockstep. The first aggregates each micro-batch into *reports*,
one per study and timestamp, and flags the late ones. The second streams the stored reports. It
sends only on-time reports through the watermarked session window, so none are dropped, and writes
late reports directly to the bursts table.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from toxledger.analytics.timelines import BURST_GAP, count_rows_per_report
from toxledger.clinical.events import clean_events
from toxledger.functions.times import to_micros
from toxledger.operators.intervals import merge_spans
from toxledger.operators.rows import drop_null_rows
from toxledger.sources.versioned import AppendTable, AggregateTable
from toxledger.sources.workspace import Workspace
from toxledger.streaming.job import StreamJob

# How far a report can lag the maximum event time and still count as on time.
WATERMARK_DELAY = timedelta(days=30)

_REPORT_KEY_COLUMNS = ["study_id", "reported_at"]
_COUNT_COLUMNS = ("num_reports", "event_rows", "serious_rows")
_BURST_COLUMNS = ("study_id", "burst_start", "burst_end", *_COUNT_COLUMNS)


class ReportingBursts(StreamJob):
    """Sessionize each study's reports into bursts, with consecutive reports at most ``gap`` apart.

    A row is late if its event time is more than ``delay`` behind the maximum of all earlier
    batches, or before 1970. Late rows are stored separately but still counted, so they can extend
    a closed burst or merge two bursts. Rows with a null study ID or timestamp are ignored.
    """

    name = "reporting_bursts"

    def __init__(
        self,
        workspace: Workspace,
        gap: timedelta = BURST_GAP,
        delay: timedelta = WATERMARK_DELAY,
    ) -> None:
        super().__init__(workspace)
        self._delay = delay
        self._late_rows = AppendTable(self.spark, self._path("late_rows"))
        self._reports = AppendTable(self.spark, self._path("reports"))
        self._clock = AggregateTable(
            self.spark, self._path("clock"), _get_max_reported_at, snapshot_every=1
        )
        self.sessions = BurstSessions(Workspace(self.spark, self._path()), gap, delay)

    def result(self) -> DataFrame:
        """Return all bursts, both closed and open."""
        return self.sessions.merge(
            self.sessions.result().union(self.sessions.open_bursts())
        )

    def late_rows(self) -> DataFrame:
        """Return the cleaned rows that arrived late."""
        return self._late_rows.read()

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(
            drop_null_rows(clean_events(raw_df), *_REPORT_KEY_COLUMNS), self._admit
        )

    def _admit(self, events_df: DataFrame, batch_id: int) -> None:
        is_late = self._is_late()
        reports_df = self._as_reports(events_df).withColumn("is_late", is_late)
        self._late_rows.append(events_df.where(is_late), batch_id)
        self._reports.append(reports_df, batch_id)
        # Update the max event time after the appends, so a replayed batch is either already
        # committed or evaluated against the same lateness threshold.
        self._clock.add(events_df.select("reported_at"), batch_id)
        self.sessions.catch_up(self._reports.follow(reports_df.schema))

    def _is_late(self) -> Column:
        event_time = unix_micros("reported_at")
        max_event_time = (
            self._clock.read().select(event_time).first()[0]
            if self._clock.exists()
            else None
        )
        # Spark's watermark starts at the Unix epoch, so it drops older rows even in the first batch.
        return event_time < max(0, (max_event_time or 0) - to_micros(self._delay))

    def _as_reports(self, events_df: DataFrame) -> DataFrame:
        """Aggregate events into reports, counting a report that spans batches only in the first."""
        reports_df = count_rows_per_report(events_df)
        seen_df = reports_df.select(*_REPORT_KEY_COLUMNS).limit(0)
        if self._reports.exists():
            event_time = unix_micros("reported_at")
            bounds = events_df.agg(F.min(event_time), F.max(event_time)).first()
            time_range = (timestamp_micros(lit(bound).cast("long")) for bound in bounds)
            stored_df = self._reports.read().where(
                col("reported_at").between(*time_range)
            )
            seen_df = stored_df.where("num_reports = 1").select(*_REPORT_KEY_COLUMNS)
        joined_df = reports_df.join(
            seen_df.withColumn("num_reports", lit(0)), _REPORT_KEY_COLUMNS, "left"
        )
        return joined_df.withColumn(
            "num_reports", coalesce("num_reports", lit(1)).cast("long")
        )


class BurstSessions(StreamJob):
    """Keep open bursts in the state store and write each one out once the watermark passes it."""

    name = "sessions"

    def __init__(self, workspace: Workspace, gap: timedelta, delay: timedelta) -> None:
        super().__init__(workspace)
        self._gap, self._delay = gap, delay
        self._bursts = AggregateTable(self.spark, self._path("bursts"), self.merge)

    def result(self) -> DataFrame:
        """Return the closed bursts, merged with the late reports."""
        return self._bursts.read()

    def open_bursts(self) -> DataFrame:
        """Return the open bursts from the state store."""
        state_df = self.spark.read.format("statestore").load(self._path("progress"))
        # The state schema names every sum "sum", so rename the fields by position before selecting.
        value_schema = state_df.schema["value"].dataType
        renamed_fields = [
            StructField(f"_{i}", field.dataType) for i, field in enumerate(value_schema)
        ]
        values_df = state_df.select(
            col("value").cast(StructType(renamed_fields))
        ).select("value.*")
        return values_df.drop(f"_{value_schema.names.index('session_window')}").toDF(
            *_BURST_COLUMNS
        )

    def merge(self, bursts_df: DataFrame) -> DataFrame:
        """Merge each study's partial bursts that overlap or are within the session gap."""
        return merge_spans(
            bursts_df, ["study_id"], "burst_start", "burst_end", self._gap
        )

    def _writer(self, reports_df: DataFrame) -> DataStreamWriter:
        # A report exactly at the lateness threshold is on time, so add 1 ms to the watermark delay.
        delay = f"{to_micros(self._delay) + 1_000} microseconds"
        on_time_df = reports_df.where("NOT is_late").withWatermark("reported_at", delay)
        session_window = F.session_window(
            "reported_at", f"{to_micros(self._gap)} microseconds"
        )
        closed_df = on_time_df.groupBy("study_id", session_window).agg(
            F.min("reported_at"), F.max("reported_at"), *map(F.sum, _COUNT_COLUMNS)
        )
        late_df = reports_df.where("is_late").select(
            *_REPORT_KEY_COLUMNS, "reported_at", *_COUNT_COLUMNS
        )
        partials_df = (
            closed_df.drop("session_window")
            .toDF(*_BURST_COLUMNS)
            .union(late_df.toDF(*_BURST_COLUMNS))
        )
        return self._for_each_batch(partials_df, self._store)

    def _store(self, partials_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0 or not partials_df.isEmpty():
            self._bursts.add(partials_df, batch_id)


def _get_max_reported_at(times: DataFrame) -> DataFrame:
    return times.agg(F.max("reported_at").alias("reported_at"))
