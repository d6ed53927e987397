"""Streaming jobs that detect missing events using state timeouts and a stream-stream outer join."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    date_from_unix_date,
    expr,
    inline,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from toxledger.analytics import deadlines
from toxledger.analytics.timelines import STOP_TOLERANCE
from toxledger.clinical.events import clean_events
from toxledger.clinical.studies import clean_studies
from toxledger.sources.workspace import Workspace
from toxledger.streaming.daily import MILLIS_PER_DAY, DailyJob

# State schema of a posting. The last field is the trial's status if ongoing, and empty otherwise.
_POSTING_SCHEMA = {
    "study_id": "string",
    "day": "int",
    "micros": "long",
    "row_no": "long",
    "ongoing_as": "string",
}

# Number of state keys that studies are hashed into. Existing checkpoints depend on this value.
_NUM_SHARDS = 1024


class OverdueRecords(DailyJob):
    """Emit an alert for each record of an ongoing trial that is not renewed within ``valid_days``.

    The state holds pending postings, at most one per study and day. Each Python call costs as much
    as processing hundreds of postings, so state is keyed by shard rather than by study. An
    event-time timeout fires at a shard's earliest deadline and evicts the postings whose deadlines
    have passed.
    """

    name = "overdue_records"
    feeds = (deadlines.POSTINGS,)

    def __init__(
        self,
        workspace: Workspace,
        valid_days: int = deadlines.VALID_DAYS,
        delay_days: int = deadlines.WATERMARK_DELAY_DAYS,
    ) -> None:
        super().__init__(workspace, delay_days)
        self._valid_days = valid_days

    def waiting(self) -> DataFrame:
        """Return the ``study_id`` and ``day`` of each posting in the state store."""
        state_df = self._state("applyInPandasWithState")
        pending_df = state_df.select("value.groupState.*").select(
            inline(arrays_zip(*_POSTING_SCHEMA))
        )
        return pending_df.select("study_id", date_from_unix_date("day").alias("day"))

    def _as_feeds(self, studies_df: DataFrame) -> DataFrame:
        return deadlines.postings(clean_studies(studies_df))

    def _judge_batch(self, daily_df: DataFrame, watermark_day: Column) -> DataFrame:
        return deadlines.find_overdue_records(daily_df, watermark_day, self._valid_days)

    def _judge_stream(self, daily_df: DataFrame) -> DataFrame:
        status = col("last.current_status")
        postings_df = daily_df.select(
            pmod(xxhash64("study_id"), lit(_NUM_SHARDS)).alias("shard"),
            "study_id",
            "midnight",
            unix_date("day").alias("day"),
            unix_micros("last.posted_at").alias("micros"),
            "last.row_no",
            when(deadlines.is_ongoing(status), status)
            .otherwise("")
            .alias("ongoing_as"),
        )
        alerts_df = postings_df.groupBy("shard").applyInPandasWithState(
            _make_state_update_func(self._valid_days),
            outputStructType=", ".join(
                f"{name} {dtype}" for name, dtype in _POSTING_SCHEMA.items()
            ),
            stateStructType=", ".join(
                f"{name} array<{dtype}>" for name, dtype in _POSTING_SCHEMA.items()
            ),
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
        return alerts_df.select(
            "study_id",
            timestamp_micros("micros").alias("posted_at"),
            "row_no",
            col("ongoing_as").alias("current_status"),
            date_from_unix_date(col("day") + self._valid_days).alias("due_day"),
        )


def _make_state_update_func(valid_days: int) -> Callable:
    """Build the function that updates a shard's state on new postings or a timeout.

    The closure is serialized by value, so executors do not need to import this package.
    """

    def update_state(
        _shard: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        postings = list(zip(*state.get)) if state.exists else []
        for batch in batches:
            postings += zip(*(batch[name].tolist() for name in _POSTING_SCHEMA))
        latest_per_day = list(
            {posting[:2]: posting for posting in sorted(postings)}.values()
        )

        alerts = []
        pending_postings = []
        pending_deadlines = []
        watermark_ms = state.getCurrentWatermarkMs()
        for posting, next_posting in pairwise([*latest_per_day, (None, None)]):
            study_id, day = posting[:2]
            is_renewed = (
                next_posting[0] == study_id and next_posting[1] <= day + valid_days
            )
            needs_renewal = bool(posting[-1]) and not is_renewed
            # Postings that need no renewal are kept only while an earlier one can arrive on time.
            deadline_ms = (day + valid_days if needs_renewal else day) * MILLIS_PER_DAY
            if deadline_ms >= watermark_ms:
                pending_postings.append(posting)
                pending_deadlines.append(deadline_ms)
            elif needs_renewal:
                alerts.append(posting)

        if pending_postings:
            state.update(tuple(map(list, zip(*pending_postings))))
            state.setTimeoutTimestamp(min(pending_deadlines))
        else:
            state.remove()
        if alerts:
            yield pd.DataFrame(alerts, columns=list(_POSTING_SCHEMA))

    return update_state


class StopsAfterReports(DailyJob):
    """Left join days with serious reports to the same study's stops in the next ``window_days``.

    A match is emitted as soon as both sides have arrived, in either order. An unmatched report is
    emitted once and evicted from state after both feeds have advanced past its join window. A
    lagging registry feed therefore delays unmatched reports instead of falsely indicating that the
    trials continued.
    """

    name = "stops_after_reports"
    feeds = (deadlines.REPORTS, deadlines.STOPS)

    def __init__(
        self,
        workspace: Workspace,
        window_days: int = STOP_TOLERANCE.days,
        delay_days: int = deadlines.WATERMARK_DELAY_DAYS,
    ) -> None:
        super().__init__(workspace, delay_days)
        self._reach_days = window_days

    def waiting(self) -> DataFrame:
        """Return the ``study_id`` and ``report_day`` of each report in the join state."""
        state_df = self._state("symmetricHashJoin", joinSide="left")
        return state_df.select("value.study_id", "value.report_day")

    def _as_feeds(self, events_df: DataFrame, studies_df: DataFrame) -> DataFrame:
        return deadlines.build_report_and_stop_feeds(
            clean_events(events_df), clean_studies(studies_df)
        )

    def _judge_batch(self, daily_df: DataFrame, watermark_day: Column) -> DataFrame:
        return deadlines.join_reports_to_stops(
            daily_df, watermark_day, self._reach_days
        )

    def _judge_stream(self, reports_df: DataFrame, stops_df: DataFrame) -> DataFrame:
        def deduplicate_days(daily_df: DataFrame, *column_names: str) -> DataFrame:
            # Rows for the same day can arrive in multiple micro-batches.
            return (
                daily_df.select("study_id", "day", "midnight")
                .distinct()
                .toDF(*column_names)
            )

        # Spark adds intervals in the session time zone, so pad by 12 hours to absorb DST shifts.
        join_window = f"INTERVAL {24 * self._reach_days + 12} HOURS"
        range_condition = (
            f"stopped_at >= reported_at AND stopped_at <= reported_at + {join_window}"
        )
        joined_df = deduplicate_days(
            reports_df, "study_id", "report_day", "reported_at"
        ).join(
            deduplicate_days(stops_df, "stopped", "stop_day", "stopped_at"),
            expr(f"study_id = stopped AND {range_condition}"),
            "left",
        )
        return joined_df.select("study_id", "report_day", "stop_day")
