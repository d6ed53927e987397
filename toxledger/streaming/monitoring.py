"""Streaming safety monitoring: per-drug sequential tests and serious events near trial stops."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from toxledger.analytics.timelines import (
    STOP_TOLERANCE,
    filter_stop_notices,
    with_nearest_stop,
)
from toxledger.clinical.events import clean_events
from toxledger.clinical.studies import clean_studies
from toxledger.functions.events import is_high_grade
from toxledger.functions.times import time_bin
from toxledger.operators.joins import fan_out, lookup
from toxledger.operators.recurrences import with_states
from toxledger.operators.rows import filter_without_pushdown, union_all, drop_null_rows
from toxledger.operators.running import with_row_number
from toxledger.sources.scratch import materialize
from toxledger.sources.versioned import AppendTable, UpsertTable
from toxledger.sources.workspace import Workspace
from toxledger.streaming.job import StreamJob


@dataclass(frozen=True)
class CumulativeSum:
    """A CUSUM test (Page, 1954). By default, the score drifts up if over 1/3 of grades are high.

    A high grade adds ``rise`` to the score, and any other grade subtracts ``fall``, floored at 0.
    Reaching ``limit`` raises an alarm and resets the score to 0.
    """

    rise: int = 2
    fall: int = 1
    limit: int = 30

    def is_alarm(self, score: Column, is_high: Column) -> Column:
        """Return whether this row raises an alarm."""
        return is_high & (score + self.rise >= self.limit)

    def step(self, score: Column, is_high: Column) -> Column:
        """Return the updated score after this row."""
        score_if_high = when(self.is_alarm(score, is_high), 0).when(
            is_high, score + self.rise
        )
        return score_if_high.otherwise(greatest(score - self.fall, lit(0)))


class SequentialSafetyTest(StreamJob):
    """Run ``test`` over each drug's graded events, and append every alarm exactly once.

    Rows are processed in batch order, then by ``row_no``, so alarms are independent of batch
    boundaries as long as rows arrive in ``row_no`` order. State is persisted as one table row per
    drug, because Spark's keyed state would send all of a drug's rows to a single task.
    ``drug_studies`` is read on every batch, so it should be materialized.
    """

    name = "sequential_safety_test"

    def __init__(
        self,
        workspace: Workspace,
        drug_studies: DataFrame,
        test: CumulativeSum = CumulativeSum(),
    ) -> None:
        super().__init__(workspace)
        self._drug_studies = drug_studies
        self._test = test
        self._alarms = AppendTable(self.spark, self._path("alarms"))
        self._scores = UpsertTable(self.spark, self._path("scores"), ["drug_name"])

    def result(self) -> DataFrame:
        return self._alarms.read()

    def scores(self) -> DataFrame:
        """Return each drug's current ``score`` and cumulative ``rows_seen`` and ``alarms``."""
        if self._scores.exists():
            return self._scores.read()
        columns = "'' AS drug_name", "0 AS score", "0L AS rows_seen", "0L AS alarms"
        return self.spark.range(0).selectExpr(*columns)

    def _writer(self, rows: DataFrame) -> DataStreamWriter:
        grade = col("severity_grade")
        graded = filter_without_pushdown(
            clean_events(drop_null_rows(rows, "study_id")), grade.isNotNull()
        )
        columns = (
            "row_no",
            "study_id",
            "reported_at",
            is_high_grade(grade).alias("input"),
        )
        return self._for_each_batch(graded.select(*columns), self._advance)

    def _advance(self, events: DataFrame, batch_id: int) -> None:
        # Scores are committed last, so a replayed batch is either done or reruns from the same state.
        if self._scores.has(batch_id):
            return
        test, keys = self._test, ["drug_name"]
        # Each event fans out to every drug in its study, so carry an ID and join details back later.
        events = materialize(events.withColumn("event", monotonically_increasing_id()))
        drug_events = fan_out(
            events.drop("reported_at"), self._drug_studies, "study_id"
        ).drop("study_id")
        drug_events = with_row_number(drug_events, keys, ["row_no"], "position").drop(
            "row_no"
        )
        prev_scores = materialize(self.scores().withColumnRenamed("score", "initial"))
        drug_events = lookup(
            drug_events, prev_scores.select(*keys, "initial"), *keys
        ).fillna(0, ["initial"])

        # Keep every alarm row and only the last non-alarm row for each drug.
        step_args = col("state"), col("input")
        alarm_position = when(test.is_alarm(*step_args), col("position")).alias("alarm")
        by_alarm = with_states(drug_events, keys, test.step, test.limit).groupBy(
            *keys, alarm_position
        )
        scored = by_alarm.agg(
            max_by(test.step(*step_args), "position").alias("score"),
            max_by("event", "position").alias("event"),
            F.max("position").alias("position"),
        )
        scored = lookup(scored, prev_scores, *keys).fillna(0, ["rows_seen", "alarms"])
        scored = materialize(
            scored.withColumn("rows_seen", col("rows_seen") + col("position"))
        )

        alarms = with_row_number(
            drop_null_rows(scored, "alarm"), keys, ["position"], "alarm_no"
        )
        alarm_no = (col("alarms") + col("alarm_no")).alias("alarm_no")
        alarms = lookup(alarms, events, "event")
        alarms = alarms.select(
            *keys, alarm_no, "row_no", "study_id", "reported_at", "rows_seen"
        )
        self._alarms.append(alarms, batch_id)
        scores = scored.groupBy(*keys).agg(
            max_by("score", "position").alias("score"),
            F.max("rows_seen").alias("rows_seen"),
            (F.max("alarms") + count("alarm")).alias("alarms"),
        )
        self._scores.upsert(scores, batch_id)


class SeriousEventsNearStops(StreamJob):
    """Join the event and registry streams, matching each serious event to its nearest trial stop.

    Either side may arrive first, with unbounded lateness. Spark's stream-stream outer join would
    evict an event at the watermark and match it to every stop within the tolerance. Instead, each
    event is written immediately, matched or not, and is rematched when a nearby stop arrives.
    """

    name = "serious_near_stops"
    _EVENT = ("row_no", "study_id", "ae_name_clean", "reported_at")

    def __init__(
        self, workspace: Workspace, tolerance: timedelta = STOP_TOLERANCE
    ) -> None:
        super().__init__(workspace)
        self._reach = tolerance
        self._stops = AppendTable(self.spark, self._path("stops"))
        self._matches = UpsertTable(self.spark, self._path("matches"), ["row_no"])

    def result(self) -> DataFrame:
        return self._matches.read()

    def _writer(self, events: DataFrame, study_records: DataFrame) -> DataStreamWriter:
        serious_events = (
            clean_events(events).where("is_serious").select(struct(*self._EVENT))
        )
        stops = filter_stop_notices(clean_studies(study_records)).select(struct("*"))
        combined = union_all([serious_events.toDF("event"), stops.toDF("stop")])
        return self._for_each_batch(combined, self._match)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._matches.has(batch_id):
            return
        events, stops = (
            drop_null_rows(batch_df, c).select(f"{c}.*") for c in ("event", "stop")
        )
        self._stops.append(stops, batch_id)
        if self._matches.exists() and not stops.isEmpty():
            affected = self._near(
                self._matches.read(), "reported_at", stops, "stopped_at"
            )
            events = materialize(events.union(affected.select(*self._EVENT)))
        candidate_stops = self._near(
            self._stops.read(), "stopped_at", events, "reported_at"
        )
        self._matches.upsert(
            with_nearest_stop(events, candidate_stops, self._reach), batch_id
        )

    def _near(
        self, rows: DataFrame, time: str, other: DataFrame, other_time: str
    ) -> DataFrame:
        """Semi-join ``rows`` to ``other`` on study and the same or an adjacent time bin."""
        other_bin = time_bin(col(other_time), self._reach)
        bins = other.select(
            "study_id", explode(sequence(other_bin - 1, other_bin + 1)).alias("bin")
        )
        binned = rows.withColumn("bin", time_bin(col(time), self._reach))
        return lookup(binned, bins.distinct(), "study_id", "bin", how="left_semi").drop(
            "bin"
        )
