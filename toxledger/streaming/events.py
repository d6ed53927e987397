"""Streaming jobs for adverse event reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from toxledger.analytics.safety import ROW_COUNT_COLUMNS, row_count_aggregates
from toxledger.clinical.events import CLEAN_EVENT_COLUMNS, MAX_EVENT_NAMES, clean_events
from toxledger.clinical.organs import UNMAPPED, OrganRules
from toxledger.functions.events import is_high_grade
from toxledger.functions.times import utc_month
from toxledger.operators.joins import lookup
from toxledger.operators.ordered import collect_top_k
from toxledger.operators.rows import filter_without_pushdown, union_all, drop_null_rows
from toxledger.sources.scratch import cached
from toxledger.sources.versioned import AppendTable, UpsertTable, AggregateTable
from toxledger.sources.workspace import Workspace
from toxledger.streaming.job import StreamJob

# Number of salt values used to spread a row's duplicates across tasks.
_NUM_SALTS = 32

# Rows whose row_no differs only in this many low-order bits share a salt.
_ROW_LOCALITY_BITS = 14


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``row_no``, emitting each row in the first batch it is in.

    ``dropDuplicates`` shuffles all duplicates of a row to one task, so a salted pass runs first to
    reduce skew. Adjacent rows share a salt, so duplicates within one report need only one state
    entry. Heavily duplicated rows span many ``row_no`` blocks and are still spread across tasks.
    """
    row_block = shiftright("row_no", _ROW_LOCALITY_BITS)
    salted = df.withColumn("row_no", pmod(xxhash64(row_block), lit(_NUM_SALTS)))
    return salted.dropDuplicates().drop("row_no").dropDuplicates()


class EventIngest(StreamJob):
    """Clean and classify every event row, and append it to a table exactly once."""

    name = "event_ingest"

    def __init__(self, workspace: Workspace, rules: OrganRules) -> None:
        super().__init__(workspace)
        self._rules = rules
        self._events = AppendTable(self.spark, self._path("events"))

    def result(self) -> DataFrame:
        return self._events.read()

    def _writer(self, rows: DataFrame) -> DataStreamWriter:
        return clean_events(rows).writeStream.foreachBatch(self._append)

    def _append(self, events: DataFrame, batch_id: int) -> None:
        tagged = self._rules.tag(events).select(
            *CLEAN_EVENT_COLUMNS, "organ_system", "reported_at"
        )
        self._events.append(tagged, batch_id)


class ResentEventFilter(StreamJob):
    """Deduplicate report lines, ignoring ``row_no``, and append the first occurrence of each."""

    name = "distinct_events"
    state_keeps_growing = True

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self._lines = AppendTable(self.spark, self._path("lines"))

    def result(self) -> DataFrame:
        return self._lines.read()

    def _writer(self, rows: DataFrame) -> DataStreamWriter:
        return _deduplicate_stream(rows).writeStream.foreachBatch(self._lines.append)


class StudySummaries(StreamJob):
    """Incrementally maintain an event summary for each study.

    The state store tracks the event names seen per study, so a batch only needs the stored
    summaries of its own studies, and the names of a very large study stay distributed across tasks.
    """

    name = "study_summaries"
    state_keeps_growing = True
    _SUMS = ("ae_count", "serious_ae_count", "event_rows")
    _MAXIMA = ("has_high_grade", "last_reported_at")

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self._summaries = UpsertTable(self.spark, self._path("summaries"), ["study_id"])

    def result(self) -> DataFrame:
        return self._summaries.read().select(
            "study_id",
            array_join("first_names.ae_name_clean", "; ").alias("adverse_event_names"),
            "ae_count",
            "serious_ae_count",
            "has_high_grade",
            "event_rows",
            "last_reported_at",
        )

    def _writer(self, rows: DataFrame) -> DataStreamWriter:
        events = clean_events(drop_null_rows(rows, "study_id"))
        row_metrics = events.select(
            "study_id",
            "ae_name_clean",
            "row_no",
            col("is_serious").cast("long").alias("serious_ae_count"),
            is_high_grade(col("severity_grade")).alias("has_high_grade"),
            lit(1).alias("event_rows"),
            col("reported_at").alias("last_reported_at"),
        )
        has_name = isnotnull("ae_name_clean").cast("long")
        new_names = _deduplicate_stream(
            events.select("row_no", "study_id", "ae_name_clean")
        )
        increments = union_all(
            [row_metrics, new_names.withColumn("ae_count", has_name)]
        )
        return increments.writeStream.foreachBatch(self._update)

    def _totals(self) -> list[Column]:
        sums = [F.sum(name).alias(name) for name in self._SUMS]
        return sums + [F.max(name).alias(name) for name in self._MAXIMA]

    def _update(self, increments: DataFrame, batch_id: int) -> None:
        by_name = increments.groupBy("study_id", "ae_name_clean")
        with cached(
            by_name.agg(F.min("row_no").alias("row_no"), *self._totals())
        ) as name_totals:
            order_by = ["row_no", "ae_name_clean"]
            named = drop_null_rows(name_totals, "ae_name_clean")
            entry = struct(*order_by)
            names = collect_top_k(
                named, ["study_id"], order_by, MAX_EVENT_NAMES, entry, "first_names"
            )
            study_totals = name_totals.groupBy("study_id").agg(*self._totals())
            summaries = study_totals.join(names.hint("merge"), "study_id", "left")
            summaries = summaries.withColumn(
                "first_names", coalesce("first_names", array())
            )
            if self._summaries.exists():
                id_range = name_totals.agg(F.min("study_id"), F.max("study_id")).first()
                existing = self._summaries.read().where(
                    col("study_id").between(*id_range)
                )
                summaries = self._merge(summaries, existing)
            self._summaries.upsert(summaries, batch_id)

    def _merge(self, updates: DataFrame, existing: DataFrame) -> DataFrame:
        """Merge a batch's summaries with the existing ones.

        A name's minimum ``row_no`` can only decrease, so each side's ``first_names`` is sufficient.
        """
        old = col("old")
        nested = existing.select("study_id", struct("*").alias("old"))
        joined = updates.join(nested, "study_id", "left")
        entries = concat("first_names", coalesce(old["first_names"], array()))
        merged = joined.select(
            "study_id",
            *(coalesce(col(n) + old[n], col(n), old[n]).alias(n) for n in self._SUMS),
            *(greatest(name, old[name]).alias(name) for name in self._MAXIMA),
            sort_array(entries).alias("entries"),
        ).withColumn("names", col("entries.ae_name_clean"))
        first_names = transform(
            F.slice(array_distinct("names"), 1, MAX_EVENT_NAMES),
            lambda name: get(
                "entries", (array_position("names", name) - 1).cast("int")
            ),
        )
        return merged.withColumn("first_names", first_names).drop("entries", "names")


class MonthlyOrganCounts(StreamJob):
    """Count events by report month and organ system. Late reports update their original month."""

    name = "monthly_organ_counts"
    _KEY = ("report_month", "organ_system")

    def __init__(self, workspace: Workspace, rules: OrganRules) -> None:
        super().__init__(workspace)
        self._rules = rules
        # The table has only a few rows per month, so write a full snapshot for every version.
        self._counts = AggregateTable(
            self.spark, self._path("counts"), self._combine, snapshot_every=1
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _writer(self, rows: DataFrame) -> DataStreamWriter:
        dated_events = drop_null_rows(clean_events(rows), "reported_at").select(
            utc_month(col("reported_at")).alias("report_month"),
            "ae_name_clean",
            "severity_grade",
            "is_serious",
        )
        return dated_events.writeStream.foreachBatch(self._update)

    def _combine(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._KEY).agg(
            *(F.sum(name).alias(name) for name in ROW_COUNT_COLUMNS)
        )

    def _update(self, events: DataFrame, batch_id: int) -> None:
        tagged = self._rules.tag(events).fillna({"organ_system": UNMAPPED})
        self._counts.add(
            tagged.groupBy(*self._KEY).agg(*row_count_aggregates()), batch_id
        )


class HighGradeAlerts(StreamJob):
    """Maintain an alert for each drug whose studies report a serious event of grade 3 or higher.

    ``drug_studies`` is read on every batch, so it should be materialized.
    """

    name = "high_grade_alerts"

    def __init__(self, workspace: Workspace, drug_studies: DataFrame) -> None:
        super().__init__(workspace)
        self._drug_studies = drug_studies
        self._alerts = AggregateTable(self.spark, self._path("alerts"), self._combine)

    def result(self) -> DataFrame:
        return self._alerts.read().select(
            "drug_name",
            "alert_rows",
            "max_grade",
            col("earliest.reported_at").alias("first_reported_at"),
            col("earliest.study_id").alias("first_study_id"),
            col("earliest.ae_name_clean").alias("first_ae_name"),
        )

    def _writer(self, rows: DataFrame) -> DataStreamWriter:
        grade = col("severity_grade")
        flagged = filter_without_pushdown(
            clean_events(rows), col("is_serious") & is_high_grade(grade)
        )
        is_undated = col("reported_at").isNull().alias("undated")
        report = struct(
            is_undated, "reported_at", "row_no", "study_id", "ae_name_clean"
        )
        event_alerts = flagged.select(
            "study_id",
            lit(1).alias("alert_rows"),
            grade.alias("max_grade"),
            report.alias("earliest"),
        )
        return event_alerts.writeStream.foreachBatch(self._update)

    @staticmethod
    def _combine(alerts: DataFrame, key: str = "drug_name") -> DataFrame:
        return alerts.groupBy(key).agg(
            F.sum("alert_rows").alias("alert_rows"),
            F.max("max_grade").alias("max_grade"),
            F.min("earliest").alias("earliest"),
        )

    def _update(self, alerts: DataFrame, batch_id: int) -> None:
        study_alerts = self._combine(alerts, "study_id")
        drug_alerts = lookup(self._drug_studies, study_alerts, "study_id", how="inner")
        self._alerts.add(drug_alerts.drop("study_id"), batch_id)
