"""Cleaning, validation and per-study aggregation of adverse events."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    map_from_entries,
    max_by,
    struct,
    to_json,
    when,
)

from toxledger.functions.events import (
    clean_event_name,
    frequency_pct,
    is_high_grade,
    is_missing_event_name,
    serious_flag,
)
from toxledger.functions.numbers import (
    plain_decimal,
    to_number,
    whole_digits,
    whole_part,
)
from toxledger.functions.text import blank_to_null, json_string
from toxledger.operators.ordered import (
    collect_in_order,
    collect_first_distinct,
    collect_top_k,
)
from toxledger.operators.rows import filter_without_pushdown, drop_null_rows
from toxledger.sources.fields import EVENT_FIELDS, FieldMapping

CLEAN_EVENT_COLUMNS = (
    "row_no",
    "study_id",
    "ae_name_clean",
    "affected",
    "at_risk",
    "frequency_pct",
    "severity_grade",
    "is_serious",
)

# The cleaned event columns needed to compute a study summary.
SUMMARY_INPUT_COLUMNS = tuple(
    name for name in CLEAN_EVENT_COLUMNS if name not in ("affected", "at_risk")
)

# Limits on the event names and most frequent events included in a study summary.
MAX_EVENT_NAMES = 30
MAX_TOP_EVENTS = 20


def clean_events(raw_df: DataFrame) -> DataFrame:
    """Standardize all event rows. ``is_serious`` is null only if the export lacks that field."""
    fields = FieldMapping(raw_df, EVENT_FIELDS)
    parsed_df = raw_df.select(
        "row_no",
        "study_id",
        clean_event_name(fields["adverse_event_name"]).alias("ae_name_clean"),
        to_number(fields["num_affected"]).alias("affected"),
        to_number(fields["num_at_risk"]).alias("at_risk"),
        to_number(fields["severity"]).alias("severity_grade"),
        when(lit("serious" in fields), serious_flag(fields["serious"])).alias(
            "is_serious"
        ),
        fields["meddra_id"].alias("meddra_id"),
        fields.typed("reported_at", "timestamp").alias("reported_at"),
    )
    return parsed_df.withColumn(
        "frequency_pct", frequency_pct(col("affected"), col("at_risk"))
    )


def with_validation_errors(raw_df: DataFrame) -> DataFrame:
    """Add ``reasons`` to raw event rows: the comma-separated failed checks, or null if valid.

    The checks flag values that cleaning would drop or alter.
    """
    fields = FieldMapping(raw_df, EVENT_FIELDS)
    numeric_fields = {
        "_grade": fields["severity"],
        "_affected": fields["num_affected"],
        "_at_risk": fields["num_at_risk"],
    }
    affected = col("_affected")
    at_risk = col("_at_risk")
    has_negative_count = least(affected, at_risk) < 0

    def is_unparseable(name: str) -> Column:
        return numeric_fields[name].isNotNull() & col(name).isNull()

    checks = {
        "no_study": col("study_id").isNull(),
        "no_name": is_missing_event_name(fields["adverse_event_name"]),
        "bad_grade": is_unparseable("_grade"),
        "bad_count": is_unparseable("_affected")
        | is_unparseable("_at_risk")
        | has_negative_count,
        "zero_at_risk": at_risk == 0,
        "over_100": (at_risk > 0) & (affected > at_risk),
    }
    reasons = concat_ws(
        ",", *(when(failed, reason) for reason, failed in checks.items())
    )
    parsed_df = raw_df.withColumns(
        {name: to_number(text) for name, text in numeric_fields.items()}
    )
    return parsed_df.withColumn("reasons", blank_to_null(reasons)).drop(*numeric_fields)


def collect_event_names(
    events_df: DataFrame, order: str = "row_no", limit: int = MAX_EVENT_NAMES
) -> DataFrame:
    """Return each study's first ``limit`` distinct event names and its total distinct count."""
    return collect_first_distinct(
        events_df, ["study_id"], "ae_name_clean", order, limit, "; "
    ).select(
        "study_id",
        col("values").alias("adverse_event_names"),
        col("distinct_count").alias("ae_count"),
    )


def _serious_count() -> Column:
    """Return an aggregate that counts serious events: null, not zero, if the export has no flag."""
    return F.sum(col("is_serious").cast("long")).alias("serious_ae_count")


def compute_severity_indicators(events_df: DataFrame) -> DataFrame:
    """Compute each study's serious event count and high-grade flag (null if ungraded)."""
    has_high_grade = is_high_grade(F.max("severity_grade")).alias("has_high_grade")
    return (
        drop_null_rows(events_df, "study_id")
        .groupBy("study_id")
        .agg(_serious_count(), has_high_grade)
    )


def compute_high_grade_shares(events_df: DataFrame) -> DataFrame:
    """Compute the high-grade ``share`` of each study's graded events, omitting ungraded studies."""
    share = avg(is_high_grade(col("severity_grade")).cast("int"))
    return drop_null_rows(events_df.groupBy("study_id").agg(share.alias("share")))


def top_events(events_df: DataFrame, k: int = MAX_TOP_EVENTS) -> DataFrame:
    """Return each study's top ``k`` events by frequency as a JSON array, with ties in row order."""
    with_frequency_df = filter_without_pushdown(
        drop_null_rows(events_df, "study_id"), col("frequency_pct").isNotNull()
    )
    order = [desc("frequency_pct"), "row_no"]
    top_df = collect_top_k(
        with_frequency_df, ["study_id"], order, k, _event_as_json(), "entries", ","
    )
    json_array = concat(lit("["), "entries", lit("]"))
    return top_df.select("study_id", json_array.alias("ae_frequency_data"))


def _event_as_json() -> Column:
    """Serialize an event as a JSON object, omitting null fields.

    Built manually because ``to_json`` would write numbers in scientific notation.
    """
    name = col("ae_name_clean")
    frequency = col("frequency_pct")
    fields = {
        "name": json_string(name),
        "frequency_pct": when(frequency == -math.inf, '"-Infinity"').otherwise(
            plain_decimal(frequency)
        ),
        "grade": whole_digits(whole_part(col("severity_grade"))),
    }
    members = (concat(lit(f'"{field}":'), value) for field, value in fields.items())
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def summarize_severity(events_df: DataFrame) -> DataFrame:
    """Compute :func:`compute_severity_indicators` and a grade histogram per study in one scan.

    ``severity_grades`` is a JSON object such as ``{"grade_1":4,"grade_3":2}``, or null if the study
    has no grades. Grades with the same integer part, such as 2 and 2.5, share a key, which holds
    the count of the highest of those grades only.
    """
    by_grade = drop_null_rows(events_df, "study_id").groupBy(
        "study_id", "severity_grade"
    )
    grade_counts_df = by_grade.agg(count("*").alias("rows"), _serious_count())
    grade = col("severity_grade")
    whole_grade = col("whole_grade")
    serious_count = F.sum("serious_ae_count").alias("serious_ae_count")
    by_bucket = grade_counts_df.groupBy(
        "study_id", whole_part(grade).alias("whole_grade")
    )
    buckets_df = by_bucket.agg(max_by("rows", grade).alias("rows"), serious_count)

    key = concat(lit("grade_"), whole_digits(whole_grade))
    entry = when(whole_grade.isNotNull(), struct(key, "rows"))
    histogram = to_json(map_from_entries(collect_in_order(entry, whole_grade)))
    return buckets_df.groupBy("study_id").agg(
        when(count(whole_grade) > 0, histogram).alias("severity_grades"),
        serious_count,
        is_high_grade(F.max(whole_grade)).alias("has_high_grade"),
    )


def study_events(events_df: DataFrame) -> DataFrame:
    """Compute all six adverse event summary columns for each study.

    Names, top events and grades use separate column-pruned scans, which is faster than duplicating
    the rows of a shared scan. Spark prunes any branch whose columns are not selected downstream.
    """
    return (
        collect_event_names(events_df)
        .join(top_events(events_df), "study_id", "left")
        .join(summarize_severity(events_df), "study_id", "left")
    )


def summarize_exports(main_df: DataFrame, secondary_df: DataFrame) -> DataFrame:
    """Summarize the cleaned events of two exports per study, ordering ``main_df`` rows first."""
    is_secondary = col("from_second")
    events_df = (
        main_df.withColumn("from_second", lit(False))
        .unionByName(secondary_df.withColumn("from_second", lit(True)))
        .where(col("study_id").isNotNull())
    )
    # A decimal sort key is wide enough to offset the secondary export past any 64-bit row number
    # and, unlike a struct, supports hash aggregation.
    position = is_secondary.cast("decimal(1)") * expr("1E20BD") + col("row_no")
    counts_df = events_df.groupBy("study_id").agg(
        count_if(~is_secondary).alias("main_rows"),
        count_if(is_secondary).alias("alt_rows"),
        count_if("is_serious").alias("serious_ae_count"),
    )
    names_df = collect_event_names(
        events_df.withColumn("position", position), order="position"
    )
    return counts_df.join(names_df, "study_id").select(
        "study_id",
        "main_rows",
        "alt_rows",
        "adverse_event_names",
        "ae_count",
        "serious_ae_count",
    )
