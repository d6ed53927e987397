"""Column coverage reports and data quality audits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from toxledger.clinical import rollup
from toxledger.clinical.drugs import APPROVAL_FLAGS
from toxledger.clinical.trials import LITERATURE_COLUMNS, TOXICITY_FIELDS
from toxledger.functions.numbers import percent, round_half_even
from toxledger.functions.text import translate
from toxledger.operators.profiling import count_where
from toxledger.operators.rows import single_row_df, union_all
from toxledger.sources.fields import FieldAliases, FieldMapping, select_existing_columns

# Phase 1 columns are populated from registries; Phase 2 columns require literature data.
REGISTRY_PHASE = "Phase 1"
LITERATURE_PHASE = "Phase 2"

# Gold column coverage tiers: over 50%, over 10%, at most 10%, and pending literature data.
COVERAGE_TIERS = ("good", "mid", "low", "phase2")

# Gold columns grouped by upstream source.
_COLUMN_SOURCES = {
    "drugs table": ("drug_name", *rollup.IDENTITY_COLUMNS),
    "studies table": tuple(
        name for name in rollup.TRIAL_COLUMNS if name != "disease_indications"
    ),
    "conditions table": ("disease_indications",),
    "dispositions (parsed)": rollup.DOSAGE_COLUMNS,
    "adverse_events table": (
        "adverse_event_names",
        "ae_frequency_data",
        "severity_grades",
    ),
    "derived (MedDRA)": ("primary_toxic_organ_system", "high_grade_toxicity_present"),
    "PHASE 2": tuple(LITERATURE_COLUMNS),
    "relations table": ("source_type", "pmid_or_doi"),
}
_SOURCE_LABELS = {
    name: source for source, names in _COLUMN_SOURCES.items() for name in names
}

# These flags default to false when unknown, so only true values count as populated.
_BINARY_FLAGS = (*APPROVAL_FLAGS, "is_combination", "is_used_in_combination")

# Drug-trial columns whose fill rates measure the completeness of each pipeline stage.
_MEASURED_COLUMNS = (
    *APPROVAL_FLAGS,
    "is_combination",
    "nct_id",
    "trial_phase",
    "current_status",
    "adverse_event_names",
    "age_range",
    "sex",
    "sample_size",
    "dose_amount",
    "route",
    "frequency",
)


def is_filled(column: str) -> Column:
    """Return whether the column is populated: true for binary flags, non-null otherwise."""
    return col(column) if column in _BINARY_FLAGS else col(column).isNotNull()


def count_filled_values(
    df: DataFrame, columns: Sequence[str], weight: Column
) -> DataFrame:
    """Return the weighted ``filled`` and ``total`` row counts for each ``column_name``."""
    counts_df = count_where(df, {name: is_filled(name) for name in columns}, weight)
    return counts_df.toDF("column_name", "filled", "total")


def coverage_report(gold_df: DataFrame) -> DataFrame:
    """Report the fill rate, source, phase and coverage tier of each gold column."""
    name = col("column_name")
    coverage = col("coverage_pct")
    needs_literature = name.isin(*LITERATURE_COLUMNS)
    tier = (
        when(needs_literature, "phase2")
        .when(coverage > 50, "good")
        .when(coverage > 10, "mid")
    )
    filled_pct = round_half_even(percent(col("filled"), col("total")), 1)
    return (
        count_filled_values(gold_df, gold_df.columns, lit(1))
        .withColumn("coverage_pct", filled_pct)
        .withColumn("source", coalesce(translate(name, _SOURCE_LABELS), lit("other")))
        .withColumn(
            "phase", when(needs_literature, LITERATURE_PHASE).otherwise(REGISTRY_PHASE)
        )
        .withColumn("tier", tier.otherwise("low"))
    )


def summarize_coverage(coverage_df: DataFrame) -> DataFrame:
    """Count the columns in each tier of a coverage report."""
    return coverage_df.groupBy("tier").agg(F.count("*").alias("num_columns"))


def compute_toxicity_coverage(trials_df: DataFrame, weight: Column) -> DataFrame:
    """Compute toxicity and source column fill rates. Rates up to 5% require literature data."""
    filled, total = col("filled"), col("total")
    phase = when(filled * 100 > total * 5, REGISTRY_PHASE).otherwise(LITERATURE_PHASE)
    counts_df = count_filled_values(trials_df, TOXICITY_FIELDS, weight)
    return counts_df.withColumns({"filled_pct": percent(filled, total), "phase": phase})


def compute_build_metrics(trials_df: DataFrame) -> DataFrame:
    """Compute retention, linkage and parsing metrics for each pipeline stage.

    The input drug-trial rows must include those with a null cleaned drug name.
    """
    has_clean_name = col("drug_name_clean").isNotNull()
    all_row_counts = {
        "raw_names": count_distinct("drug_name"),
        "studies": count_distinct("study_id"),
        "linked_rows": F.count("pmid_or_doi"),
        "dropped_rows": count_if(~has_clean_name),
    }
    valid_row_counts = {
        "clean_names": count_distinct("drug_name_clean"),
        **{
            name: count_if(has_clean_name & is_filled(name))
            for name in _MEASURED_COLUMNS
        },
    }
    metrics = [
        struct(lit(name).alias("metric"), count.alias("amount"), total.alias("total"))
        for counts, total in (
            (all_row_counts, F.count("*")),
            (valid_row_counts, count_if(has_clean_name)),
        )
        for name, count in counts.items()
    ]
    is_row_count = ~col("metric").isin("raw_names", "studies", "clean_names")
    return (
        trials_df.agg(array(*metrics).alias("metrics"))
        .select(inline("metrics"))
        .withColumn("pct", when(is_row_count, percent(col("amount"), col("total"))))
    )


def audit_field_mapping(df: DataFrame, aliases: FieldAliases) -> DataFrame:
    """Report each ``field`` with its ``source_column`` and ``filled`` and ``total`` row counts.

    ``passed_over`` counts rows where the mapped column is null but another alias has a value.
    """
    fields = FieldMapping(df, aliases)

    def build_field_stats(field: str, source: str | None) -> Column:
        alias_columns = select_existing_columns(df, aliases[field]).columns
        any_value = coalesce(
            *(col(name).cast("string") for name in alias_columns), lit(None)
        )
        return struct(
            lit(field).alias("field"),
            lit(source).cast("string").alias("source_column"),
            F.count(fields[field]).alias("filled"),
            (F.count(any_value) - F.count(fields[field])).alias("passed_over"),
            F.count("*").alias("total"),
        )

    stats = array(
        *(build_field_stats(field, source) for field, source in fields.sources.items())
    )
    return df.agg(stats.alias("fields")).select(inline("fields"))


def audit_study_ids(
    tables: Mapping[str, DataFrame], studies_df: DataFrame
) -> DataFrame:
    """Report null and orphan study IDs, duplicate rows and the most frequent ID per raw table."""

    def count_row_occurrences(name: str, df: DataFrame) -> DataFrame:
        payload_df = df.drop("row_no")
        counts_df = payload_df.groupBy(*payload_df.columns).agg(
            F.count("*").alias("_copies")
        )
        return counts_df.select(lit(name).alias("table_name"), "study_id", "_copies")

    # Add a zero-count placeholder row per table so empty tables still appear in the audit.
    placeholders_df = single_row_df(studies_df.sparkSession).select(
        explode(lit(list(tables))).alias("table_name"), lit(0).alias("_copies")
    )
    id_counts_df = (
        union_all(
            [
                *(count_row_occurrences(name, df) for name, df in tables.items()),
                placeholders_df,
            ]
        )
        .groupBy("table_name", "study_id")
        .agg(
            F.sum("_copies").alias("rows"), count_if(col("_copies") > 0).alias("lines")
        )
    )
    known_ids_df = studies_df.select("study_id", lit(True).alias("known")).distinct()
    row_count = col("rows")
    has_id = col("study_id").isNotNull()
    is_orphan = has_id & col("known").isNull()
    by_table = id_counts_df.join(known_ids_df, "study_id", "left").groupBy("table_name")
    return by_table.agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(~has_id, row_count).otherwise(0)).alias("null_id_rows"),
        F.count("study_id").alias("study_ids"),
        F.sum(when(is_orphan, row_count).otherwise(0)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_ids"),
        F.sum(row_count - col("lines")).alias("resent_rows"),
        min_by("study_id", when(has_id, struct(-row_count, "study_id"))).alias(
            "heaviest_id"
        ),
        F.max(when(has_id, row_count)).alias("heaviest_rows"),
    )
