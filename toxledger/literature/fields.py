"""Fill nulls in the gold table with values stated in linked publications. Nothing is estimated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    lower,
    map_from_entries,
    min_by,
    struct,
    to_json,
    when,
)

from toxledger.clinical.trials import LITERATURE_COLUMNS
from toxledger.literature.sentences import filter_publications_with_text
from toxledger.operators.joins import lookup, full_outer_join_all
from toxledger.operators.ordered import collect_in_order, keep_first_per_group
from toxledger.operators.rows import drop_null_rows


def literature_fields(
    drugs: DataFrame,
    reading_list: DataFrame,
    publications: DataFrame,
    findings: DataFrame,
) -> DataFrame:
    """Return the five dose-finding fields for each drug, or the reason they are null."""
    with_text = filter_publications_with_text(publications).select(
        "pmid_or_doi", lit(True).alias("has_text")
    )
    counts = lookup(reading_list, with_text.distinct(), "pmid_or_doi").groupBy(
        "drug_name"
    )
    counts = counts.agg(
        count("*").alias("linked_publications"),
        count("has_text").alias("publications_with_text"),
    )
    linked_findings = findings.where("is_linked")
    drug_fields = full_outer_join_all(
        [_verdicts(linked_findings), _select_doses(linked_findings), counts],
        "drug_name",
    )
    enriched = lookup(drugs.select("drug_name"), drug_fields, "drug_name").fillna(
        0, counts.columns[1:]
    )

    any_field = coalesce(*(col(name).cast("string") for name in LITERATURE_COLUMNS))
    evidence = (
        when(col("linked_publications") == 0, "no_publication")
        .when(col("publications_with_text") == 0, "no_text")
        .when(any_field.isNull(), "no_finding")
        .otherwise("text")
    )
    columns = ["drug_name", *LITERATURE_COLUMNS, "dose_source", *counts.columns[1:]]
    return enriched.select(*columns, evidence.alias("evidence"))


def extract_descriptions(tagged: DataFrame) -> DataFrame:
    """Return each drug's first linked sentence that starts with "<drug> is a" or "<drug> is an"."""
    sentence_lower = lower("sentence")
    name_lower = lower("drug_name")
    is_a, is_an = (
        sentence_lower.startswith(concat(name_lower, lit(verb)))
        for verb in (" is a ", " is an ")
    )
    definitions = tagged.where(col("is_linked") & col("is_named") & (is_a | is_an))
    description = _first("sentence", lit(True)).alias("drug_description")
    return definitions.groupBy("drug_name").agg(description)


def build_grade_histograms(graded_events: DataFrame) -> DataFrame:
    """Count each drug's distinct events per grade, in the JSON format of a study's grades."""
    grade_counts = graded_events.groupBy("drug_name", "grade").count()
    entry = struct(concat(lit("grade_"), "grade"), "count")
    histogram = to_json(map_from_entries(collect_in_order(entry, col("grade"))))
    return grade_counts.groupBy("drug_name").agg(histogram.alias("severity_grades"))


def fill_nulls_from_sources(gold: DataFrame, *sources: DataFrame) -> DataFrame:
    """Fill nulls in ``gold`` from the columns of the same name in ``sources``.

    Each source must have one row per drug. Non-null values are never overwritten.
    """
    fallbacks = full_outer_join_all(sources, "drug_name")
    shared_cols = [name for name in fallbacks.columns[1:] if name in gold.columns]
    joined = lookup(
        gold,
        fallbacks.select("drug_name", struct(*shared_cols).alias("found")),
        "drug_name",
    )
    filled = joined.withColumns(
        {name: coalesce(name, f"found.{name}") for name in shared_cols}
    )
    return filled.drop("found")


def _is_finding_type(finding_type: str) -> Column:
    return col("finding_type") == finding_type


def _first(value_col: str, condition: Column) -> Column:
    """Aggregate to the value from the earliest publication and sentence matching ``condition``."""
    return min_by(value_col, when(condition, struct("row_no", "sentence_no")))


def _verdicts(findings: DataFrame) -> DataFrame:
    """Aggregate the dose-limiting toxicity (DLT) and dose pattern findings per drug.

    One affirmed DLT overrides any negated ones, whereas conflicting dose patterns yield ``mixed``.
    """
    affirmed = col("affirmed")
    is_dose_dependent = when(_is_finding_type("pattern"), affirmed)
    pattern = (
        when(bool_and(is_dose_dependent), "dose-dependent")
        .when(bool_or(is_dose_dependent), "mixed")
        .when(count(is_dose_dependent) > 0, "not dose-dependent")
    )
    return findings.groupBy("drug_name").agg(
        bool_or(when(_is_finding_type("dlt"), affirmed)).alias("has_dlt"),
        _first("sentence", _is_finding_type("dlt") & affirmed).alias("dlt_description"),
        pattern.alias("dose_toxicity_pattern"),
    )


def _select_doses(findings: DataFrame) -> DataFrame:
    """Select each drug's MTD and RP2D from a single publication, so that they are consistent.

    Publications that report both doses are preferred.
    """
    source = col("pmid_or_doi").alias("dose_source")
    by_source = drop_null_rows(findings, "dose_value").groupBy(
        "drug_name", source, "row_no"
    )
    doses = by_source.agg(
        _first("dose_value", _is_finding_type("mtd")).alias("mtd_value"),
        _first("dose_value", _is_finding_type("rp2d")).alias("rp2d_value"),
    )
    is_incomplete = isnull("mtd_value") | isnull("rp2d_value")
    return keep_first_per_group(doses, ["drug_name"], [is_incomplete, "row_no"]).drop(
        "row_no"
    )
