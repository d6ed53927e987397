"""Study-level tables: registry records, indications, interventions, dosage and publications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    max_by,
    posexplode,
    struct,
    upper,
    when,
)

from toxledger.functions import dosage
from toxledger.functions.numbers import to_number
from toxledger.functions.studies import (
    age_range,
    is_publication_link,
    normalize_phase,
    normalize_sex,
    normalize_status,
)
from toxledger.operators.ordered import (
    collect_first_distinct,
    first_non_null,
    keep_first_per_group,
)
from toxledger.operators.rows import drop_null_rows
from toxledger.sources.fields import (
    CONDITION_FIELDS,
    INTERVENTION_FIELDS,
    STUDY_FIELDS,
    FieldMapping,
)

TRIAL_INFO_COLUMNS = ("trial_phase", "current_status")
COHORT_COLUMNS = ("age_range", "sex", "sample_size")

# Maximum number of values in each per-study list.
MAX_CONDITIONS = 10
MAX_INTERVENTIONS = 5


def trial_info(raw_df: DataFrame) -> list[Column]:
    """Return the normalized phase and status columns for raw registry records."""
    fields = FieldMapping(raw_df, STUDY_FIELDS)
    return [
        normalize_phase(fields["phase"]).alias("trial_phase"),
        normalize_status(fields["status"]).alias("current_status"),
    ]


def cohort(raw_df: DataFrame) -> list[Column]:
    """Return the age range, sex and sample size columns for raw registry records."""
    fields = FieldMapping(raw_df, STUDY_FIELDS)
    return [
        age_range(fields["minimum_age"], fields["maximum_age"]).alias("age_range"),
        normalize_sex(fields["gender"]).alias("sex"),
        to_number(fields["enrollment"]).alias("sample_size"),
    ]


def clean_studies(raw_df: DataFrame) -> DataFrame:
    """Normalize every registry record, keeping the raw phase and status alongside the labels."""
    fields = FieldMapping(raw_df, STUDY_FIELDS)
    return raw_df.select(
        "row_no",
        "study_id",
        fields["phase"].alias("raw_phase"),
        fields["status"].alias("raw_status"),
        *trial_info(raw_df),
        *cohort(raw_df),
        fields.typed("start_year", "bigint").alias("start_year"),
        fields["study_type"].alias("study_type"),
        fields["sponsor_type"].alias("sponsor_type"),
        fields.typed("posted_at", "timestamp").alias("posted_at"),
    )


def get_first_records(records_df: DataFrame) -> DataFrame:
    """Return the first ingested record for each study. Null IDs form a single group."""
    return keep_first_per_group(records_df, ["study_id"], ["row_no"])


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Return the latest record for each study from a batch or streaming DataFrame.

    A null ``posted_at`` sorts as the oldest. Ties are broken by the highest ``row_no``.
    """
    record = struct(*(name for name in records_df.columns if name != "study_id"))
    latest = max_by(record, struct("posted_at", "row_no"))
    valid_df = drop_null_rows(records_df, "study_id")
    return (
        valid_df.groupBy("study_id")
        .agg(latest.alias("newest"))
        .select("study_id", "newest.*")
    )


def collect_study_conditions(
    conditions_df: DataFrame, limit: int = MAX_CONDITIONS
) -> DataFrame:
    """Collect each study's first ``limit`` distinct indications and MeSH IDs as separate lists."""
    fields = FieldMapping(conditions_df, CONDITION_FIELDS)
    list_fields = {
        "disease_indications": "condition_name",
        "condition_mesh_ids": "condition_mesh_id",
    }
    exploded = posexplode(array(*(fields[field] for field in list_fields.values())))
    values_df = conditions_df.select(
        "study_id", "row_no", exploded.alias("list_no", "value")
    )
    lists_df = collect_first_distinct(
        values_df, ["study_id", "list_no"], "value", "row_no", limit, "; "
    )

    def pivot_list(index: int) -> Column:
        return F.max(when(col("list_no") == index, col("values")))

    columns = (
        when(lit(field in fields), pivot_list(index)).alias(name)
        for index, (name, field) in enumerate(list_fields.items())
    )
    return lists_df.groupBy("study_id").agg(*columns)


def get_study_mesh_ids(conditions_df: DataFrame) -> DataFrame:
    """Return the distinct non-null (``study_id``, ``condition_mesh_id``) pairs."""
    mesh_id = FieldMapping(conditions_df, CONDITION_FIELDS)["condition_mesh_id"]
    pairs_df = conditions_df.select("study_id", mesh_id.alias("condition_mesh_id"))
    return drop_null_rows(pairs_df).distinct()


def select_arms(disposition_df: DataFrame, drugs_only: bool = False) -> DataFrame:
    """Select each arm's ``intervention_name``, optionally only where its type contains ``DRUG``.

    If the export has no intervention type column, every arm is treated as a drug arm.
    """
    fields = FieldMapping(disposition_df, INTERVENTION_FIELDS)
    if drugs_only and "intervention_type" in fields:
        disposition_df = disposition_df.where(
            upper(fields["intervention_type"]).contains("DRUG")
        )
    name = fields["intervention_name"].alias("intervention_name")
    return disposition_df.select("row_no", "study_id", name)


def collect_study_interventions(
    disposition_df: DataFrame, limit: int = MAX_INTERVENTIONS
) -> DataFrame:
    """Collect each study's first ``limit`` distinct drug interventions and total distinct count."""
    has_name_field = "intervention_name" in FieldMapping(
        disposition_df, INTERVENTION_FIELDS
    )
    drug_arms_df = select_arms(disposition_df, drugs_only=True).where(
        lit(has_name_field)
    )
    lists_df = collect_first_distinct(
        drug_arms_df, ["study_id"], "intervention_name", "row_no", limit, " | "
    )
    return lists_df.select(
        "study_id",
        col("values").alias("intervention_descriptions"),
        col("distinct_count").alias("num_drug_arms"),
    )


def parse_dosage_columns(text: Column) -> dict[str, Column]:
    """Parse the dose amount, unit, route and frequency from an intervention description."""
    return {
        "dose_amount": dosage.dose_amount(text),
        "dose_unit": dosage.dose_unit(text),
        "route": dosage.route(text),
        "frequency": dosage.schedule(text),
    }


def study_dosage(interventions_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Derive each study's dose, route, schedule and combination flag.

    Expects the output of :func:`collect_study_interventions`. A study's concatenated descriptions
    are parsed as one string, so the values may come from different arms.
    """
    dosage_columns = parse_dosage_columns(col("intervention_descriptions"))
    return interventions_df.withColumns(dosage_columns).select(
        "study_id",
        *passthrough_columns,
        *dosage_columns,
        dosage.combination_flag(col("num_drug_arms")).alias("is_combination"),
        dosage.dose_summary(*map(col, dosage_columns)).alias("dose_summary"),
    )


def publication_links(relations_df: DataFrame) -> DataFrame:
    """Return the relations that link a study to a publication.

    If no row in the table has a publication type, the export is assumed to be unlabeled and every
    relation is treated as a publication link.
    """
    is_publication = is_publication_link(col("relation_type"))
    has_labeled_links = relations_df.where(is_publication).exists()
    return drop_null_rows(relations_df, "study_id").where(
        is_publication | ~has_labeled_links
    )


def get_study_publications(relations_df: DataFrame) -> DataFrame:
    """Return the distinct (``study_id``, ``pmid_or_doi``) pairs with a non-empty publication ID."""
    links_df = publication_links(relations_df).where(col("related_id") != "")
    return links_df.select(
        "study_id", col("related_id").alias("pmid_or_doi")
    ).distinct()


def get_first_publications(relations_df: DataFrame) -> DataFrame:
    """Return the ID of each study's first linked publication."""
    first_id = first_non_null("related_id", "row_no")
    return (
        publication_links(relations_df)
        .groupBy("study_id")
        .agg(first_id.alias("pmid_or_doi"))
    )
