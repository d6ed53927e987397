"""Column aliases that exports use for each field, and their resolution against a table's schema."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

FieldAliases = Mapping[str, Sequence[str]]

# Accepted column aliases for each field, in priority order.
DRUG_FIELDS = {
    "drug_name": ("drug_name", "name", "drug"),
    "rx_normalized_name": (
        "rx_norm_name",
        "rxnorm_name",
        "rx_normalized_name",
        "rxcui",
    ),
    "drugbank_id": ("drugbank_id", "drugbank", "db_id"),
    "drug_moa_id": ("drug_moa_id", "moa", "mechanism_of_action", "drug_moa"),
    "drug_description": ("drug_description", "description"),
    "fda_approved": ("fda_approved", "fdaapproved", "FDA_APPROVED", "fda_approval"),
    "ema_approved": ("ema_approved", "emaapproved", "EMA_APPROVED", "ema_approval"),
    "pmda_approved": (
        "pmda_approved",
        "pmdaapproved",
        "PMDA_APPROVED",
        "pmda_approval",
    ),
}
STUDY_FIELDS = {
    "phase": ("phase", "study_phase", "trial_phase"),
    "status": ("status", "overall_status", "recruitment_status", "study_status"),
    "minimum_age": ("minimum_age", "min_age", "eligibility_min_age"),
    "maximum_age": ("maximum_age", "max_age", "eligibility_max_age"),
    "gender": ("gender", "sex", "eligible_gender", "eligible_sex"),
    "enrollment": (
        "enrollment",
        "enrollment_count",
        "sample_size",
        "number_of_participants",
        "total_enrollment",
        "target_size",
    ),
    "start_year": ("start_year",),
    "study_type": ("study_type",),
    "sponsor_type": ("sponsor_type",),
    "posted_at": ("posted_at",),
}
CONDITION_FIELDS = {
    "condition_name": ("condition_name", "condition", "name", "mesh_term"),
    "condition_mesh_id": ("condition_mesh_id", "mesh_id", "condition_id"),
}
INTERVENTION_FIELDS = {
    "intervention_type": ("intervention_type", "type"),
    "intervention_name": ("intervention_name", "name", "arm_group_label"),
}
RELATION_FIELDS = {
    "relation_type": ("relation_type", "type", "link_type"),
    "related_id": ("related_id", "pmid", "doi", "target_id", "reference_id"),
}
EVENT_FIELDS = {
    "adverse_event_name": (
        "adverse_event_name",
        "ae_name",
        "event_name",
        "name",
        "term",
        "adverse_event_term",
        "ae_term",
    ),
    "meddra_id": ("meddra_id", "meddra_code", "ae_meddra_id"),
    "severity": ("severity", "grade", "ctcae_grade", "severity_grade", "ae_grade"),
    "num_affected": (
        "num_affected",
        "num_events",
        "count",
        "n_affected",
        "subjects_affected",
        "event_count",
    ),
    "num_at_risk": (
        "num_at_risk",
        "total_subjects",
        "n_at_risk",
        "subjects_at_risk",
        "total",
        "group_total",
    ),
    "serious": ("serious", "is_serious", "sae", "serious_event"),
    "reported_at": ("reported_at",),
}
TABLE_FIELDS = {
    "studies": STUDY_FIELDS,
    "drugs": DRUG_FIELDS,
    "conditions": CONDITION_FIELDS,
    "disposition": INTERVENTION_FIELDS,
    "relations": RELATION_FIELDS,
    "adverse_events": EVENT_FIELDS,
}

# The gold table is built from all fields except those used only by analytics and streaming jobs.
_UNPUBLISHED_FIELDS = (
    "start_year",
    "study_type",
    "sponsor_type",
    "posted_at",
    "reported_at",
)
BUILD_FIELDS = {
    table: {
        field: aliases
        for field, aliases in field_aliases.items()
        if field not in _UNPUBLISHED_FIELDS
    }
    for table, field_aliases in TABLE_FIELDS.items()
}


class FieldMapping:
    """Mapping from canonical field names to a table's source columns.

    Each field resolves to its first alias present in the table (case-sensitive). Later aliases are
    not coalesced to fill nulls, and a field with no matching column is null in every row.
    """

    def __init__(self, table: DataFrame, field_aliases: FieldAliases) -> None:
        existing_columns = set(table.columns)
        self.sources: dict[str, str | None] = {
            field: next((alias for alias in aliases if alias in existing_columns), None)
            for field, aliases in field_aliases.items()
        }

    def __contains__(self, field: str) -> bool:
        return self.sources[field] is not None

    def __getitem__(self, field: str) -> Column:
        """Return the field as a string column."""
        return self.typed(field, "string")

    def typed(self, field: str, data_type: str) -> Column:
        """Return the field cast to ``data_type``, with null where the cast fails."""
        column = col(self.sources[field]) if field in self else lit(None)
        return column.try_cast(data_type)


def resolve_columns(table: DataFrame, field_aliases: FieldAliases) -> DataFrame:
    """Select ``row_no``, ``study_id`` and each field as a string under its canonical name."""
    mapping = FieldMapping(table, field_aliases)
    return table.select(
        "row_no", "study_id", *(mapping[name].alias(name) for name in field_aliases)
    )


def select_existing_columns(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the ``columns`` that exist in the table, in the requested order."""
    existing_columns = set(table.columns)
    return table.select(*(name for name in columns if name in existing_columns))
