"""Column expressions for a study's registry, phase, status and cohort."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lower, when

from toxledger.functions.text import (
    blank_to_null,
    contains_any,
    first_matching_case,
    relabel,
    strip,
)
from toxledger.functions.vocabulary import (
    MISSING_AGE_TEXTS,
    PHASE_LABELS,
    PUBLICATION_WORDS,
    REGISTRIES,
    SEX_LABELS,
    STATUS_LABELS,
)


def nct_id(study_id: Column) -> Column:
    """Return the study ID if it is a ClinicalTrials.gov identifier, otherwise null."""
    return when(study_id.startswith("NCT"), study_id)


def registry_source(
    study_id: Column, registries: Mapping[str, str] = REGISTRIES
) -> Column:
    """Map the ID prefix to a registry name, using ``other`` if unmatched, ``unknown`` if null."""
    prefix_cases = (
        (study_id.startswith(prefix), name) for prefix, name in registries.items()
    )
    return (
        first_matching_case(prefix_cases)
        .when(study_id.isNull(), "unknown")
        .otherwise("other")
    )


def normalize_phase(phase: Column, labels: Mapping[str, str] = PHASE_LABELS) -> Column:
    """Map codes such as ``PHASE2`` to labels such as ``II``. Other values pass through."""
    return relabel(phase, labels)


def normalize_status(
    status: Column, labels: Mapping[str, str] = STATUS_LABELS
) -> Column:
    """Map registry status codes to readable labels. Other values pass through."""
    return relabel(status, labels)


def normalize_sex(sex: Column, labels: Mapping[str, str] = SEX_LABELS) -> Column:
    """Map ``ALL``, ``MALE`` and ``FEMALE`` to labels. Other values pass through."""
    return relabel(sex, labels)


def age_range(least: Column, greatest: Column) -> Column:
    """Both age limits, as in ``18 Years - 65 Years``. One limit stands alone; none gives null."""
    bounds = [
        when(~age.isin(*MISSING_AGE_TEXTS), age)
        for age in (strip(least), strip(greatest))
    ]
    return blank_to_null(concat_ws(" - ", *bounds))


def is_publication_link(relation_type: Column) -> Column:
    """Return whether the relation type refers to a publication."""
    return contains_any(lower(relation_type), PUBLICATION_WORDS)


def source_type(publication_id: Column) -> Column:
    """Label a study ``literature_linked`` if it has a publication, otherwise ``registry_only``."""
    return when(publication_id.isNotNull(), "literature_linked").otherwise(
        "registry_only"
    )
