"""Aggregate drug-trial rows to one row per drug."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    size,
    when,
)

from toxledger.functions.dosage import dose_range
from toxledger.operators.ordered import (
    DistinctListSpec,
    mode_per_group,
    collect_distinct_lists,
)
from toxledger.sources.scratch import materialize

DRUG = "drug_name_clean"


class Aggregate(NamedTuple):
    """Rule that applies an aggregate function. All such rules are computed in a single pass."""

    source: str
    function: Callable[[str], Column]


class SeparateAggregate(NamedTuple):
    """Rule that runs its own aggregation, grouped by drug and ``source`` to reduce key skew."""

    source: str
    per_drug: Callable[[DataFrame, str], DataFrame]


class First(NamedTuple):
    """Rule that selects each drug's first non-null ``source`` value in row order."""

    source: str


def _total(source: str) -> Column:
    return coalesce(F.sum(source), lit(0.0))


def _aggregate_dose_range(source: str) -> Column:
    return dose_range(F.min(source), F.max(source))


def _compute_mode(trials: DataFrame, source: str) -> DataFrame:
    return mode_per_group(trials, [DRUG], source)


# Aggregation rule for each column of the drug table, in published column order.
ROLLUP_RULES = {
    "drug_moa_id": First("drug_moa_id"),
    "drug_description": First("drug_description"),
    "rx_normalized_name": First("rx_normalized_name"),
    "fda_approved": Aggregate("fda_approved", bool_or),
    "ema_approved": Aggregate("ema_approved", bool_or),
    "pmda_approved": Aggregate("pmda_approved", bool_or),
    "nct_ids": DistinctListSpec("nct_id", 15),
    "trial_phases": DistinctListSpec("trial_phase", 10),
    "num_trials": Aggregate("study_id", count_distinct),
    "current_statuses": DistinctListSpec("current_status", 10),
    "disease_indications": DistinctListSpec("disease_indications", 15),
    "age_range": First("age_range"),
    "sex": DistinctListSpec("sex", 5),
    "total_sample_size": Aggregate("sample_size", _total),
    "dose_range": Aggregate("dose_amount", _aggregate_dose_range),
    "dose_unit": First("dose_unit"),
    "routes": DistinctListSpec("route", 5),
    "frequencies": DistinctListSpec("frequency", 5),
    "is_used_in_combination": Aggregate("is_combination", bool_or),
    "adverse_event_names": DistinctListSpec("adverse_event_names", 30),
    "ae_frequency_data": First("ae_frequency_data"),
    "severity_grades": First("severity_grades"),
    "primary_toxic_organ_system": SeparateAggregate(
        "primary_toxic_organ_system", _compute_mode
    ),
    "high_grade_toxicity_present": Aggregate("high_grade_toxicity_present", bool_or),
    "has_dlt": First("has_dlt"),
    "dlt_description": First("dlt_description"),
    "mtd_value": First("mtd_value"),
    "rp2d_value": First("rp2d_value"),
    "dose_toxicity_pattern": First("dose_toxicity_pattern"),
    "source_type": DistinctListSpec("source_type", 3),
    "pmid_or_doi": DistinctListSpec("pmid_or_doi", 5),
    "drugbank_id_clean": First("drugbank_id_clean"),
    "study_source": DistinctListSpec("study_source", 5),
}

# The same columns grouped by subject area, excluding literature-only columns.
IDENTITY_COLUMNS = (
    "drug_moa_id",
    "drug_description",
    "rx_normalized_name",
    "drugbank_id_clean",
    "fda_approved",
    "ema_approved",
    "pmda_approved",
)
TRIAL_COLUMNS = (
    "nct_ids",
    "trial_phases",
    "num_trials",
    "current_statuses",
    "disease_indications",
    "age_range",
    "sex",
    "total_sample_size",
    "study_source",
)
DOSAGE_COLUMNS = (
    "dose_range",
    "dose_unit",
    "routes",
    "frequencies",
    "is_used_in_combination",
)
EVENT_COLUMNS = (
    "adverse_event_names",
    "ae_frequency_data",
    "severity_grades",
    "primary_toxic_organ_system",
    "high_grade_toxicity_present",
)
SAFETY_COLUMNS = (*EVENT_COLUMNS, "source_type", "pmid_or_doi")


def roll_up(trials: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Aggregate ``trials`` to one row per ``drug_name`` with the requested ``columns``.

    ``columns`` defaults to every rule whose source column is in ``trials``. List columns collect
    per-study values without splitting them, in drug row order. ``trials`` is scanned several
    times with different projections, so it should be materialized.
    """
    if columns is None:
        columns = [
            name for name, rule in ROLLUP_RULES.items() if rule.source in trials.columns
        ]

    def get_rules(rule_type: type) -> dict:
        return {
            name: ROLLUP_RULES[name]
            for name in columns
            if isinstance(ROLLUP_RULES[name], rule_type)
        }

    aggregates = [
        rule.function(rule.source).alias(name)
        for name, rule in get_rules(Aggregate).items()
    ]
    drugs_df = trials.groupBy(DRUG).agg(count("*"), *aggregates)
    if ordered_rules := get_rules(First) | get_rules(DistinctListSpec):
        drugs_df = drugs_df.join(
            _collect_earliest_values(trials, ordered_rules), DRUG, "left"
        )
    for name, rule in get_rules(SeparateAggregate).items():
        values_df = rule.per_drug(trials, rule.source).withColumnRenamed(
            rule.source, name
        )
        drugs_df = drugs_df.join(values_df, DRUG, "left")
    return drugs_df.select(col(DRUG).alias("drug_name"), *columns)


def _collect_earliest_values(
    trials: DataFrame, rules: dict[str, First | DistinctListSpec]
) -> DataFrame:
    """Collect first values and distinct lists together, so their source rows are located once."""

    def to_list_spec(rule: First | DistinctListSpec) -> DistinctListSpec:
        return DistinctListSpec(rule.source, 1) if isinstance(rule, First) else rule

    def format_output(name: str) -> Column:
        if isinstance(rules[name], First):
            return get(name, 0)
        return when(size(name) > 0, array_join(col(name).cast("array<string>"), "; "))

    lists_df = collect_distinct_lists(
        trials, DRUG, {name: to_list_spec(rules[name]) for name in rules}, "row_no"
    )
    return lists_df.withColumns({name: format_output(name) for name in rules})


def materialize_and_roll_up(
    trials: DataFrame, columns: Sequence[str] = tuple(ROLLUP_RULES)
) -> DataFrame:
    """Materialize the required input columns to avoid recomputation, then run :func:`roll_up`."""
    inputs_df = trials.select(
        DRUG, "row_no", *(ROLLUP_RULES[name].source for name in columns)
    )
    return roll_up(materialize(inputs_df), columns)
