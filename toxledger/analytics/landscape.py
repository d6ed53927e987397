"""Summarize drug trials by registry, indication, phase and outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
    lower,
    when,
    zeroifnull,
)

from toxledger.clinical.studies import get_study_publications
from toxledger.clinical.trials import drug_trials
from toxledger.functions.text import blank_to_null, strip, translate
from toxledger.functions.vocabulary import DOSE_FINDING_PHASES, PHASE_ORDER
from toxledger.operators.joins import fan_out, lookup, full_outer_join_all
from toxledger.operators.ordered import mode_per_group
from toxledger.operators.rows import drop_null_rows


def summarize_indication_progress(
    drug_studies: DataFrame, mesh_ids: DataFrame, studies: DataFrame
) -> DataFrame:
    """Summarize studies, participants, first year and highest phase per drug and indication."""
    phase_rank = translate(
        col("trial_phase"), {phase: i for i, phase in enumerate(PHASE_ORDER)}
    )
    study_attrs = studies.select(
        "study_id", "sample_size", "start_year", phase_rank.alias("progress")
    )
    drug_indications = fan_out(
        lookup(mesh_ids, study_attrs, "study_id"), drug_studies, "study_id"
    )
    return drug_indications.groupBy("drug_name", "condition_mesh_id").agg(
        count("*").alias("num_studies"),
        zeroifnull(F.sum("sample_size")).alias("participants"),
        F.min("start_year").alias("first_year"),
        get(lit(list(PHASE_ORDER)), F.max("progress")).alias("highest_phase"),
    )


def compute_landscape_totals(
    drugs: DataFrame, studies: DataFrame, publications: DataFrame
) -> DataFrame:
    """Compute exact counts by registry, phase and start year, with subtotals and a grand total.

    ``detail`` is the number of grouping columns. Drug rows are pre-aggregated by study and
    deduplicated by drug before the rollup expands them.
    """
    dimensions = ("study_source", "trial_phase", "start_year")
    detail = (len(dimensions) - bit_count(grouping_id())).alias("detail")
    studies = studies.select("study_id", "trial_phase", "start_year")

    # Each study belongs to exactly one group, so study counts are additive. Drug counts are not.
    rows_per_study = drugs.groupBy("study_id").agg(count("*").alias("rows"))
    study_rollup = drug_trials(rows_per_study, studies, publications).rollup(
        *dimensions
    )
    study_counts = study_rollup.agg(
        detail,
        F.sum("rows").alias("drug_rows"),
        count("study_id").alias("num_studies"),
        count("pmid_or_doi").alias("linked_studies"),
    )
    study_drugs = drugs.select("study_id", "drug_name_clean").distinct()
    drug_dimensions = (
        drug_trials(study_drugs, studies)
        .select(*dimensions, "drug_name_clean")
        .distinct()
    )
    drug_counts = drug_dimensions.rollup(*dimensions).agg(
        detail, count_distinct("drug_name_clean").alias("num_drugs")
    )
    return full_outer_join_all(
        [study_counts, drug_counts], "detail", *dimensions
    ).select(
        "detail", *dimensions, "drug_rows", "num_drugs", "num_studies", "linked_studies"
    )


def build_reading_list(
    drug_studies: DataFrame, relations: DataFrame, studies: DataFrame
) -> DataFrame:
    """List the publications of each drug's studies, flagging those from dose-finding trials."""
    phases = studies.select("study_id", "trial_phase")
    publications = lookup(get_study_publications(relations), phases, "study_id")
    drug_publications = fan_out(publications, drug_studies, "study_id")
    return drug_publications.groupBy("drug_name", "pmid_or_doi").agg(
        count("*").alias("num_studies"),
        F.min("study_id").alias("first_study_id"),
        (count_if(col("trial_phase").isin(*DOSE_FINDING_PHASES)) > 0).alias(
            "from_phase_one"
        ),
    )


def summarize_stop_reasons(drug_studies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count each drug's ended, stopped and safety-stopped studies, and find the top stop reason."""
    is_stopped = col("outcome_type") == "stopped"
    reason = when(is_stopped, blank_to_null(lower(strip(col("why_stopped")))))
    per_study = outcomes.groupBy("study_id").agg(
        bool_or(is_stopped).alias("stopped"),
        bool_or(reason == "safety").alias("for_safety"),
    )
    ended_studies = lookup(drug_studies, per_study, "study_id", how="inner")
    counts = ended_studies.groupBy("drug_name").agg(
        count("*").alias("outcome_studies"),
        count_if("stopped").alias("stopped_studies"),
        count_if("for_safety").alias("safety_stops"),
        (count_if("stopped") / count("*")).alias("stop_share"),
    )
    study_reasons = drop_null_rows(
        outcomes.select("study_id", reason.alias("main_reason"))
    ).distinct()
    drug_reasons = fan_out(study_reasons, drug_studies, "study_id")
    return counts.join(
        mode_per_group(drug_reasons, ["drug_name"], "main_reason"), "drug_name", "left"
    )
