"""Jobs that report build metrics and inspect the build output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from toxledger.clinical import gold, quality
from toxledger.clinical.data import TrialData
from toxledger.clinical.drugs import standardize_drugs
from toxledger.clinical.events import collect_event_names
from toxledger.clinical.organs import find_primary_organs, with_primary_organ
from toxledger.clinical.rollup import DRUG, ROLLUP_RULES, roll_up
from toxledger.clinical.trials import drug_trials
from toxledger.operators.profiling import rank_most_frequent_values, count_values
from toxledger.operators.ranking import compute_exact_summary
from toxledger.operators.rows import drop_null_rows
from toxledger.operators.sieves import apply_bloom_filter
from toxledger.plans.publishing import GOLD_TABLE, SAMPLE_ROWS, save_coverage_report
from toxledger.plans.stages import build_drug_trials, with_toxicity
from toxledger.sources.scratch import materialize
from toxledger.sources.workspace import Workspace

CODED_TRIAL_FIELDS = [
    "study_source",
    "primary_toxic_organ_system",
    "trial_phase",
    "sex",
    "raw_phase",
    "raw_status",
]
CODED_EVENT_FIELDS = ["ae_name_clean", "severity_grade"]

# Maximum number of values shown per field in the distributions. Unlisted fields have no limit.
MAX_VALUES_PER_FIELD = {
    "study_source": 10,
    "primary_toxic_organ_system": 10,
    "ae_name_clean": 10,
    "raw_phase": 15,
    "raw_status": 15,
}


def _get_top_drugs(data: TrialData, count: int) -> DataFrame:
    """Return the gold columns and rank of the top ``count`` drugs without saving stage outputs.

    Ranking does not need the text columns, so it runs first and only the top drugs are rolled up.
    """
    source_columns = (rule.source for rule in ROLLUP_RULES.values())
    trials = materialize(
        build_drug_trials(data).select(DRUG, "row_no", *source_columns)
    )
    ranks = gold.get_top_ranks(
        gold.compute_rank_keys_from_trials(gold.select_scoring_inputs(trials)), count
    )
    ranks = materialize(ranks.select("drug_name", "drug_rank"))
    candidate_trials = apply_bloom_filter(
        trials, ranks.select(col("drug_name").alias(DRUG))
    )
    return materialize(roll_up(candidate_trials).join(ranks, "drug_name"))


def _build_gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _get_top_drugs(TrialData(spark, data_dir), gold.TARGET_DRUG_COUNT).drop(
        "drug_rank"
    )


def build_scoring_inputs(data: TrialData) -> DataFrame:
    """Build the drug-trial columns used to rank drugs."""
    trials = drug_trials(
        data.drugs,
        data.studies,
        data.conditions,
        data.dosage,
        with_primary_organ(collect_event_names(data.events), data.organ_rules),
    )
    return gold.select_scoring_inputs(trials)


def gold_coverage_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the fill rate and source of each gold table column."""
    return save_coverage_report(
        _build_gold_rows(spark, data_dir), Workspace(spark, work_dir)
    )


def gold_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 gold table rows with their rank, for review before a release."""
    return _get_top_drugs(TrialData(spark, data_dir), SAMPLE_ROWS).orderBy("drug_rank")


def unpack_gold_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Explode the gold table's JSON columns into typed rows, one per drug and listed event.

    If ``work_dir`` has no published gold table, the gold rows are built and saved there as a draft.
    """
    workspace = Workspace(spark, work_dir)
    if workspace.has(GOLD_TABLE):
        return gold.explode_events(workspace.load(GOLD_TABLE))
    return gold.explode_events(
        workspace.save(_build_gold_rows(spark, data_dir), "gold_draft")
    )


def toxicity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which toxicity and source fields registries populate and which need the literature."""
    data = TrialData(spark, data_dir)
    studies = with_toxicity(data.drugs.groupBy("study_id").count(), data)
    return quality.compute_toxicity_coverage(studies, weight=col("count"))


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each build step keeps, drops, links and parses."""
    data = TrialData(spark, data_dir)
    # Any study with an event row has a non-null event name list, so a placeholder value is enough.
    studies_with_events = data.events.select(
        "study_id", lit("").alias("adverse_event_names")
    )
    trials = drug_trials(
        standardize_drugs(data.raw("drugs")),
        data.studies,
        data.dosage,
        data.publications,
        drop_null_rows(studies_with_events).distinct(),
    )
    return quality.compute_build_metrics(trials)


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent raw and cleaned values of coded fields, to spot unmapped spellings."""
    data = TrialData(spark, data_dir)
    primary_organs = find_primary_organs(
        collect_event_names(data.events), data.organ_rules
    )
    studies = drug_trials(
        data.drugs.groupBy("study_id").count(), data.studies, primary_organs
    )
    trial_value_counts = count_values(studies, CODED_TRIAL_FIELDS, weight=col("count"))
    event_value_counts = count_values(data.events, CODED_EVENT_FIELDS, weight=lit(1))
    return rank_most_frequent_values(
        trial_value_counts.union(event_value_counts), MAX_VALUES_PER_FIELD
    )


def completeness_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drugs per completeness score, both overall and in the gold table."""
    scores = gold.compute_rank_keys_from_trials(
        build_scoring_inputs(TrialData(spark, data_dir))
    )
    return gold.compute_score_distribution(materialize(scores))


def size_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median enrollment and the median and max trials per gold drug as a sanity check."""
    trials = materialize(build_scoring_inputs(TrialData(spark, data_dir)))
    gold_drugs = gold.get_top_ranks(gold.compute_rank_keys_from_trials(trials))
    sample_sizes = trials.select(lit("size"), "sample_size")
    values = sample_sizes.union(gold_drugs.select(lit("trials"), "num_trials")).toDF(
        "measure", "value"
    )

    def get_statistic(measure: str, statistic: str) -> Column:
        return F.max(when(col("measure") == measure, col(statistic)))

    return compute_exact_summary(values, ["measure"], "value").agg(
        coalesce(get_statistic("size", "count"), lit(0)).alias("sized_rows"),
        get_statistic("size", "median").alias("median_sample_size"),
        coalesce(get_statistic("trials", "count"), lit(0)).alias("gold_drugs"),
        get_statistic("trials", "median").alias("median_trials"),
        get_statistic("trials", "max").cast("long").alias("max_trials"),
    )
