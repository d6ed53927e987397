"""Stages 9 and 10: rank drugs by completeness and publish the top-ranked ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import median

from toxledger.clinical import gold, quality
from toxledger.clinical.gold import TARGET_DRUG_COUNT
from toxledger.clinical.rollup import roll_up
from toxledger.concurrency import run_concurrently
from toxledger.operators.ordered import SortOrder
from toxledger.plans.stages import enrich_drug_trials
from toxledger.sources.workspace import Workspace

ALL_DRUGS_TABLE = "all_drugs"
TOP_DRUGS_TABLE = "top_drugs"
GOLD_TABLE = "gold_table"

# Number of top-ranked rows exported as a preview.
SAMPLE_ROWS = 50


def save_rankings(
    drug_trials: DataFrame, workspace: Workspace, target_count: int
) -> DataFrame:
    """Save the all-drugs and top-drugs tables, and return the all-drugs table."""
    all_drugs = workspace.save(
        gold.with_completeness_score(roll_up(drug_trials)), ALL_DRUGS_TABLE
    )
    top_drugs = gold.top_drugs(all_drugs, target_count).drop("drug_rank")
    score_distribution, _ = run_concurrently(
        workspace.spark,
        gold.compute_score_distribution(all_drugs, target_count).collect,
        lambda: workspace.save(top_drugs, TOP_DRUGS_TABLE),
    )
    gold_scores = [
        row.completeness_score for row in score_distribution if row.gold_drugs
    ]
    metrics = {
        "drugs_per_score": {
            row.completeness_score: row.num_drugs for row in sorted(score_distribution)
        },
        "lowest_score_kept": min(gold_scores, default=None),
    }
    workspace.report("ranking", metrics)
    return all_drugs


def save_coverage_report(gold_table: DataFrame, workspace: Workspace) -> DataFrame:
    """Export the coverage report and report the number of columns in each coverage tier."""
    coverage = workspace.save_csv(
        quality.coverage_report(gold_table), "coverage_report"
    )
    tier_counts = dict(quality.summarize_coverage(coverage).collect())
    workspace.report(
        "coverage",
        {
            f"{tier}_columns": tier_counts.get(tier, 0)
            for tier in quality.COVERAGE_TIERS
        },
    )
    return coverage


def repair_drug_table(
    drugs: DataFrame, order: SortOrder, workspace: Workspace
) -> DataFrame:
    """Validate a drug table from any source, save the repaired table and return the check results."""
    repaired, check_results = gold.validate_drugs(drugs, order)
    workspace.save(repaired, "repaired_drugs")
    return check_results


def _report_trials_per_drug(gold_table: DataFrame, workspace: Workspace) -> None:
    if "num_trials" in gold_table.columns:
        median_trials, max_trials = gold_table.agg(
            median("num_trials"), F.max("num_trials")
        ).first()
        workspace.report(
            "trials_per_drug", {"median": median_trials, "max": max_trials}
        )


def publish_gold_table(top_drugs: DataFrame, workspace: Workspace) -> DataFrame:
    """Validate the top drugs, write all exports and return the gold table read back from CSV.

    Validation failures are reported and repaired where possible. They never block the export.
    """
    conformed, schema_diff = gold.conform_schema(top_drugs)
    order = gold.rank_order(conformed)
    repaired, check_results = gold.validate_drugs(conformed, order)
    check_rows, published = run_concurrently(
        workspace.spark,
        check_results.collect,
        lambda: workspace.save(repaired.orderBy(*order), GOLD_TABLE),
    )
    workspace.report(
        "validation", schema_diff | {"checks": [row.asDict() for row in check_rows]}
    )

    ranked = published.orderBy(*order)
    exported, *_ = run_concurrently(
        workspace.spark,
        lambda: workspace.save_csv(ranked, GOLD_TABLE),
        lambda: workspace.save_csv(ranked.limit(SAMPLE_ROWS), "sample_rows"),
        lambda: save_coverage_report(published, workspace),
        lambda: _report_trials_per_drug(published, workspace),
    )
    # Published names are never null, so any null read back from the CSV was an empty string.
    return exported.fillna({"drug_name": ""})


def aggregate_to_drugs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target_count: int = TARGET_DRUG_COUNT,
) -> DataFrame:
    """Run the build through stage 9 and return one row per drug with its completeness score and rank."""
    workspace = Workspace(spark, work_dir)
    drug_trials = enrich_drug_trials(spark, data_dir, workspace.folder)
    return gold.with_drug_rank(save_rankings(drug_trials, workspace, target_count))


def validate_and_export(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target_count: int = TARGET_DRUG_COUNT,
) -> DataFrame:
    """Run the build through stage 10 and return the gold table as consumers would read it from CSV."""
    workspace = Workspace(spark, work_dir)
    save_rankings(
        enrich_drug_trials(spark, data_dir, workspace.folder), workspace, target_count
    )
    return publish_gold_table(workspace.load(TOP_DRUGS_TABLE), workspace)
