"""Machine learning jobs. The classifier jobs save their predictions and report holdout metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from toxledger.analytics.safety import compute_organ_profiles
from toxledger.clinical.data import TrialData
from toxledger.clinical.organs import classify_event_names
from toxledger.learning import predictions
from toxledger.learning.profiles import ToxicityProfiles
from toxledger.learning.tokens import HOLDOUT, evaluate_holdout
from toxledger.sources.workspace import Workspace


def learn_missing_grades(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on graded events to predict which ungraded events are grade 3 or higher."""
    data = TrialData(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    scored = workspace.save(
        predictions.predict_high_grade_probabilities(data.events), "grade_predictions"
    )
    workspace.report("grade_model", evaluate_holdout(scored, "is_high_grade"))
    return scored


def learn_organ_systems(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on event names labeled by keyword rules to predict organ systems for unmatched names."""
    data = TrialData(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    event_names = classify_event_names(data.events, data.organ_rules)
    scored = workspace.save(
        predictions.predict_organ_systems(event_names), "organ_predictions"
    )
    is_correct = col("predicted_organ_system").eqNullSafe(col("rule_organ_system"))
    holdout_metrics = scored.where(col("row_role") == HOLDOUT).agg(
        count("*").alias("holdout_names"), avg(is_correct.cast("int")).alias("accuracy")
    )
    workspace.report("organ_model", holdout_metrics.first().asDict())
    return scored


def learn_trial_termination(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on finished trials to predict the risk of early termination for the other trials."""
    data = TrialData(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    probabilities = predictions.predict_termination_probabilities(
        data.study_records, data.drug_studies
    )
    scored = workspace.save(probabilities, "termination_predictions")
    workspace.report("termination_model", evaluate_holdout(scored, "was_terminated"))
    return scored


def _build_toxicity_profiles(data: TrialData) -> ToxicityProfiles:
    return ToxicityProfiles(
        compute_organ_profiles(data.drug_studies, data.events, data.organ_rules)
    )


def similar_toxicity_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each drug's five approximate nearest neighbors by organ system event distribution."""
    return _build_toxicity_profiles(TrialData(spark, data_dir)).most_alike()


def cluster_toxicity_profiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster drugs by the distribution of their events across organ systems."""
    profiles = _build_toxicity_profiles(TrialData(spark, data_dir))
    assignments, clusters = profiles.cluster()
    cluster_summary = {
        cluster_id: {"size": size, "centre": dict(zip(profiles.systems, centroid))}
        for cluster_id, size, centroid in sorted(clusters.collect())
    }
    Workspace(spark, work_dir).report("toxicity_clusters", cluster_summary)
    return assignments
