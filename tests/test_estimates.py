"""Tests for sketch error bounds and model quality on holdout data."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests.support import read_report, records, run_sql, write_export
from toxledger.plans import intake, models, sketches
from toxledger.sql_definitions import build_sql_query


def exact(query_name: str, export: str) -> pd.DataFrame:
    return run_sql(build_sql_query(query_name), export).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive_ranks = scores.rank()[labels.astype(bool)]
    positive_count = len(positive_ranks)
    return (positive_ranks.mean() - (positive_count + 1) / 2) / (
        len(labels) - positive_count
    )


@pytest.fixture(params=["medium_export", "odd_export"])
def export(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, export):
    estimates = intake.approx_column_cardinality(spark, export).collect()
    assert len(estimates) == 48
    for table, column, row_count, null_count, estimate in estimates:
        values = pq.read_table(f"{export}/{table}.parquet", columns=[column])[column]
        distinct_count = len(values.drop_null().unique())
        assert (row_count, null_count, estimate == 0) == (
            len(values),
            values.null_count,
            distinct_count == 0,
        )
        assert estimate == pytest.approx(distinct_count, rel=0.05, abs=2)


def test_distinct_events_per_drug_are_within_five_percent(spark, export):
    reports = exact("drug_studies", export).merge(exact("reported_events", export))
    expected = reports.groupby("drug_name").nunique()
    actual = to_pandas(sketches.approx_drug_event_variety(spark, export)).set_index(
        "drug_name"
    )
    assert actual.event_studies.to_dict() == expected.study_id.to_dict()
    assert actual.approx_events.to_dict() == pytest.approx(
        expected.ae_name_clean.to_dict(), rel=0.05
    )


def test_organ_model_matches_rule_labels_on_holdout(spark, medium_export, tmp_path):
    predictions = to_pandas(models.learn_organ_systems(spark, medium_export, tmp_path))
    holdout = predictions[predictions.row_role == "holdout"]
    accuracy = (holdout.predicted_organ_system == holdout.rule_organ_system).mean()
    assert accuracy >= 0.9
    assert read_report(tmp_path, "organ_model")["accuracy"] == pytest.approx(accuracy)


def test_termination_model_meets_auc_threshold(spark, medium_export):
    # Once an Observation has been used, the session can no longer be serialized along with a model.
    spark.range(1).observe(Observation(), count("*")).collect()
    predictions = to_pandas(models.learn_trial_termination(spark, medium_export))
    holdout = predictions[predictions.row_role == "holdout"]
    assert roc_auc(holdout.was_terminated, holdout.probability) >= 0.66


@pytest.fixture(scope="module")
def one_class_export(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("one_class"),
        studies=records("study_id status", ("A", "COMPLETED"), ("B", None)),
        adverse_events=records(
            "adverse_event_name severity", ("rash", "1"), ("fall", None)
        ),
        organ_keywords=records("rule_no organ_system keyword", (1, "Skin", "rash")),
    )


@pytest.mark.parametrize("awkward", ["odd_export", "one_class_export"])
@pytest.mark.parametrize(
    "job",
    [
        models.learn_missing_grades,
        models.learn_organ_systems,
        models.learn_trial_termination,
    ],
)
def test_models_return_valid_probabilities_with_degenerate_training_data(
    spark, request, job, awkward
):
    predictions = to_pandas(job(spark, request.getfixturevalue(awkward)))
    keys = predictions.iloc[:, 0]
    probabilities = predictions.iloc[:, -1]
    assert len(predictions) > 0 and keys.is_unique
    assert probabilities.between(0, 1).all()


def compute_exact_profiles(export: str) -> pd.DataFrame:
    organs = exact("drug_organ_profile", export)
    organs = organs[organs.groupby("drug_name").event_rows.transform("sum") >= 20]
    return organs.pivot(
        index="drug_name", columns="organ_system", values="organ_share"
    ).fillna(0)


def test_similar_drugs_approximate_exact_nearest_neighbors(spark, export):
    profiles = compute_exact_profiles(export)
    neighbors = to_pandas(models.similar_toxicity_drugs(spark, export))
    assert neighbors.groupby(
        "drug_name"
    ).neighbor_name.nunique().to_dict() == dict.fromkeys(profiles.index, 5)
    assert (neighbors.drug_name != neighbors.neighbor_name).all()

    distances = np.linalg.norm(profiles.values[:, None] - profiles.values, axis=2)
    drug_idx, neighbor_idx = (
        profiles.index.get_indexer(neighbors[column])
        for column in ("drug_name", "neighbor_name")
    )
    assert np.abs(neighbors.distance - distances[drug_idx, neighbor_idx]).max() < 1e-9
    exact_knn_distances = np.sort(distances)[drug_idx, neighbors.neighbor_no]
    assert (neighbors.distance <= 1.2 * exact_knn_distances + 0.01).mean() >= 0.98


def test_clusters_are_compact_and_converged(spark, export, tmp_path):
    profiles = compute_exact_profiles(export)
    assignments = to_pandas(
        models.cluster_toxicity_profiles(spark, export, tmp_path)
    ).set_index("drug_name")
    assert sorted(assignments.index) == sorted(profiles.index)
    assert assignments.cluster_id.between(0, 12).all()

    assignments = assignments.loc[profiles.index]
    centroids = profiles.groupby(assignments.cluster_id).mean()
    assigned_distances = np.linalg.norm(
        profiles.values - centroids.loc[assignments.cluster_id].values, axis=1
    )
    min_distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert np.abs(assignments.distance - assigned_distances).max() < 1e-9
    assert (assigned_distances <= min_distances + 1e-12).mean() >= 0.97
    assert (assigned_distances**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()
    report = read_report(tmp_path, "toxicity_clusters")
    assert sum(cluster["size"] for cluster in report.values()) == len(assignments)
