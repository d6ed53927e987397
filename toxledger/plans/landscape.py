"""Jobs that summarize the trial landscape: indications, phases, publications and early stops."""

from pyspark.sql import DataFrame, SparkSession

from toxledger.analytics import landscape
from toxledger.clinical.data import TrialData
from toxledger.clinical.studies import get_study_mesh_ids
from toxledger.sources.workspace import Workspace


def drug_indication_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial count, participant count and highest phase per drug and indication."""
    data = TrialData(spark, data_dir)
    mesh_ids = get_study_mesh_ids(data.stored("conditions"))
    return landscape.summarize_indication_progress(
        data.drug_studies, mesh_ids, data.studies
    )


def trial_landscape_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drugs, trials and literature links by registry, phase and start year, with subtotals."""
    data = TrialData(spark, data_dir)
    return landscape.compute_landscape_totals(
        data.drugs, data.studies, data.publications
    )


def drug_publication_list(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export all publications linked to each drug's trials as a reading list for curators."""
    data = TrialData(spark, data_dir)
    publications = landscape.build_reading_list(
        data.drug_studies, data.relations, data.studies
    )
    exported = Workspace(spark, work_dir).save_csv(publications, "publication_links")
    # Names and IDs are never null, so any null read back from the CSV was an empty string.
    return exported.fillna("", ["drug_name", "first_study_id"])


def drug_stop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each drug's trials were stopped, overall and for safety reasons."""
    data = TrialData(spark, data_dir)
    return landscape.summarize_stop_reasons(data.drug_studies, data.stored("outcomes"))
