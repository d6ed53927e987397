"""Jobs that extract information from the text in the ``publications`` table."""

from pyspark.sql import Column, DataFrame, SparkSession

from toxledger.analytics.landscape import build_reading_list
from toxledger.clinical import gold
from toxledger.clinical.data import TrialData
from toxledger.clinical.drugs import select_drug_study_pairs
from toxledger.concurrency import run_concurrently
from toxledger.literature import statements
from toxledger.literature.fields import literature_fields
from toxledger.literature.sentences import tag_sentences
from toxledger.operators.joins import lookup
from toxledger.plans.reports import build_scoring_inputs
from toxledger.sources.scratch import materialize
from toxledger.sources.workspace import Workspace

LITERATURE_FIELDS_TABLE = "literature_fields"


def get_tagged_sentences(
    data: TrialData, sentence_filter: Column | None = None
) -> DataFrame:
    """Return publication sentences, optionally filtered, tagged with the drugs they refer to."""
    return tag_sentences(
        data.publication_texts, data.drugs, data.relations, sentence_filter
    )


def get_drug_publications(drugs: DataFrame, data: TrialData) -> DataFrame:
    """Return the reading list for ``drugs``, which must have one row per ``drug_name``."""
    drug_studies = lookup(
        data.drug_studies, drugs.select("drug_name"), "drug_name", how="left_semi"
    )
    return build_reading_list(drug_studies, data.relations, data.studies)


def tag_publication_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag sentences with drugs, whether or not those drugs' trials cite the publication."""
    return get_tagged_sentences(TrialData(spark, data_dir))


def extract_literature_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract dose-limiting toxicity and dose findings, with source sentences for curator review."""
    data = TrialData(spark, data_dir)
    return statements.findings(
        get_tagged_sentences(data, statements.mentions_finding())
    )


def literature_event_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract graded events from each drug's publications and flag those its trials also report."""
    data = TrialData(spark, data_dir)
    tagged_sentences = get_tagged_sentences(data, statements.mentions_grade())
    return statements.extract_graded_events(
        tagged_sentences, select_drug_study_pairs(data.drugs), data.events
    )


def fill_literature_fields(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target_count: int = gold.TARGET_DRUG_COUNT,
) -> DataFrame:
    """Extract dose-limiting toxicity, tolerated and recommended dose and dose pattern per gold drug.

    All values are quoted from publications cited by the drug's trials. For null values,
    ``evidence`` gives the reason. The result is saved separately from the gold table.
    """
    data = TrialData(spark, data_dir)
    ranks = gold.get_top_ranks(
        gold.compute_rank_keys_from_trials(build_scoring_inputs(data)), target_count
    )

    def extract_linked_findings() -> DataFrame:
        tagged_sentences = get_tagged_sentences(data, statements.mentions_finding())
        return materialize(statements.findings(tagged_sentences.where("is_linked")))

    drugs, findings = run_concurrently(
        spark, lambda: materialize(ranks), extract_linked_findings
    )
    publication_links = get_drug_publications(drugs, data)
    fields = literature_fields(
        drugs, publication_links, data.publication_texts, findings
    )
    return Workspace(spark, work_dir).save(fields, LITERATURE_FIELDS_TABLE)
