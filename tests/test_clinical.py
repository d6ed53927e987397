"""Tests for study and drug table edge cases that random data would rarely or never cover."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, make_df, make_raw_df, rows
from toxledger.clinical import events, organs, quality, rollup, studies
from toxledger.clinical.data import TrialData
from toxledger.plans.second_export import field_mapping_report
from toxledger.sources.fields import EVENT_FIELDS, FieldMapping


def test_field_mapping_uses_first_matching_alias_and_is_case_sensitive(spark):
    df = make_df(
        spark, "term string, event_name string, Severity string", [("x", None, "3")]
    )
    mapping = FieldMapping(df, EVENT_FIELDS)
    assert mapping.sources["adverse_event_name"] == "event_name"
    assert rows(df.select(mapping["adverse_event_name"], mapping["severity"])) == [
        (None, None)
    ]


def test_field_mapping_report_counts_nulls_in_source_column(spark, odd_export):
    drugs = pq.read_table(f"{odd_export}/alt_drugs.parquet")
    row_count = len(drugs)
    null_count = drugs["name"].null_count
    mapping = {
        row[:2]: row[2:] for row in rows(field_mapping_report(spark, odd_export))
    }
    assert len(mapping) == 25 and null_count > 0
    assert mapping["drugs", "drug_name"] == (
        "name",
        row_count - null_count,
        null_count,
        row_count,
    )
    assert mapping["drugs", "drug_description"] == (None, 0, 0, row_count)


def test_falls_back_to_unlabelled_links_only_if_none_is_labelled_as_publication(spark):
    def collect_first_publications(*extra_rows):
        input_rows = [
            ("A", "sibling", None),
            ("A", None, "7"),
            ("A", "grant", "1"),
            *extra_rows,
        ]
        relations_df = make_raw_df(
            spark, "relations", "study_id relation_type related_id", *input_rows
        )
        return rows(studies.get_first_publications(relations_df))

    assert collect_first_publications() == [("A", "7")]
    assert collect_first_publications(("B", "PubMed", None)) == [("B", None)]
    assert collect_first_publications((None, "pubmed", None)) == []


def test_missing_columns_yield_null_while_null_values_yield_empty_string(spark):
    conditions_df = make_raw_df(spark, "conditions", "study_id", ("A",))
    assert rows(
        studies.collect_study_conditions(conditions_df.drop("condition_mesh_id"))
    ) == [("A", "", None)]

    raw_df = make_raw_df(spark, "adverse_events", "study_id", ("A",))
    assert rows(events.compute_severity_indicators(events.clean_events(raw_df))) == [
        ("A", 0, None)
    ]
    no_serious_column_df = events.clean_events(raw_df.drop("serious"))
    assert rows(events.compute_severity_indicators(no_serious_column_df)) == [
        ("A", None, None)
    ]


def test_all_arms_are_drug_arms_when_intervention_type_column_is_missing(spark):
    arms_df = make_raw_df(
        spark, "disposition", "study_id intervention_name", ("A", "Pump")
    )
    assert rows(studies.collect_study_interventions(arms_df)) == []
    assert rows(
        studies.collect_study_interventions(arms_df.drop("intervention_type"))
    ) == [("A", "Pump", 1)]


def test_histogram_keys_sort_numerically_and_keep_count_of_highest_grade(spark):
    grades = [("A", grade) for grade in ("10", "2", "2", "2.5", "3", "3.0", "mild")]
    cleaned_df = events.clean_events(
        make_raw_df(spark, "adverse_events", "study_id severity", *grades)
    )
    assert rows(events.summarize_severity(cleaned_df)) == [
        ("A", '{"grade_2":1,"grade_3":2,"grade_10":1}', 0, True)
    ]


def test_organ_rules_use_first_substring_match(spark):
    keywords = [
        *(("Gastrointestinal", keyword) for keyword in ("abdom", "naus", "vomit")),
        ("Hepatobiliary", "liver"),
        ("Skin/Subcutaneous", "rash"),
        ("Cardiac", "tension"),
        ("Respiratory", "pulmo"),
        ("Renal/Urinary", "renal"),
        ("Musculoskeletal", "back"),
        ("General/Constitutional", "pain"),
        ("Endocrine", "adrenal"),
    ]
    expected = {
        "Abdominal Pain": "Gastrointestinal",
        "Back Pain": "Musculoskeletal",
        "Chest Pain": "General/Constitutional",
        "Adrenal Insufficiency": "Renal/Urinary",
        "Pulmonary Hypertension": "Cardiac",
        "Premature Delivery": "Hepatobiliary",
        "Fall": None,
    }
    rule_rows = [(rule_no, *rule) for rule_no, rule in enumerate(keywords)]
    keywords_df = make_raw_df(
        spark, "organ_keywords", "rule_no organ_system keyword", *rule_rows
    )
    rules = organs.OrganRules(keywords_df)
    tagged_df = rules.tag(make_df(spark, "ae_name_clean string", zip(expected)))
    assert dict(tagged_df.drop("keyword").collect()) == expected

    summary_rows = [
        ("tie", "Rash; Nausea"),
        ("majority", "Rash; Nausea; Vomiting"),
        ("none", "Fall"),
    ]
    summaries_df = make_df(
        spark, "study_id string, adverse_event_names string", summary_rows
    )
    assert rows(organs.find_primary_organs(summaries_df, rules)) == [
        ("majority", "Gastrointestinal"),
        ("tie", "Skin/Subcutaneous"),
    ]


def test_join_based_organ_rules_match_compiled_rules(spark, odd_export):
    data = TrialData(spark, odd_export)
    join_based_rules = organs.OrganRules(data.stored("organ_keywords"), max_compiled=2)
    assert_same_rows(
        join_based_rules.tag(data.events), data.organ_rules.tag(data.events)
    )


@pytest.mark.parametrize("max_compiled", [0, 10])
def test_keywords_match_literally_even_if_empty(spark, max_compiled):
    keywords = [(1, "Odd", "${x}'"), (2, "Dot", "."), (3, "Rest", "")]
    keywords_df = make_raw_df(
        spark, "organ_keywords", "rule_no organ_system keyword", *keywords
    )
    expected = {"A${X}'": "Odd", "a.": "Dot", "a": "Rest", "": "Rest", None: None}
    names_df = make_df(spark, "ae_name_clean string", zip(expected))
    tagged_df = organs.OrganRules(keywords_df, max_compiled).tag(names_df)
    assert dict(tagged_df.drop("keyword").collect()) == expected


def test_rollup_skips_missing_columns_and_applies_per_column_list_limits(spark):
    input_rows = [("A", -i, f"route{i}", f"phase{i}") for i in range(7)]
    trials_df = make_df(
        spark,
        "drug_name_clean string, row_no bigint, route string, trial_phase string",
        input_rows,
    )
    assert rollup.roll_up(trials_df).first().asDict() == {
        "drug_name": "A",
        "trial_phases": "phase6; phase5; phase4; phase3; phase2; phase1; phase0",
        "routes": "route6; route5; route4; route3; route2",
    }


def test_audit_includes_empty_tables(spark):
    empty_df = make_raw_df(spark, "drugs", "study_id")
    audit_df = quality.audit_study_ids({"drugs": empty_df}, empty_df)
    assert rows(audit_df) == [("drugs", 0, 0, 0, 0, 0, 0, None, None)]


@pytest.mark.parametrize(
    ("filled", "tier"), [(51, "good"), (50, "mid"), (11, "mid"), (10, "low")]
)
def test_coverage_tiers(spark, filled, tier):
    df = spark.range(100).select((col("id") < filled).alias("fda_approved"))
    assert quality.coverage_report(df).first().tier == tier
