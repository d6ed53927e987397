"""Test analyses and reports against small hand-computed cases. All data is synthetic."""

import numpy as np
import pytest

from tests.support import make_df, records, rows, write_export
from toxledger.plans import (
    catalog,
    dosing,
    landscape,
    networks,
    publishing,
    reports,
    safety,
    second_export,
    study_tables,
)
from toxledger.sources.workspace import Workspace

RULES = records(
    "rule_no organ_system keyword", (1, "Skin", "rash"), (2, "Gut", "nausea")
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on an export containing only the given rows and return its sorted output rows."""
    return lambda job, **tables: rows(
        job(spark, write_export(tmp_path / job.__name__, **tables))
    )


def listed(**drugs_by_study: str) -> list[dict]:
    """Build drug rows from each study's comma-separated drug names."""
    pairs = (
        (study, name)
        for study, names in drugs_by_study.items()
        for name in names.split(",")
    )
    return records("study_id drug_name", *pairs)


def test_signal_requires_at_least_three_studies_and_ratio_of_two(run):
    drugs = listed(**{f"S{i}": "" if i < 4 else "b" for i in range(12)})
    studies_by_event = {
        "at two": [0, 1, 2, 4, 5, 6],
        "below two": [0, 1, 2, 4, 5, 6, 7],
        "two studies": [0, 1, 4],
        "nowhere else": [0, 1, 2],
        "everywhere": [*range(12), 0, 99],
    }
    event_rows = (
        (f"S{i}", name) for name, studies in studies_by_event.items() for i in studies
    )
    events = records("study_id adverse_event_name", *event_rows)
    assert run(safety.drug_event_signals, drugs=drugs, adverse_events=events) == [
        ("", "At Two", 3, 1, 3, 5, 2.0, 1.5)
    ]


def test_aggregates_events_per_drug(run):
    events = records(
        "study_id adverse_event_name num_affected num_at_risk severity serious",
        ("S1", "rash", "1", "10", "3", "yes"),
        ("S2", "RASH", "4", "40", "1", "no"),
        ("S1", "nausea", "5", "10", None, None),
        ("S1", "", "5", "10", None, None),
        ("S2", "ache", "n/a", "10", "2", None),
        ("S2", "fall", "11", "10", None, None),
        ("S2", None, "9", "10", None, None),
        (None, "rash", "9", "10", None, None),
    )
    tables = {"drugs": listed(S1="a,A", S2="a", S3="b"), "adverse_events": events}
    assert run(safety.drug_top_events, **tables) == [
        ("A", 1, "Rash", 2, 10.0, 3.0),
        ("A", 2, "Fall", 1, 100.0, None),
        ("A", 3, "", 1, 50.0, None),
        ("A", 4, "Nausea", 1, 50.0, None),
        ("A", 5, "Ache", 1, None, 2.0),
    ]
    assert run(safety.drug_event_incidence, **tables) == [
        ("A", "", 1, 5, 10, 50.0),
        ("A", "Nausea", 1, 5, 10, 50.0),
        ("A", "Rash", 2, 5, 50, 10.0),
    ]
    assert run(safety.drug_organ_profile, **tables, organ_keywords=RULES) == [
        ("A", "Gut", 1, 1, 0, 0, 1 / 3),
        ("A", "Skin", 2, 2, 1, 1, 2 / 3),
    ]


def test_drug_doses_and_toxicity_trend(run):
    arms = records(
        "study_id intervention_type intervention_name",
        ("S1", "Drug", "Alpha 10 mg"),
        ("S2", "Drug", "alpha 5 mg"),
        ("S2", "Drug", "PREALPHA 20 mg"),
        ("S3", "Drug", "Alpha 40 mg"),
        ("S3", "Drug", "Alpha 1 g"),
        ("S3", "Drug", "Alpha 0 mg"),
        ("S3", "Device", "Alpha 99 mg"),
        ("S4", "Drug", "Alpha 77 mg"),
    )
    grades = [("S1", "1"), ("S2", "2"), ("S2", "3"), ("S3", "4"), ("S3", None)]
    tables = {
        "drugs": listed(S1="alpha,", S2="alpha,alpha", S3="alpha", S4="beta"),
        "disposition": arms,
        "adverse_events": records("study_id severity", *grades),
    }
    assert run(dosing.drug_own_doses, **tables) == [
        ("Alpha", "g", 1, 1, 1.0, 1.0, 1.0),
        ("Alpha", "mg", 4, 3, 5.0, 15.0, 40.0),
    ]
    (trend,) = run(dosing.dose_toxicity_trend, **tables)
    assert trend == ("Alpha", "mg", 3, 0.5, pytest.approx(0.5))


def test_matches_drugs_to_mechanism_catalog(run):
    tables = {
        "drugs": records(
            "study_id drug_name drugbank_id drug_moa_id",
            ("S1", "alphamab", "DB1", None),
            ("S1", "alphamob", "DB1", "own"),
            ("S2", "alphamob", None, None),
            ("S2", "", "", None),
        ),
        "drug_moa": records(
            "drugbank_id drug_moa_id drug_name target_name",
            (" DB1", None, "alphamub", "kinase"),
            ("DB1", "M2", "alphamab", "Channel"),
            ("DB1", "M1", None, "kinase"),
            ("", "M9", "", "pump"),
        ),
        "adverse_events": records(
            "study_id adverse_event_name severity",
            ("S1", "rash", "3"),
            ("S2", "nausea", None),
        ),
        "organ_keywords": RULES,
    }
    assert run(catalog.lookup_drug_mechanisms, **tables) == [
        ("", "", None, None, None, 0),
        ("Alphamab", "DB1", "M2", "lookup", "Channel; kinase", 2),
        ("Alphamob", "DB1", "own", "drugs", "Channel; kinase", 2),
    ]
    assert run(catalog.mechanism_target_safety, **tables) == [
        ("Channel", 2, 2, 1, 1, "Gut"),
        ("kinase", 2, 2, 1, 1, "Gut"),
    ]
    assert run(catalog.match_names_to_catalog, **tables) == [
        ("Alphamob", "Alphamab", 1, 2)
    ]


def test_trial_landscape_aggregates(run):
    tables = {
        "drugs": listed(NCT1="a,a", NCT2="a", NCT3=""),
        "studies": records(
            "study_id phase start_year enrollment",
            ("NCT1", "PHASE1", 2020, "10"),
            ("NCT2", "PHASE2/PHASE3", 2018, "n/a"),
            ("NCT1", "PHASE4", 1990, "999"),
        ),
        "conditions": records(
            "study_id condition_mesh_id",
            *((f"NCT{n}", "D1") for n in (1, 1, 2, 3)),
            ("NCT2", None),
        ),
        "relations": records(
            "study_id relation_type related_id",
            *((f"NCT{n}", "pubmed", "P1") for n in (2, 1, 1)),
            ("NCT2", "pubmed", ""),
            ("NCT3", "grant", "G1"),
        ),
        "outcomes": records(
            "study_id outcome_type why_stopped",
            ("NCT1", "stopped", " Safety"),
            ("NCT1", "stopped", "funding"),
            ("NCT2", "positive", "safety"),
        ),
    }
    assert run(landscape.drug_indication_phases, **tables) == [
        ("", "D1", 1, 0, None, None),
        ("A", "D1", 2, 10, 2018, "II/III"),
    ]
    assert run(landscape.drug_publication_list, **tables) == [
        ("A", "P1", 2, "NCT1", True)
    ]
    assert run(landscape.drug_stop_reasons, **tables) == [
        ("A", 2, 1, 1, 0.5, "funding")
    ]
    assert run(landscape.trial_landscape_totals, **tables)[:5] == [
        (0, None, None, None, 4, 2, 3, 2),
        (1, "clinicaltrials.gov", None, None, 4, 2, 3, 2),
        (2, "clinicaltrials.gov", None, None, 1, 1, 1, 0),
        (2, "clinicaltrials.gov", "I", None, 2, 1, 1, 1),
        (2, "clinicaltrials.gov", "II/III", None, 1, 1, 1, 1),
    ]


def test_synonyms_link_transitively_on_either_non_empty_identifier(run):
    drugs = records(
        "study_id drug_name drugbank_id rx_normalized_name",
        ("S1", "c", "DB1", None),
        ("S1", "b", "DB1 ", "rx"),
        ("S2", "d", "", "rx"),
        ("S3", "e", "", "DB1"),
        ("S4", "", "DB1", None),
    )
    assert run(networks.drug_synonym_groups, drugs=drugs) == [
        *((name, "B", 3, 2) for name in "BCD"),
        ("E", "E", 1, 1),
    ]


def test_combines_exports_and_derives_high_grade_from_serious_flag(run):
    tables = {
        "adverse_events": records(
            "row_no study_id adverse_event_name serious",
            (9, "S1", "rash", "y"),
            (8, None, "x", "y"),
        ),
        "alt_adverse_events": records(
            "study_id event_name is_serious",
            ("S1", "cough", True),
            ("S1", "RASH", None),
            ("S2", None, False),
        ),
        "alt_drugs": records(
            "study_id name", ("S1", "a"), ("S2", ""), ("S3", "a"), ("S1", "Placebo")
        ),
    }
    assert run(second_export.combine_event_exports, **tables) == [
        ("S1", 1, 2, "Rash; Cough", 2, 2),
        ("S2", 0, 1, "", 0, 0),
    ]
    assert run(second_export.high_grade_from_serious, **tables) == [
        (1, "S1", "A", 1, True),
        (2, "S2", "", 0, False),
        (3, "S3", "A", None, False),
    ]


def test_extreme_numbers_are_formatted_without_scientific_notation(run):
    events = records(
        "study_id adverse_event_name severity num_affected num_at_risk",
        ("S1", None, "1e19", "1", "2"),
        ("S1", '"grade":"1"', "0.0005", "-200000", "1"),
        ("S1", None, "2e19", None, None),
        ("S1", None, "2e19", None, None),
    )
    tables = {"drugs": listed(S1="a"), "adverse_events": events}
    grade_1e19 = "1" + "0" * 19
    grade_2e19 = "2" + "0" * 19
    assert run(study_tables.study_severity_histogram, **tables) == [
        ("S1", f'{{"grade_0":1,"grade_{grade_1e19}":1,"grade_{grade_2e19}":2}}')
    ]
    second_event_json = (
        r'{"name":"\"Grade\":\"1\"","frequency_pct":-20000000.0,"grade":0}'
    )
    assert run(study_tables.study_top_events, **tables) == [
        ("S1", f'[{{"frequency_pct":50.0,"grade":{grade_1e19}}},{second_event_json}]')
    ]
    assert run(reports.unpack_gold_events, **tables) == [
        ("A", 1, None, 50.0, None, 1),
        ("A", 2, '"Grade":"1"', -2e7, 0, 1),
    ]
    assert run(reports.value_distributions, **tables) == [
        ("ae_name_clean", '"Grade":"1"', 1, 1),
        ("severity_grade", "0.0005", 1, 2),
        ("severity_grade", f"{grade_1e19}.0", 1, 3),
        ("severity_grade", f"{grade_2e19}.0", 2, 1),
        ("study_source", "other", 1, 1),
    ]


def test_medians_are_weighted_by_drug_rows(run):
    studies = records("study_id enrollment", ("S1", "10"), ("S2", "25"), ("S3", "many"))
    drugs = listed(S1="a,b,placebo", S2="a,a", S3="a")
    assert run(reports.size_medians, drugs=drugs, studies=studies) == [
        (4, 17.5, 2, 2.0, 3)
    ]


def test_code_inference_requires_strict_majority(run):
    event_rows = [("rash", "1"), ("rash", " 1"), ("rash", "2"), ("rash", " ")]
    event_rows += [("itch", "2"), ("itch", "3"), ("itch", None), ("", "9"), (None, "1")]
    events = records("adverse_event_name meddra_id", *event_rows)
    assert [
        row[2:] for row in run(safety.harmonize_event_codes, adverse_events=events)
    ] == [
        ("Rash", "1", "reported", "Rash"),
        ("Rash", "1", "reported", "Rash"),
        ("Rash", "2", "reported", "Itch"),
        ("Rash", "1", "inferred", "Rash"),
        ("Itch", "2", "reported", "Itch"),
        ("Itch", "3", "reported", "Itch"),
        ("Itch", None, None, None),
        ("", "9", "reported", None),
        (None, "1", "reported", "Rash"),
    ]


def test_repair_keeps_first_row_per_drug_name(spark, tmp_path):
    dirty_df = make_df(
        spark,
        "drug_name string, place int, total_sample_size double",
        [
            ("A", 2, 9e6),
            ("A", 1, 1e6),
            (None, 3, 9e6),
            (None, 4, 0.0),
            ("", 5, 1_000_001.0),
        ],
    )
    workspace = Workspace(spark, tmp_path)
    assert rows(publishing.repair_drug_table(dirty_df, ["place"], workspace)) == [
        ("duplicate_names", "WARN", 2, 3),
        ("huge_totals", "NOTE", 1, 2),
        ("null_names", "WARN", 1, 2),
    ]
    assert rows(workspace.load("repaired_drugs")) == [
        ("", 5, 1_000_001.0),
        ("A", 1, 1e6),
    ]
