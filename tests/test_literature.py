"""Tests for literature extraction against hand-computed cases and pure-Python reference implementations.

The abstracts and drugs in this module are synthetic.
"""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    records,
    rows,
    run_sql,
    write_export,
)
from toxledger.clinical.data import TrialData
from toxledger.literature import statements
from toxledger.plans import build, literature
from toxledger.sources.scratch import materialize
from toxledger.sources.workspace import Workspace
from toxledger.sql_definitions import build_sql_query

ABSTRACTS = [
    ("P1", None),
    (
        "P1",
        "Aims. The MTD of alpha was 10 mg. The MTD of BETA was 500 mg;  Its RP2D was 1,200mg.",
    ),
    ("P1", "A later version says that the MTD of alpha was 99 mg."),
    (
        "P2",
        "Alpha is a pill. Two DLTs occurred, both grade 4 rash that did not resolve.",
    ),
    (
        "P3",
        "Alpha XR beat placebo. 80 mg was too toxic, so 60 mg was the MTD. No DLTs were seen.",
    ),
    (
        "P4",
        "Beta: the objective was an MTD of 1 g. Its recommended dose (RP2D) was not set.",
    ),
    (
        "P5",
        "Beta toxicity was dose-related. Toxicity was not dose dependent. No grade 3 rash.",
    ),
    ("P6", "Alpha caused grade ≥3 rash on arms, grade 1-2 cough and grade 2 rashes."),
    ("P7", "The MTD of ace was 7 mg."),
    ("P8", ""),
    ("", "The MTD of alpha was 8 mg."),
]
EXAMPLE_TABLES = {
    "drugs": records(
        "study_id drug_name drugbank_id",
        *(("S1", name, None) for name in ("alpha", "alpha xr", "beta", "ace", "")),
        ("S2", "gamma", "DB1"),
        ("S3", "delta", None),
        ("S4", "beta", None),
    ),
    "relations": records(
        "study_id relation_type related_id",
        *(("S1", "pubmed", f"P{number}") for number in (1, 2, 3, 4, 5, 6, 8)),
        ("S2", "pubmed", "P9"),
    ),
    "adverse_events": records(
        "study_id adverse_event_name severity",
        ("S1", "rash", None),
        ("S4", "rash on arms", "1"),
        ("S4", "cough", None),
    ),
    "drug_moa": records("drug_moa_id drugbank_id", ("M1", " DB1")),
    "publications": records("pmid_or_doi text", *ABSTRACTS),
}
DLT_SENTENCE = "Two DLTs occurred, both grade 4 rash that did not resolve."
EXPECTED_FIELDS = [
    ("", None, None, None, None, None, None, 7, 7, "no_finding"),
    ("Ace", None, None, None, None, None, None, 7, 7, "no_finding"),
    ("Alpha", True, DLT_SENTENCE, "10 mg", None, None, "P1", 7, 7, "text"),
    ("Alpha Xr", False, None, "60 mg", None, None, "P3", 7, 7, "text"),
    ("Beta", None, None, "500 mg", "1200 mg", "mixed", "P1", 7, 7, "text"),
    ("Delta", None, None, None, None, None, None, 0, 0, "no_publication"),
    ("Gamma", None, None, None, None, None, None, 1, 0, "no_text"),
]


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("abstracts"), **EXAMPLE_TABLES)


def test_findings_are_attributed_to_the_correct_drug(spark, example):
    assert rows(literature.fill_literature_fields(spark, example)) == EXPECTED_FIELDS


def test_fields_are_extracted_from_linked_sentences_only(spark, example, monkeypatch):
    is_linked_values = []
    original_findings = statements.findings

    def findings_spy(tagged_df):
        is_linked_values.extend(rows(tagged_df.select("is_linked").distinct()))
        return original_findings(tagged_df)

    monkeypatch.setattr(statements, "findings", findings_spy)
    literature.fill_literature_fields(spark, example)
    assert is_linked_values == [(True,)]


def test_missing_publications_table_yields_null_fields_with_reason(spark, tmp_path):
    export = write_export(tmp_path, **EXAMPLE_TABLES)
    (tmp_path / "publications.parquet").unlink()
    actual = rows(
        literature.fill_literature_fields(spark, export).drop("drug_name").distinct()
    )
    reasons = [(0, 0, "no_publication"), (1, 0, "no_text"), (7, 0, "no_text")]
    assert actual == [(None,) * 6 + reason for reason in reasons]


def test_completion_fills_only_missing_values_without_rewriting_gold_table(
    spark, example, tmp_path
):
    completed = build.complete_gold_table(spark, example, tmp_path).toArrow()
    gold_table = Workspace(spark, tmp_path).load("gold_table").toArrow()
    gold_rows_by_drug = {row["drug_name"]: row for row in gold_table.to_pylist()}
    changes = {
        (row["drug_name"], column): value
        for row in completed.to_pylist()
        for column, value in row.items()
        if value != gold_rows_by_drug[row["drug_name"]][column]
    }
    extracted_columns = (
        "has_dlt",
        "dlt_description",
        "mtd_value",
        "rp2d_value",
        "dose_toxicity_pattern",
    )
    expected = {
        (row[0], name): value
        for row in EXPECTED_FIELDS
        for name, value in zip(extracted_columns, row[1:])
    }
    assert (completed.column_names, len(completed)) == (
        gold_table.column_names,
        len(gold_table),
    )
    assert changes == {
        cell: value for cell, value in expected.items() if value is not None
    } | {
        ("Alpha", "drug_description"): "Alpha is a pill.",
        ("Alpha", "severity_grades"): '{"grade_1":1,"grade_3":1,"grade_4":1}',
        ("Gamma", "drug_moa_id"): "M1",
    }
    assert rows(Workspace(spark, tmp_path).load("literature_events")) == [
        ("Alpha", "Cough", 1, 1, False),
        ("Alpha", "Rash", 4, 1, True),
        ("Alpha", "Rash On Arms", 3, 1, False),
    ]

    gold_mtimes = get_file_mtimes(tmp_path / "gold_table.parquet")
    assert_same_rows(build.complete_gold_table(spark, example, tmp_path), completed)
    assert get_file_mtimes(tmp_path / "gold_table.parquet") == gold_mtimes
    for name in ("gold_publication_links", "completed_gold_table"):
        assert (
            next((tmp_path / f"{name}.csv").glob("part-*"))
            .read_text()
            .startswith("drug_name,")
        )


@pytest.fixture(scope="module")
def tagged(spark, medium_export):
    return materialize(literature.tag_publication_sentences(spark, medium_export))


def is_word_char(char: str) -> bool:
    return char.isalpha() or char.isdecimal() or char == "_"


def find_name_spans(names, text: str, starts) -> list[tuple[int, int]]:
    ends = [
        end for end in range(1, len(text) + 1) if not is_word_char(text[end : end + 1])
    ]
    return [
        (start, end) for start in starts for end in ends if text[start:end] in names
    ]


def test_sentence_tags_match_reference_implementation(tagged, medium_export):
    names = run_sql(build_sql_query("drug_rows"), medium_export)[
        "drug_name_clean"
    ].to_pylist()
    names = {name.lower(): name for name in names if name}
    links = {
        row[:2]
        for row in rows(
            run_sql(build_sql_query("drug_publication_list"), medium_export)
        )
    }
    first_row_by_paper = {}
    for row in (
        pq.read_table(f"{medium_export}/publications.parquet")
        .sort_by("row_no")
        .to_pylist()
    ):
        if row["pmid_or_doi"] and row["text"] is not None:
            first_row_by_paper.setdefault(row["pmid_or_doi"], row)

    expected = []
    for paper_id, row in first_row_by_paper.items():
        sentences = filter(
            None, map(str.strip, re.split(r"(?<=[.;!?])\s", row["text"]))
        )
        drugs = set()
        for sentence_no, sentence in enumerate(sentences, 1):
            lowered = sentence.lower()
            starts = [
                i for i in range(len(lowered)) if not is_word_char(lowered[i - 1 : i])
            ]
            spans = find_name_spans(names, lowered, starts)
            maximal_spans = [
                (a, b)
                for a, b in spans
                if sum(c <= a and b <= d for c, d in spans) == 1
            ]
            drugs = {names[lowered[a:b]] for a, b in maximal_spans} or drugs
            sentence_fields = (row["row_no"], sentence, bool(maximal_spans))
            expected += [
                (
                    paper_id,
                    sentence_no,
                    drug,
                    *sentence_fields,
                    (drug, paper_id) in links,
                )
                for drug in drugs
            ]
    assert rows(tagged) == sorted(expected)


def test_graded_events_match_reference_implementation(spark, tagged, medium_export):
    data = TrialData(spark, medium_export)
    names = {
        name.lower(): name
        for (name,) in rows(data.events.select("ae_name_clean"))
        if name
    }
    reported_pairs = data.drug_studies.join(data.events, "study_id").select(
        "drug_name", "ae_name_clean"
    )
    reported_pairs = set(rows(reported_pairs))
    paper_ids_by_key = defaultdict(set)
    for row in tagged.where("is_linked").collect():
        lowered = row.sentence.lower()
        for match in re.finditer(r"\bgrade\s+≥?([1-5])([/-][1-5])?\s+", lowered):
            spans = find_name_spans(names, lowered, [match.end()])
            if spans and not re.search(r"\b(no|without)\s+$", lowered[: match.start()]):
                event = names[lowered[slice(*max(spans))]]
                paper_ids_by_key[row.drug_name, event, int(match[1])].add(
                    row.pmid_or_doi
                )
    expected = sorted(
        (*key, len(ids), key[:2] in reported_pairs)
        for key, ids in paper_ids_by_key.items()
    )
    assert len(Counter(row[-1] for row in expected)) == 2
    assert (
        rows(statements.extract_graded_events(tagged, data.drug_studies, data.events))
        == expected
    )


def test_negations_and_doses_are_scoped_to_the_correct_term(spark):
    cases = {
        "No DLTs, and the MTD was 5 mg.": [("dlt", False, None), ("mtd", True, "5 mg")],
        "Dose-limiting toxicity was not seen.": [("dlt", True, None)],
        "DLTs were not seen at 5 mg.": [("dlt", False, None)],
        "The MTD was not reached at 5 mg.": [("mtd", False, None)],
        "The MTD, notably, is open.": [("mtd", True, None)],
        "After 1 g and 2.5 mg/kg, the MTD stood.": [("mtd", True, "2.5 mg/kg")],
        "Recommended phase II dose: 1,000,000 IU or 2 g.": [
            ("rp2d", True, "1000000 iu")
        ],
        "Levels of mtDNA were dose-dependent.": [],
        "The primary endpoint was DLT.": [],
    }
    tagged_df = spark.createDataFrame(
        [("P", 1, "Drug", 1, sentence, True) for sentence in cases],
        "pmid_or_doi sentence_no drug_name row_no sentence is_linked".split(),
    )
    actual_df = statements.findings(tagged_df).select(
        "sentence", "finding_type", "affirmed", "dose_value"
    )
    assert rows(actual_df) == sorted(
        (text, *finding) for text, findings in cases.items() for finding in findings
    )
