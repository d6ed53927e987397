"""Tests for the full build: a worked example, output files, resuming and alternate schemas."""

import csv
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    make_df,
    read_report,
    records,
    rows,
    run_sql,
    write_export,
)
from toxledger.clinical import gold
from toxledger.clinical.data import TrialData
from toxledger.plans import build, figures, intake, publishing, stages
from toxledger.sources.fields import BUILD_FIELDS
from toxledger.sources.tables import MissingTableError
from toxledger.sources.workspace import Workspace
from toxledger.sql_definitions import build_sql_query

# Synthetic data: three drugs in three studies.
EXAMPLE_TABLES = {
    "studies": records(
        "study_id phase status minimum_age maximum_age gender enrollment",
        ("NCT1", "PHASE1", "COMPLETED", "18 Years", "65 Years", "ALL", "100"),
        ("EUCTR2", "NA", "RECRUITING", None, "N/A", "FEMALE", "50"),
        ("NCT1", "PHASE3", "TERMINATED", None, None, "MALE", "999"),
    ),
    "drugs": records(
        "study_id drug_name fda_approved",
        ("NCT1", " alpha", "no"),
        ("NCT1", "placebo", "no"),
        ("EUCTR2", "ALPHA", "yes"),
        ("EUCTR2", "beta-x", None),
        ("X3", "gamma", "no"),
    ),
    "conditions": records(
        "study_id condition_name",
        ("NCT1", "Asthma"),
        ("NCT1", "Gout"),
        ("EUCTR2", "Gout"),
    ),
    "disposition": records(
        "study_id intervention_type intervention_name",
        ("NCT1", "Drug", "Alpha 200mg IV q3w"),
        ("NCT1", "Drug", "Placebo"),
        ("EUCTR2", "DRUG", "Alpha 50 mg oral bid"),
        ("EUCTR2", "Device", "Pump"),
    ),
    "relations": records(
        "study_id relation_type related_id",
        ("NCT1", "pubmed", "111"),
        ("EUCTR2", "sibling", "222"),
    ),
    "adverse_events": records(
        "study_id adverse_event_name severity num_affected num_at_risk",
        ("NCT1", "rash", "1", "5", "100"),
        ("NCT1", "NAUSEA", "3", "20", "100"),
        ("EUCTR2", "nausea", "2", "1", "50"),
    ),
    "organ_keywords": records(
        "rule_no organ_system keyword",
        (1, "Gastrointestinal", "nause"),
        (2, "Skin", "rash"),
    ),
}

# Hand-computed expected values, in rank order. Columns not listed here are null.
EXAMPLE_GOLD = {
    "drug_name": ["Alpha", "Beta-X", "Gamma"],
    "fda_approved": [True, False, False],
    "ema_approved": [False, False, False],
    "pmda_approved": [False, False, False],
    "nct_ids": ["NCT1", None, None],
    "trial_phases": ["I; NA", "NA", None],
    "num_trials": [2, 1, 1],
    "current_statuses": ["Completed; Recruiting", "Recruiting", None],
    "disease_indications": ["Asthma; Gout; Gout", "Gout", None],
    "age_range": ["18 Years - 65 Years", None, None],
    "sex": ["All; Female", "Female", None],
    "total_sample_size": [150, 50, 0],
    "dose_range": ["50.0 - 200.0", "50.0", None],
    "dose_unit": ["mg", "mg", None],
    "routes": ["IV; Oral", "Oral", None],
    "frequencies": ["Q3W; BID", "BID", None],
    "is_used_in_combination": [True, False, False],
    "adverse_event_names": ["Rash; Nausea; Nausea", "Nausea", None],
    "ae_frequency_data": [
        '[{"name":"Nausea","frequency_pct":20.0,"grade":3},'
        '{"name":"Rash","frequency_pct":5.0,"grade":1}]',
        '[{"name":"Nausea","frequency_pct":2.0,"grade":2}]',
        None,
    ],
    "severity_grades": ['{"grade_1":1,"grade_3":1}', '{"grade_2":1}', None],
    "primary_toxic_organ_system": ["Gastrointestinal", "Gastrointestinal", None],
    "high_grade_toxicity_present": [True, False, None],
    "source_type": [
        "literature_linked; registry_only",
        "registry_only",
        "registry_only",
    ],
    "pmid_or_doi": ["111", None, None],
    "study_source": [
        "clinicaltrials.gov; eu_clinical_trials",
        "eu_clinical_trials",
        "other",
    ],
}


def assert_is_example_gold(df):
    expected = {name: EXAMPLE_GOLD.get(name, [None] * 3) for name in gold.GOLD_COLUMNS}
    assert df.columns == list(gold.GOLD_COLUMNS)
    assert df.toArrow().sort_by("drug_name").to_pydict() == expected


def read_csv(csv_dir: Path) -> list[dict]:
    """Read a CSV export one part file at a time, as a non-Spark consumer would."""
    csv_rows = []
    for part_file in sorted(csv_dir.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            csv_rows += csv.DictReader(file)
    return csv_rows


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("example"), **EXAMPLE_TABLES)


@pytest.fixture(scope="module")
def built(spark, example, tmp_path_factory) -> Path:
    work_dir = tmp_path_factory.mktemp("built")
    build.build_gold_table(spark, example, work_dir)
    return work_dir


def test_gold_table_matches_worked_example(spark, built):
    assert_is_example_gold(Workspace(spark, built).load("gold_table"))


def test_exports_and_reports_are_written(built):
    for export_name in ("gold_table.csv", "sample_rows.csv"):
        assert [
            row["drug_name"] for row in read_csv(built / export_name)
        ] == EXAMPLE_GOLD["drug_name"]
    coverage = {
        row["column_name"]: row for row in read_csv(built / "coverage_report.csv")
    }
    assert list(coverage) == list(gold.GOLD_COLUMNS)
    assert coverage["fda_approved"]["coverage_pct"] == "33.3"
    assert coverage["fda_approved"]["tier"] == "mid"

    assert read_report(built, "ranking") == {
        "drugs_per_score": {"8": 1, "7": 1, "1": 1},
        "lowest_score_kept": 1,
    }
    assert read_report(built, "trials_per_drug") == {"median": 1, "max": 2}
    assert (
        read_report(built, "field_sources")["relations"]["related_id"] == "related_id"
    )
    assert read_report(built, "coverage")["phase2_columns"] == 5
    assert [check["found"] for check in read_report(built, "validation")["checks"]] == [
        0,
        0,
        0,
    ]


def test_every_stage_reports_metrics(spark, built):
    metrics_df = figures.load_metrics(Workspace(spark, built), range(1, 11))
    assert {
        (1, "columns", "outcomes", 5),
        (2, "linked_rows", "", 2),
        (3, "dropped_rows", "", 1),
        (4, "registry_rows", "eu_clinical_trials", 2),
        (4, "phase_rows", "NA", 2),
        (5, "adverse_event_names", "", 3),
        (6, "median_sample_size", "", 50),
        (7, "dose_amount", "", 3),
        (8, "source_rows", "registry_only", 3),
        (9, "rows", "", 3),
        (10, "rows", "", 3),
    } <= set(rows(metrics_df))


def test_field_sources_report_source_column_and_non_null_count(spark, example, built):
    expected = [
        (table, field, field, *counts)
        for table, fields in BUILD_FIELDS.items()
        for field in fields
        for counts in rows(
            run_sql(f"SELECT count({field}), count(*) FROM {table}", example)
        )
    ]
    assert len(expected) == 26
    assert rows(Workspace(spark, built).load("field_sources")) == sorted(expected)


def test_warns_on_unmapped_field_and_profiles_all_landed_tables(
    spark, tmp_path, caplog
):
    raw_dir = tmp_path / "raw"
    workspace = Workspace(spark, tmp_path / "work")
    write_export(raw_dir, **EXAMPLE_TABLES)
    drugs = pq.read_table(raw_dir / "drugs.parquet")
    renamed = drugs.rename_columns(
        {"drug_name": "compound", "fda_approved": "fda_approval"}
    )
    pq.write_table(renamed, raw_dir / "drugs.parquet")
    Workspace(spark, raw_dir).save(spark.range(7), "sites")

    assert build.build_gold_table(spark, raw_dir, workspace.folder).isEmpty()
    assert (
        "No column of 'drugs' feeds 'drug_name'" in caplog.text
        and "compound" in caplog.text
    )
    field_sources = rows(workspace.load("field_sources"))
    assert len(field_sources) == 26
    assert ("drugs", "drug_name", None, 0, 5) in field_sources
    assert ("drugs", "fda_approved", "fda_approval", 4, 5) in field_sources
    assert (
        workspace.load("column_profile").where("table_name = 'sites'").first().nunique
        == 7
    )


def test_profile_is_exact_by_default_and_labels_approximate_counts(spark, tmp_path):
    raw_dir = write_export(tmp_path / "raw", adverse_events=[{}] * 36_035)
    pq.write_table(
        pa.table({"site": ["a", "a", None]}), f"{raw_dir}/partner feed.parquet"
    )
    data = TrialData(spark, raw_dir)

    def read_summary(name: str) -> dict:
        part_files = (tmp_path / name / "profile_summary.json").glob("part-*.json")
        profiles = (
            json.loads(line)
            for path in part_files
            for line in path.read_text().splitlines()
        )
        return {profile["table"]: profile for profile in profiles}

    for name, options in {"default": {}, "sketched": {"exact_profile": False}}.items():
        context = build.Build(data, Workspace(spark, tmp_path / name), **options)
        build.run_stages(context, last="profile")
    intake.profile_raw_tables(spark, raw_dir, tmp_path / "alone", data.landed_tables())

    assert read_summary("default") == read_summary("alone")
    assert (
        read_summary("default")["adverse_events"]["column_stats"]["row_no"]["nunique"]
        == 36_035
    )
    assert (
        read_summary("default")["partner feed"]["column_stats"]["site"]["nunique"] == 1
    )
    approx_stats = read_summary("sketched")["adverse_events"]["column_stats"]["row_no"]
    assert "nunique" not in approx_stats
    assert approx_stats["approx_nunique"] == pytest.approx(36_035, rel=0.03)


def test_row_and_fill_counts_are_observed_on_write_without_rescanning(spark, tmp_path):
    raw_dir = write_export(tmp_path / "raw", **EXAMPLE_TABLES)
    context = build.Build(
        TrialData(spark, raw_dir), Workspace(spark, tmp_path / "work")
    )
    metric_fns = [
        build.STAGES[name](context) for name in ("flatten", "adverse_events", "dosage")
    ]
    for path in tmp_path.rglob("*.parquet"):
        if path.is_file():
            path.write_text("made unreadable for the test")
    assert [
        {row.metric: row.amount for row in get_metrics().collect()}
        for get_metrics in metric_fns
    ] == [
        {"rows": 5, "raw_names": 5, "studies": 3, "linked_rows": 2},
        {"rows": 4, "adverse_event_names": 3},
        {"rows": 4, "dose_amount": 3, "route": 3, "frequency": 3, "is_combination": 1},
    ]


def test_study_table_join_shuffles_only_null_keys(spark, example, built, capsys):
    context = build.Build(TrialData(spark, example), Workspace(spark, built))
    joined_df = build.join_study_tables(context)
    assert sorted(row.study_id for row in joined_df.collect()) == [
        "EUCTR2",
        "NCT1",
        "X3",
    ]
    joined_df.explain()
    join_plan, shuffle_plan = (
        capsys.readouterr().out.partition("Initial Plan")[0].split("Exchange")
    )
    assert (join_plan.count("SortMergeJoin"), join_plan.count("Bucketed: true")) == (
        5,
        6,
    )
    assert shuffle_plan.count("FileScan") == shuffle_plan.count(
        "PushedFilters: [IsNull(study_id)"
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_lineage_trace_reads_existing_build_without_modifying_it(
    spark, built, tmp_path
):
    mtimes_before = get_file_mtimes(built / "gold_table.parquet")
    lineage_df = build.trace_gold_values(spark, tmp_path / "no raw tables", built)
    assert rows(lineage_df.where("column_name = 'dose_unit'")) == [
        ("Alpha", "dose_unit", "mg", 1, "NCT1", 2, 2, 1, "mg"),
        ("Beta-X", "dose_unit", "mg", 4, "EUCTR2", 1, 1, 1, "mg"),
    ]
    conflicts_df = lineage_df.where("agreeing_rows < candidate_rows").select(
        "drug_name", "column_name"
    )
    assert rows(conflicts_df) == [
        ("Alpha", "ae_frequency_data"),
        ("Alpha", "severity_grades"),
    ]
    assert get_file_mtimes(built / "gold_table.parquet") == mtimes_before


def test_failed_export_leaves_previous_release_readable(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    release_df = make_df(spark, "drug_name string, num_trials bigint", [("A", 1)])
    publishing.publish_gold_table(release_df, workspace)
    failing_df = release_df.withColumn("sex", raise_error("disk full").cast("string"))
    with pytest.raises(Exception, match="disk full"):
        publishing.publish_gold_table(failing_df, workspace)
    assert rows(workspace.load("gold_table")) == [("A", 1)]
    assert read_csv(tmp_path / "gold_table.csv") == [
        {"drug_name": "A", "num_trials": "1"}
    ]


def test_profile_summary_lists_columns_in_order(built):
    part_files = (built / "profile_summary.json").glob("part-*.json")
    profiles = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    (conditions,) = (
        profile for profile in profiles if profile["table"] == "conditions"
    )
    assert conditions["rows"] == 3
    assert conditions["columns"] == [
        "row_no",
        "study_id",
        "condition_name",
        "condition_mesh_id",
    ]
    expected_stats = {
        "null_pct": 0,
        "nunique": 2,
        "dtype": "string",
        "sample": "Asthma",
    }
    assert conditions["column_stats"]["condition_name"] == expected_stats


def test_publishes_only_top_ranked_drugs(spark, medium_export):
    gold_df = build.build_gold_table(spark, medium_export)
    assert gold_df.count() == gold.TARGET_DRUG_COUNT
    assert_same_rows(
        gold_df, run_sql(build_sql_query("build_gold_table"), medium_export)
    )


def test_failed_build_resumes_without_rerunning_completed_stages(spark, tmp_path):
    def fail_after_partial_write(context: build.Build) -> None:
        context.workspace.save(spark.range(3), "study_cohorts")
        raise OSError("disk full")

    raw_dir = write_export(tmp_path / "raw", **EXAMPLE_TABLES)
    work_dir = tmp_path / "work"
    initial_context = build.Build(TrialData(spark, raw_dir), Workspace(spark, work_dir))
    with pytest.raises(build.StageError, match="resume from stage 6") as exc_info:
        build.run_stages(
            initial_context, stages={**build.STAGES, "cohort": fail_after_partial_write}
        )
    assert not initial_context.workspace.has("gold_table")

    completed_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(work_dir).items()
        if "cohorts" not in str(path)
    }
    Path(raw_dir, "adverse_events.parquet").write_text("made unreadable for the test")
    assert_is_example_gold(
        build.build_gold_table(spark, raw_dir, work_dir, start=exc_info.value.stage)
    )
    assert completed_mtimes.items() <= get_file_mtimes(work_dir).items()


def test_resume_requires_upstream_stage_outputs(spark, example, tmp_path):
    with pytest.raises(build.StageError, match="'study_facts' is not stored"):
        build.build_gold_table(spark, example, tmp_path, start="cohort")


def test_missing_raw_table_fails_first_stage(spark, tmp_path):
    with pytest.raises(build.StageError, match="Stage 1") as exc_info:
        build.build_gold_table(spark, tmp_path)
    assert isinstance(exc_info.value.__cause__, MissingTableError)


def test_rerun_ranking_overwrites_top_drugs_without_raw_tables(
    spark, example, tmp_path
):
    stages.enrich_drug_trials(spark, example, tmp_path)
    mtimes_before = get_file_mtimes(tmp_path)
    expected = [("Alpha", 1, 8, 2), ("Beta-X", 2, 7, 1), ("Gamma", 3, 1, 1)]
    assert rows(build.rerun_ranking(spark, tmp_path)) == expected
    top_two_df = build.rerun_ranking(spark, tmp_path, target_count=2)
    assert rows(top_two_df) == expected[:2]
    assert Workspace(spark, tmp_path).load("top_drugs").count() == 2
    assert read_report(tmp_path, "ranking")["lowest_score_kept"] == 7
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_build_handles_column_aliases_missing_columns_and_no_row_numbers(
    spark, tmp_path
):
    column_aliases = {
        "phase": "study_phase",
        "status": "overall_status",
        "gender": "sex",
        "enrollment": "target_size",
        "drug_name": "drug",
        "condition_name": "mesh_term",
        "intervention_type": "type",
        "intervention_name": "arm_group_label",
        "related_id": "pmid",
        "adverse_event_name": "term",
        "num_affected": "count",
        "num_at_risk": "total",
    }
    for name, table_rows in EXAMPLE_TABLES.items():
        table = pa.Table.from_pylist(table_rows)
        table = table.rename_columns(
            [column_aliases.get(column, column) for column in table.column_names]
        )
        table_dir = tmp_path / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(table.slice(0, 1), table_dir / "a.parquet")
        pq.write_table(table.slice(1), table_dir / "b.parquet")
    assert_is_example_gold(build.build_gold_table(spark, tmp_path))


@pytest.mark.parametrize(
    ("job", "report", "expected"),
    [
        (
            stages.flatten_drug_trials,
            "flatten",
            {"distinct_studies": 3, "rows_with_publication": 2},
        ),
        (
            stages.clean_drug_identity,
            "drug_identity",
            {"dropped_rows": 1, "distinct_names": 3},
        ),
        (stages.clean_trial_info, "trial_info", {"unmapped_phases": 2}),
        (stages.attach_adverse_events, "adverse_events", {"rows_with_events_pct": 75}),
        (
            stages.clean_patient_cohort,
            "cohort",
            {"age_range": 1, "median_sample_size": 50},
        ),
        (stages.clean_dosage, "dosage", {"route_pct": 75}),
        (
            stages.derive_toxicity_profile,
            "toxicity",
            {"pmid_or_doi_pct": 25, "has_dlt_pct": 0},
        ),
    ],
)
def test_standalone_stages_report_metrics(
    spark, example, tmp_path, job, report, expected
):
    job(spark, example, tmp_path)
    assert {name: read_report(tmp_path, report)[name] for name in expected} == expected


def test_publish_fixes_and_reports_validation_issues_without_failing(spark, tmp_path):
    invalid_df = make_df(
        spark,
        "note string, num_trials bigint, drug_name string, total_sample_size double",
        [
            ("lost", 1, "A", 3e6),
            ("kept", 9, "A", 5.0),
            ("", 1, None, 4e6),
            ("", 2, None, 0.0),
            ("big", 1, "", 2e6),
        ],
    )
    published_df = publishing.publish_gold_table(invalid_df, Workspace(spark, tmp_path))
    assert rows(published_df) == [("", 1, 2e6, "big"), ("A", 9, 5.0, "kept")]

    report = read_report(tmp_path, "validation")
    assert report["extra_columns"] == ["note"]
    assert len(report["missing_columns"]) == 29
    assert [tuple(check.values()) for check in report["checks"]] == [
        ("duplicate_names", "WARN", 2, 3),
        ("null_names", "WARN", 1, 2),
        ("huge_totals", "NOTE", 1, 2),
    ]


def test_csv_round_trips_special_characters_in_spark_and_other_readers(spark, tmp_path):
    texts = [
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\r",
        "#",
        "NA",
        "é😀",
    ]
    df = make_df(spark, "first string, last string", zip(texts, reversed(texts)))
    assert_same_rows(Workspace(spark, tmp_path).save_csv(df, "texts"), df)
    assert sorted(
        tuple(row.values()) for row in read_csv(tmp_path / "texts.csv")
    ) == rows(df)
