"""Merges and refreshes are idempotent, and the release diff matches a diff of two full builds."""

from datetime import UTC, datetime

import pyarrow.parquet as pq

from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_rows, records, rows, run_sql, write_export
from toxledger.clinical.updates import _symmetric_difference
from toxledger.plans import rollups, updates
from toxledger.sql_definitions import build_sql_query


def test_merge_is_idempotent(spark, odd_export, tmp_path):
    first_df = updates.merge_second_export(spark, odd_export, tmp_path)
    second_df = updates.merge_second_export(spark, odd_export, tmp_path)
    assert rows(first_df.select("merge_action").distinct()) == [
        ("inserted",),
        ("kept",),
        ("updated",),
    ]
    assert rows(second_df.select("merge_action").distinct()) == [("kept",)]
    assert_same_rows(second_df.drop("merge_action"), first_df.drop("merge_action"))


def test_refresh_rewrites_only_affected_drugs_and_is_idempotent(spark, tmp_path):
    old_time = datetime(2020, 1, 1, tzinfo=UTC)
    new_time = updates.LAST_RELEASE
    export = write_export(
        tmp_path / "raw",
        drugs=records(
            "study_id drug_name", ("S1", "touched"), ("S2", "touched"), ("S2", "spared")
        ),
        adverse_events=records(
            "study_id adverse_event_name severity reported_at",
            ("S1", "rash", "4", new_time),
            ("S1", "cough", "1", None),
            ("S2", "fever", "1", old_time),
        ),
    )
    refreshed_df = updates.refresh_drug_table(spark, export, tmp_path)
    actual_df = refreshed_df.select(
        "drug_name", "adverse_event_names", "severity_grades", "refreshed"
    )
    assert rows(actual_df) == [
        ("Spared", "Fever", '{"grade_1":1}', False),
        ("Touched", "Rash; Cough; Fever", '{"grade_1":1,"grade_4":1}', True),
    ]
    (changes_path,) = (tmp_path / "drug_safety").glob("*-changes")
    assert pq.read_table(changes_path)["drug_name"].to_pylist() == ["Touched"]
    assert_same_rows(updates.refresh_drug_table(spark, export, tmp_path), refreshed_df)


def test_incremental_refresh_detects_new_studies_drugs_and_publications(
    spark, tmp_path
):
    def make_export(
        name: str, drug_rows: list, event_rows: list, relation_rows: list
    ) -> str:
        return write_export(
            tmp_path / name,
            drugs=records("row_no study_id drug_name", *drug_rows),
            adverse_events=records(
                "study_id adverse_event_name reported_at", *event_rows
            ),
            relations=records("study_id relation_type related_id", *relation_rows),
        )

    common_drugs = [
        (1, "S1", "a"),
        (2, "S2", "spared"),
        (3, "S3", "cited"),
        (4, "S4", "late"),
    ]
    common_events = [("S1", "rash", None), ("S2", "fever", None)]
    old_export = make_export(
        "before", [*common_drugs, (5, "S1", "gone")], common_events, []
    )
    new_export = make_export(
        "after",
        [*common_drugs, (6, "S9", "a"), (7, "S9", "b")],
        [*common_events, ("S9", "cough", updates.LAST_RELEASE), ("S4", "fall", None)],
        [("S3", "pubmed", "P1")],
    )
    updates.refresh_drug_table(spark, old_export, tmp_path)
    refreshed_df = updates.refresh_drug_table(spark, new_export, tmp_path)
    assert_same_rows(
        refreshed_df.drop("refreshed"), rollups.drug_safety_rollup(spark, new_export)
    )
    latest_changes_path = max((tmp_path / "drug_safety").glob("*-changes"))
    assert sorted(pq.read_table(latest_changes_path)["drug_name"].to_pylist()) == [
        "A",
        "B",
        "Cited",
        "Late",
    ]


def test_symmetric_difference_uses_single_shuffle(spark, capsys):
    current_df = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "name string")
    previous_df = spark.createDataFrame([("b",), ("c",), (None,)], "name string")
    changed_df = _symmetric_difference(current_df, previous_df)
    changed_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert rows(changed_df) == [("a",), ("b",), ("c",)]


def test_release_diff_matches_diff_of_two_full_builds(spark, tmp_path):
    target_count = 60
    tables = generate_edge_case_tables(seed=2)
    # Add a drug with only new events to guarantee an "entered" row in the diff.
    new_studies = [{"study_id": f"NCT9{i}"} for i in range(9)]
    additions = {
        "studies": {"phase": "PHASE1"},
        "drugs": {"drug_name": "newcomer"},
        "conditions": {"condition_name": "gout"},
        "disposition": {"intervention_type": "Drug", "intervention_name": "5 mg IV"},
        "adverse_events": {
            "adverse_event_name": "rash",
            "reported_at": updates.LAST_RELEASE,
        },
    }
    for name, values in additions.items():
        tables[name] += [study | values for study in new_studies]
    historical_events = [
        row
        for row in tables["adverse_events"]
        if not row.get("reported_at") or row["reported_at"] < updates.LAST_RELEASE
    ]

    def build_release(export: str) -> dict:
        drugs = run_sql(build_sql_query("aggregate_to_drugs"), export).drop_columns(
            "completeness_score"
        )
        return {
            row["drug_name"]: row
            for row in drugs.to_pylist()
            if row["drug_rank"] <= target_count
        }

    current_export = write_export(tmp_path / "new", **tables)
    old = build_release(
        write_export(tmp_path / "old", **tables | {"adverse_events": historical_events})
    )
    new = build_release(current_export)
    expected = [
        (name, "left", None, old[name]["drug_rank"], None) for name in old.keys() - new
    ]
    expected += [
        (name, "entered", None, None, new[name]["drug_rank"])
        for name in new.keys() - old
    ]
    for name in old.keys() & new:
        ranks = old[name].pop("drug_rank"), new[name].pop("drug_rank")
        if changed_columns := [
            column for column, value in new[name].items() if value != old[name][column]
        ]:
            expected.append((name, "changed", ",".join(changed_columns), *ranks))

    assert {change[1] for change in expected} == {"entered", "left", "changed"}
    assert rows(
        updates.gold_release_diff(spark, current_export, target_count=target_count)
    ) == sorted(expected)
