"""Tests for nested record ingestion and delivery comparison. Records are synthetic, some malformed."""

import json
from collections import defaultdict
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import assert_same_rows, read_report, rows
from toxledger.clinical.data import TrialData
from toxledger.plans import deliveries
from toxledger.sources.records import (
    QUARANTINE_TABLE,
    RECORD_TABLE_SCHEMAS,
    ingest_records,
    quarantine,
)
from toxledger.sources.tables import read_table
from toxledger.sources.workspace import Workspace


def test_flattening_nested_records_reproduces_source_tables(
    spark, odd_export, tmp_path
):
    records_by_study = defaultdict(lambda: defaultdict(list))
    for name in RECORD_TABLE_SCHEMAS:
        for row in pq.read_table(f"{odd_export}/{name}.parquet").to_pylist():
            records_by_study[row["study_id"]][name].append(row)
    lines = (
        json.dumps(
            {"study_id": study, **arrays},
            ensure_ascii=False,
            default=datetime.isoformat,
        )
        for study, arrays in records_by_study.items()
    )
    (tmp_path / "export.jsonl").write_text("\n".join(lines), encoding="utf-8")

    raw_workspace = Workspace(spark, tmp_path / "raw")
    ingested_df = deliveries.ingest_registry_records(
        spark, str(tmp_path / "export.jsonl"), raw_workspace.folder
    )
    source_dfs = {
        name: read_table(spark, odd_export, name) for name in RECORD_TABLE_SCHEMAS
    }
    for name, source_df in source_dfs.items():
        assert raw_workspace.load(name).schema == source_df.schema
        assert_same_rows(raw_workspace.load(name), source_df)
    assert ingested_df.count() == sum(
        source_df.count() for source_df in source_dfs.values()
    )
    assert sorted(TrialData(spark, raw_workspace.folder).landed_tables()) == sorted(
        RECORD_TABLE_SCHEMAS
    )


def test_malformed_lines_are_quarantined_verbatim_and_not_ingested(spark, tmp_path):
    record = '{"study_id":"A","drugs":[{"row_no":9}]}'
    valid_lines = [
        '{"study_id":"A","drugs":[{"row_no":1,"drug_name":""},{"row_no":2,"study_id":"B"}],"x":1}',
        ' {"studies":[{"row_no":3,"posted_at":"2020-01-01T00:00:00.000001"}],"drugs":[]}\r',
        "{}",
    ]
    malformed_lines = [
        record[:-1],
        f"{record}}}",
        f"{record} trailing",
        record + record,
        record.replace('"', "'"),
    ]
    malformed_lines += [
        f"[{record}]",
        "null",
        "7",
        " not\rJSON é ",
        record.replace("9", '"nine"'),
    ]
    (tmp_path / "export.jsonl").write_bytes(
        "\n".join([*malformed_lines, "", " ", *valid_lines]).encode()
    )

    raw_workspace = Workspace(spark, tmp_path)
    counts = ingest_records(str(tmp_path / "export.jsonl"), raw_workspace)
    assert counts == {
        "records_read": 13,
        "records_landed": 3,
        "records_quarantined": 10,
    }
    assert read_report(tmp_path, "registry_records") == counts
    assert [row[:3] for row in rows(raw_workspace.load("drugs"))] == [
        (1, "A", ""),
        (2, "B", None),
    ]
    posted_at = datetime(2020, 1, 1, microsecond=1, tzinfo=UTC)
    assert rows(raw_workspace.load("studies").select("study_id", "posted_at")) == [
        (None, posted_at)
    ]
    assert raw_workspace.load("conditions").isEmpty()
    quarantined_rows = quarantine(raw_workspace).load(QUARANTINE_TABLE).collect()
    assert sorted(row.line for row in quarantined_rows) == sorted(malformed_lines)
    assert all(row.file.endswith("export.jsonl") for row in quarantined_rows)


def test_deliveries_are_compared_using_stored_profiles(spark, tmp_path):
    empty_table = pa.table({"id": pa.array([], pa.int64())})
    tables_by_folder = {
        "old": {
            "sites": {"id": [1, 2], "town": ["a", None], "zip": [1, 1]},
            "gone": {"id": [1]},
        },
        "new": {"sites": {"id": [3, 4], "town": ["a", "a"], "Map": [[1], [1]]}},
    }
    for folder, tables in tables_by_folder.items():
        (tmp_path / folder).mkdir()
        for name, columns in (tables | {"empty": empty_table}).items():
            pq.write_table(pa.table(columns), tmp_path / folder / f"{name}.parquet")

    workspace = Workspace(spark, tmp_path / "work")
    old_dir, new_dir = (tmp_path / folder for folder in tables_by_folder)
    report_df = deliveries.compare_raw_deliveries(
        spark, old_dir, new_dir, workspace.folder
    )
    expected = [
        ("empty", "id", "same", 0, 0, None, None, 0, 0, True),
        ("gone", "id", "removed", 1, None, 0, None, 1, None, None),
        ("sites", "Map", "added", None, 2, None, 0, None, 1, False),
        ("sites", "id", "same", 2, 2, 0, 0, 2, 2, True),
        ("sites", "town", "changed", 2, 2, 50, 0, 1, 1, False),
        ("sites", "zip", "removed", 2, None, 0, None, 1, None, None),
    ]
    assert rows(report_df) == expected
    counts = {"added": 1, "changed": 1, "removed": 2, "same": 2}
    assert read_report(tmp_path / "work", "delivery_changes") == counts

    (tmp_path / "new" / "sites.parquet").write_text("made unreadable for the test")
    profile_workspaces = (
        Workspace(spark, workspace.path(side)) for side in ("old", "new")
    )
    assert (
        rows(deliveries.report_profile_changes(*profile_workspaces, workspace))
        == expected
    )
