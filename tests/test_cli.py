"""End-to-end CLI tests, from ingesting an export to publishing output files."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from toxledger.cli import main
from toxledger.sources.tables import PRIORITY_TABLES

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_ingest_and_build_with_custom_organ_rules(small_export, tmp_path, caplog):
    source_dir = tmp_path / "source"
    raw_dir = tmp_path / "raw"
    work_dir = tmp_path / "work"
    source_dir.mkdir()
    for table in PRIORITY_TABLES:
        shutil.copyfile(
            Path(small_export, f"{table}.parquet"),
            source_dir / f"{table}-00000.parquet",
        )

    assert run("ingest", source_dir, raw_dir, "--priority-only") == 1
    assert "Pass --organ-rules" in caplog.text
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text("rule_no,organ_system,keyword\n10,Other,e\n9,Skin,Rash\n")
    assert (
        run(
            "ingest",
            source_dir,
            raw_dir,
            "--priority-only",
            "--organ-rules",
            rules_path,
        )
        == 0
    )
    assert run("profile", raw_dir, work_dir) == 0
    profile = pq.read_table(work_dir / "column_profile.parquet")
    assert set(profile["table_name"].to_pylist()) == set(PRIORITY_TABLES)
    assert run("build", raw_dir, work_dir, "--count", 7, "--exact-profile") == 0
    gold_table = pq.read_table(work_dir / "gold_table.parquet")
    assert (
        gold_table.num_rows,
        gold_table["primary_toxic_organ_system"].null_count,
    ) == (7, 0)


def test_empty_input_produces_empty_gold_table(empty_export, tmp_path):
    assert run("build", empty_export, tmp_path) == 0
    assert pq.read_table(tmp_path / "gold_table.parquet").shape == (0, 34)


def test_logs_name_of_failed_stage(small_export, tmp_path, caplog):
    assert run("build", small_export, tmp_path, "--only", "rollup") == 1
    assert "Stage 9 (rollup) failed" in caplog.text


def test_stream_processes_available_files_and_stops(small_export, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    input_file = shutil.copyfile(
        Path(small_export, "adverse_events.parquet"), input_dir / "monday.parquet"
    )
    assert run("stream", "event_ingest", input_dir, small_export, tmp_path) == 0
    output_table = pq.read_table(tmp_path / "event_ingest" / "events")
    assert output_table.num_rows == pq.read_metadata(input_file).num_rows


def test_two_source_stream_reads_one_directory_per_table(small_export, tmp_path):
    for table in ("adverse_events", "studies"):
        (tmp_path / "inbox" / table).mkdir(parents=True)
        shutil.copy(Path(small_export, f"{table}.parquet"), tmp_path / "inbox" / table)
    assert (
        run("stream", "serious_near_stops", tmp_path / "inbox", small_export, tmp_path)
        == 0
    )
    assert pq.read_table(tmp_path / "serious_near_stops" / "matches").num_rows > 0


def test_sql_command_supports_cleaning_functions(small_export, capsys):
    query = "SELECT DISTINCT normalize_status(status) FROM {studies} WHERE status = 'COMPLETED'"
    assert run("sql", small_export, query) == 0
    assert "Completed|" in capsys.readouterr().out


def test_ingests_records_and_compares_with_previous_profile(tmp_path, capsys):
    for name, record in {"old": "{}", "new": '{"drugs":[{"row_no":1}]}'}.items():
        (tmp_path / f"{name}.jsonl").write_text(record)
        assert run("records", tmp_path / f"{name}.jsonl", tmp_path / name) == 0
    assert run("profile", tmp_path / "old", tmp_path / "before") == 0
    capsys.readouterr()
    assert (
        run(
            "profile",
            tmp_path / "new",
            tmp_path / "now",
            "--since",
            tmp_path / "before",
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "drug_name" in stdout and "condition_name" not in stdout
