"""Streaming jobs match their batch results after restarts and a micro-batch replay."""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    delete_batch_commit,
    records,
    rows,
    run_sql,
)
from toxledger.clinical.data import TrialData
from toxledger.plans.study_tables import study_event_summary
from toxledger.sources.workspace import Workspace
from toxledger.sql_definitions import build_sql_query
from toxledger.streaming import events, studies
from toxledger.streaming.job import read_parquet_stream


@pytest.fixture
def data(spark, odd_export) -> TrialData:
    return TrialData(spark, odd_export)


@pytest.fixture
def run_stream(spark, data, tmp_path):
    """Stream a table in three randomly ordered batches, simulating a crash after the second."""

    def run(job_type, table: str, *static_inputs):
        source = pq.read_table(f"{data.folder}/{table}.parquet")
        input_dir = tmp_path / "inbox"
        indices = random.Random(5).sample(range(len(source)), len(source))
        input_dir.mkdir()

        def write_and_process_batches(*batch_ids: int):
            for batch_id in batch_ids:
                pq.write_table(
                    source.take(indices[batch_id::3]), input_dir / f"{batch_id}.parquet"
                )
            job = job_type(Workspace(spark, tmp_path), *static_inputs)
            job.catch_up(
                read_parquet_stream(spark, str(input_dir), data.stored(table).schema, 1)
            )
            return job

        write_and_process_batches(0, 1)
        delete_batch_commit(tmp_path / job_type.name, 1)
        # Also simulate clock skew by backdating the uncommitted batch's timestamp by years.
        offsets = Path(tmp_path, job_type.name, "progress", "offsets", "1")
        offsets.write_text(
            re.sub(r'(?<="batchTimestampMs":)\d+', "1000", offsets.read_text())
        )
        offsets.with_name(".1.crc").unlink()
        write_and_process_batches(2)
        return write_and_process_batches().result()

    return run


def test_ingest_appends_each_row_exactly_once(run_stream, data):
    result_df = run_stream(events.EventIngest, "adverse_events", data.organ_rules)
    assert_same_rows(
        result_df, data.organ_rules.tag(data.events).select(*result_df.columns)
    )


def test_deduplicator_removes_duplicate_events(run_stream, spark, data, tmp_path):
    original_conf = spark.conf.getAll
    input_rows = rows(data.stored("adverse_events").drop("row_no"))
    assert len(set(input_rows)) < len(input_rows)
    result_df = run_stream(events.ResentEventFilter, "adverse_events")
    assert Counter(rows(result_df)) == Counter(set(input_rows))
    assert any(tmp_path.rglob("*.changelog")), "the state should be kept in RocksDB"
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("job_type", [events.ResentEventFilter, events.StudySummaries])
def test_deduplication_uses_no_python_worker(spark, data, tmp_path, capsys, job_type):
    data.stored("adverse_events").write.parquet(input_dir := str(tmp_path / "inbox"))
    stream_df = read_parquet_stream(
        spark, input_dir, data.stored("adverse_events").schema
    )
    query = job_type(Workspace(spark, tmp_path)).start(stream_df)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("StreamingDeduplicate") == 2 and not re.search(
        "Python|Arrow|Pandas", plan
    )


@pytest.mark.parametrize("job_type", [events.ResentEventFilter, events.StudySummaries])
def test_short_run_snapshots_state_to_avoid_changelog_replay(
    spark, deliver, tmp_path, job_type
):
    job = job_type(Workspace(spark, tmp_path))
    deliver(
        job,
        adverse_events=records("row_no study_id adverse_event_name", (1, "A", "rash")),
    )
    changelogs = list((tmp_path / job.name).rglob("1.changelog"))
    assert changelogs and all(path.with_suffix(".zip").exists() for path in changelogs)


@pytest.mark.parametrize("step, entries", [(1, 1), (100_000, 32)])
def test_only_widely_spaced_duplicates_add_state_rows(
    spark, data, tmp_path, step, entries
):
    duplicates = ((i * step, "A", "x") for i in range(999))
    input_rows = records("row_no study_id adverse_event_name", *duplicates)
    (input_dir := tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("adverse_events", input_rows), input_dir / "0.parquet"
    )
    job = events.StudySummaries(Workspace(spark, tmp_path))
    query = job.start(
        read_parquet_stream(spark, str(input_dir), data.stored("adverse_events").schema)
    )
    query.awaitTermination()
    state_operators = query.recentProgress[0].stateOperators
    assert sorted(op.numRowsUpdated for op in state_operators) == [1, entries]
    assert rows(job.result()) == [("A", "X", 1, 0, None, 999, None)]


def test_study_summaries_match_batch_job(run_stream, spark, data):
    totals_df = data.events.groupBy("study_id").agg(
        count("*").alias("event_rows"), F.max("reported_at").alias("last_reported_at")
    )
    expected_df = study_event_summary(spark, data.folder).join(totals_df, "study_id")
    assert_same_rows(run_stream(events.StudySummaries, "adverse_events"), expected_df)


def test_batch_upserts_only_affected_studies_without_per_name_rows(
    spark, data, tmp_path
):
    job = events.StudySummaries(Workspace(spark, tmp_path))
    input_dir = tmp_path / "inbox"
    first_batch = [(100 + n, study, f"e{n:02d}") for study in "AB" for n in range(40)]
    input_dir.mkdir()
    for batch_id, batch_rows in enumerate(
        [first_batch, [(1, "B", "e39"), (999, "B", "new")]]
    ):
        batch = records("row_no study_id adverse_event_name", *batch_rows)
        pq.write_table(
            make_arrow_table("adverse_events", batch), input_dir / f"{batch_id}.parquet"
        )
        job.catch_up(
            read_parquet_stream(
                spark, str(input_dir), data.stored("adverse_events").schema
            )
        )

    version_paths = sorted((tmp_path / job.name).glob("*/0*-*"))
    assert [pq.read_table(path).num_rows for path in version_paths] == [2, 1]
    expected_names = "; ".join(f"E{n:02d}" for n in [39, *range(29)])
    assert rows(job.result())[1] == ("B", expected_names, 41, 0, None, 42, None)


def test_late_reports_are_counted_in_event_time_month(run_stream, data):
    groups = defaultdict(list)
    for event in data.organ_rules.tag(data.events).toArrow().to_pylist():
        if event["reported_at"]:
            key = (f"{event['reported_at']:%Y-%m}", event["organ_system"] or "Unmapped")
            groups[key].append(
                (1, event["is_serious"], (event["severity_grade"] or 0) >= 3)
            )
    expected = sorted((*key, *map(sum, zip(*counts))) for key, counts in groups.items())
    result_df = run_stream(
        events.MonthlyOrganCounts, "adverse_events", data.organ_rules
    )
    assert rows(result_df) == expected


def test_alerts_keep_earliest_report(run_stream, data):
    alerts_df = data.events.where("is_serious AND severity_grade >= 3").join(
        data.drug_studies, "study_id"
    )
    alerts_by_drug = defaultdict(list)
    for alert in (
        alerts_df.orderBy(asc_nulls_last("reported_at"), "row_no").toArrow().to_pylist()
    ):
        alerts_by_drug[alert["drug_name"]].append(alert)

    expected = []
    for drug, alerts in sorted(alerts_by_drug.items()):
        earliest = (
            alerts[0][name] for name in ("reported_at", "study_id", "ae_name_clean")
        )
        expected.append(
            (drug, len(alerts), max(row["severity_grade"] for row in alerts), *earliest)
        )
    assert (
        rows(run_stream(events.HighGradeAlerts, "adverse_events", data.drug_studies))
        == expected
    )


def test_stale_record_does_not_overwrite_newer_record(run_stream, data):
    result_df = run_stream(studies.LatestStudies, "studies")
    latest_sql = f"SELECT * FROM ({build_sql_query('latest_study_records')}) WHERE export = 'main'"
    assert_same_rows(
        result_df, run_sql(latest_sql, data.folder).select(result_df.columns)
    )
