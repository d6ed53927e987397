"""Tests for time- and order-dependent streaming jobs across micro-batches and restarts."""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import delete_batch_commit, make_df, records, rows
from toxledger.sources.scratch import materialize
from toxledger.sources.versioned import UpsertTable
from toxledger.sources.workspace import Workspace
from toxledger.streaming.bursts import ReportingBursts
from toxledger.streaming.monitoring import SequentialSafetyTest, SeriousEventsNearStops

ONE_MICROSECOND = timedelta(microseconds=1)


def day(offset: float) -> datetime:
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(offset)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, tmp_path)


def reference_bursts(events: list[dict]) -> list[tuple]:
    bursts = []
    reports = (
        (event["study_id"], event["reported_at"], event["serious"]) for event in events
    )
    for study, ts, serious in sorted(
        report for report in reports if None not in report
    ):
        if (
            not bursts
            or bursts[-1][0] != study
            or ts - bursts[-1][1][-1] > timedelta(7)
        ):
            bursts.append((study, [], []))
        bursts[-1][1].append(ts)
        bursts[-1][2].append(serious == "yes")
    return [
        (s, ts[0], ts[-1], len(set(ts)), len(ts), sum(flags)) for s, ts, flags in bursts
    ]


def test_closed_bursts_are_evicted_from_state_and_merged_by_late_rows(
    workspace, deliver
):
    job = ReportingBursts(workspace)

    def run_batch(*reports: tuple) -> None:
        deliver(job, adverse_events=records("study_id reported_at", *reports))

    first = ("A", day(0), day(7), 2, 3, 0)
    second = ("A", *[day(14) + ONE_MICROSECOND] * 2, 1, 1, 0)
    others = [(f"S{i}", day(1)) for i in range(20)]
    run_batch(
        ("A", day(0)),
        ("A", day(0)),
        ("A", day(7)),
        ("A", day(14) + ONE_MICROSECOND),
        *others,
    )
    assert job.sessions.open_bursts().count() == 22 and job.sessions.result().isEmpty()
    assert rows(job.result())[:2] == [first, second]

    run_batch(("B", day(100)), (None, day(999)), ("B", None))
    assert rows(job.sessions.open_bursts()) == [("B", day(100), day(100), 1, 1, 0)]
    assert rows(job.sessions.result())[:2] == [first, second]
    assert job.late_rows().isEmpty()

    run_batch(
        ("A", day(10)), ("A", day(0)), ("C", day(70)), ("C", day(70) - ONE_MICROSECOND)
    )
    expected_late = [("A", day(0)), ("A", day(10)), ("C", day(70) - ONE_MICROSECOND)]
    assert rows(job.late_rows().select("study_id", "reported_at")) == expected_late
    assert rows(job.sessions.result())[0] == (
        "A",
        day(0),
        day(14) + ONE_MICROSECOND,
        4,
        6,
        0,
    )
    assert rows(job.sessions.open_bursts().select("study_id")) == [("B",), ("C",)]
    assert rows(job.result())[2] == ("C", day(70) - ONE_MICROSECOND, day(70), 2, 2, 0)


def test_bursts_match_reference_with_late_rows_and_batch_replay(
    workspace, deliver, tmp_path
):
    rng, events = random.Random(1), []
    for i in range(900):
        ts = day(i // 3 - rng.choice([0] * 8 + [25, 31, 36, 200]))
        study = rng.choice(["hot"] * 3 + [None, "", *"abcdefghijklmnop"])
        events += records(
            "study_id reported_at serious", (study, ts, rng.choice(["yes", "no"]))
        )
    job = ReportingBursts(workspace)
    for batch_id, start in enumerate(range(0, 900, 301)):
        deliver(job, adverse_events=events[start : start + 301])
        assert rows(job.result()) == reference_bursts(events[: start + 301])
        if batch_id == 1:
            delete_batch_commit(tmp_path / job.name, batch_id)
    assert job.sessions.open_bursts().count() < job.result().count() / 4


def test_pre_epoch_report_is_counted_in_first_batch(workspace, deliver):
    job = ReportingBursts(workspace)
    reports = [("A", day(-40_000), "yes"), ("A", day(0), "no")]
    events = records("study_id reported_at serious", *reports)
    deliver(job, adverse_events=events)
    assert rows(job.result()) == reference_bursts(events)


def reference_alerts(events: list[dict], drug_studies: list[tuple]) -> list[tuple]:
    scores = defaultdict(int)
    counts = defaultdict(int)
    alerts_by_drug = defaultdict(list)
    for event in (event for event in events if event["severity"].isdigit()):
        for drug in (
            drug for drug, study in drug_studies if study == event["study_id"]
        ):
            counts[drug] += 1
            scores[drug] = max(
                0, scores[drug] + (2 if int(event["severity"]) >= 3 else -1)
            )
            if scores[drug] >= 30:
                scores[drug], alerts = 0, alerts_by_drug[drug]
                alerts.append(
                    (
                        drug,
                        len(alerts) + 1,
                        event["row_no"],
                        event["study_id"],
                        counts[drug],
                    )
                )
    return sorted(alert for alerts in alerts_by_drug.values() for alert in alerts)


def test_alerts_match_reference_after_crashes(
    spark, workspace, deliver, tmp_path, monkeypatch
):
    rng = random.Random(2)
    drug_studies = [("Hot", "A"), ("Hot", "B"), ("", "B"), ("Rare", "C")]
    row_numbers = sorted(rng.sample(range(-(2**60), 2**60), 2_000))
    grades = ["1", "1", "2", "3", "5", "mild"]
    reports = [
        (n, rng.choice([*"AAAABBCD", None]), rng.choice(grades)) for n in row_numbers
    ]
    events = records("row_no study_id severity", *reports)
    drug_studies_df = materialize(
        make_df(spark, "drug_name string, study_id string", drug_studies)
    )
    job = SequentialSafetyTest(workspace, drug_studies_df)

    deliver(job, adverse_events=events[:13][::-1])
    delete_batch_commit(tmp_path / job.name, 0)
    deliver(job, adverse_events=[])
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="not callable"
    ):
        # Simulate a crash after the batch's alerts are written but before its scores are.
        patched.setattr(UpsertTable, "upsert", None)
        deliver(job, adverse_events=events[13:1_500][::-1])
    (tmp_path / "adverse_events" / "0.parquet").write_text(
        "made unreadable for the test"
    )
    deliver(job, adverse_events=events[1_500:])

    expected = reference_alerts(events, drug_studies)
    assert len(expected) > 10
    assert rows(job.result().drop("reported_at")) == expected
    assert job.scores().count() == 3


def test_event_is_written_immediately_and_rematched_to_nearer_stop(
    workspace, deliver, tmp_path
):
    job = SeriousEventsNearStops(workspace)

    def run_batch(events: list[tuple], stops: list[tuple]) -> list[tuple]:
        deliver(
            job,
            adverse_events=records("row_no study_id reported_at serious", *events),
            studies=records("row_no study_id posted_at status", *stops),
        )
        return rows(job.result().select("row_no", "stop_row_no"))

    initial_events = [
        (1, "A", day(100), "yes"),
        (2, "A", day(100), "no"),
        (3, "A", None, "yes"),
    ]
    initial_events += [(4, None, day(100), "yes"), (5, "C", day(0), "yes")]
    stops = [(50, "B", day(0), "WITHDRAWN"), (51, None, day(100), "TERMINATED")]
    stops += [
        (52, "A", day(100), "Terminated"),
        (53, "A", day(190) + ONE_MICROSECOND, "TERMINATED"),
    ]
    assert run_batch(initial_events, stops) == [
        (1, None),
        (3, None),
        (4, None),
        (5, None),
    ]

    new_events = [(6, "B", day(90), "yes"), (7, "B", day(-90) - ONE_MICROSECOND, "yes")]
    matches = run_batch(new_events, [(60, "A", day(10), "SUSPENDED")])
    assert matches == [(1, 60), (3, None), (4, None), (5, None), (6, 50), (7, None)]

    delete_batch_commit(tmp_path / job.name, 1)
    tied_stops = [(71, "A", day(99), "TERMINATED"), (70, "A", day(101), "TERMINATED")]
    assert run_batch([], tied_stops) == [(1, 70), *matches[1:]]
    rewritten = pq.read_table(max((tmp_path / job.name / "matches").iterdir()))
    assert rewritten["row_no"].to_pylist() == [1]


def test_matches_are_independent_of_arrival_order(workspace, deliver):
    rng = random.Random(3)
    job = SeriousEventsNearStops(workspace)

    def generate_rows(size: int, label: str) -> list[tuple]:
        timestamps = (day(rng.randrange(-25_000, -15_000, 10)) for _ in range(size))
        return [
            (row_no, rng.choice("AAAB"), ts, label)
            for row_no, ts in enumerate(timestamps)
        ]

    events = generate_rows(600, "yes")
    stops = generate_rows(60, "SUSPENDED")
    for batch_id in range(3):
        deliver(
            job,
            adverse_events=records(
                "row_no study_id reported_at serious", *events[batch_id::3]
            ),
            studies=records(
                "row_no study_id posted_at status", *stops[2 - batch_id :: 3]
            ),
        )
    expected = []
    for row_no, study, ts, _ in events:
        distance, stop = min(
            (abs(stop_ts - ts), n) for n, s, stop_ts, _ in stops if s == study
        )
        expected.append((row_no, stop if distance <= timedelta(90) else None))
    assert rows(job.result().select("row_no", "stop_row_no")) == expected
