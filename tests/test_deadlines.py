"""Tests for streaming deadline detection: keyed state with timeouts, and a stream-stream join."""

import random
from datetime import UTC, date, datetime, timedelta

from tests.support import delete_batch_commit, records, rows, write_export
from toxledger.plans.timelines import overdue_records, stops_after_reports
from toxledger.sources.workspace import Workspace
from toxledger.streaming.deadlines import OverdueRecords, StopsAfterReports

POSTING = "row_no study_id posted_at status"
REPORT = "study_id reported_at serious"


def at(day_offset: float) -> datetime:
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(day_offset)


def day(day_offset: int) -> date:
    return at(day_offset).date()


def reference_watermark_day(timestamps: list[datetime]) -> date:
    return max(ts.date() for ts in timestamps if ts.year < 2200) - timedelta(30)


def reference_overdue_records(postings: list[tuple]) -> list[tuple]:
    valid_postings = [
        (s, ts, row_no, status) for row_no, s, ts, status in postings if s is not None
    ]
    valid_postings = [posting for posting in valid_postings if posting[1]]
    watermark_day = reference_watermark_day([posting[1] for posting in valid_postings])
    overdue = []
    for study, ts, row_no, status in valid_postings:
        due_day = ts.date() + timedelta(365)
        later_times = (
            t for s, t, n, _ in valid_postings if s == study and (t, n) > (ts, row_no)
        )
        if (
            status == "RECRUITING"
            and due_day < watermark_day
            and all(t.date() > due_day for t in later_times)
        ):
            overdue.append((study, ts, row_no, "Recruiting", due_day))
    return sorted(overdue)


def reference_report_stop_pairs(
    events: list[tuple], postings: list[tuple]
) -> set[tuple]:
    reports = [(s, ts) for s, ts, serious in events if serious == "yes" and s and ts]
    stops = [
        (s, ts) for _, s, ts, status in postings if status == "SUSPENDED" and s and ts
    ]
    watermark_day = min(
        reference_watermark_day([ts for _, ts in stream]) for stream in (reports, stops)
    )
    pairs = set()
    for study, ts in reports:
        window_start, window_end = ts.date(), ts.date() + timedelta(90)
        stop_days = [
            t.date()
            for s, t in stops
            if s == study and window_start <= t.date() <= window_end
        ]
        pairs |= {
            (study, window_start, stop)
            for stop in stop_days or [None] * (window_end < watermark_day)
        }
    return pairs


def generate_out_of_order_times(
    rng: random.Random, count: int, days: int
) -> list[datetime | None]:
    """Return mostly ascending timestamps over ``days``, with ties, late events, nulls and sentinels."""
    lags = [0] * 30 + [10, 25, 30, 31, 500]
    timestamps = [
        at(i * days * 2 // count / 2 - rng.choice(lags)) for i in range(count)
    ]
    edge_cases = [
        None,
        datetime(1900, 1, 1, tzinfo=UTC),
        datetime(2999, 1, 1, tzinfo=UTC),
    ]
    return [ts if i % 97 > 2 else edge_cases[i % 97] for i, ts in enumerate(timestamps)]


def test_timeout_emits_alert_for_inactive_study_and_evicts_state(
    spark, deliver, tmp_path
):
    job = OverdueRecords(Workspace(spark, tmp_path))

    def process_batch(*postings: tuple) -> list[tuple]:
        deliver(job, studies=records(POSTING, *postings))
        return rows(job.verdicts().select("row_no", "due_day"))

    initial_postings = [
        (n, study, at(0), "RECRUITING") for n, study in enumerate(["A", "B", "C", "D"])
    ]
    assert (
        process_batch(
            *initial_postings, (4, "D", at(0), "COMPLETED"), (5, "E", at(395), None)
        )
        == []
    )
    assert rows(job.waiting()) == [
        ("A", day(0)),
        ("B", day(0)),
        ("C", day(0)),
        ("E", day(395)),
    ]

    due_day_posting = (6, "B", at(366) - timedelta(microseconds=1), "COMPLETED")
    alerts = process_batch(
        due_day_posting, (7, "C", at(366), "COMPLETED"), (8, "E", at(500), None)
    )
    assert alerts == [(0, day(365)), (2, day(365))]
    assert rows(job.waiting()) == [("E", day(500))]

    assert process_batch((9, "A", at(100), "RECRUITING")) == alerts
    assert rows(job.late_days().select("study_id", "day")) == [("A", day(100))]
    assert rows(job.result().select("row_no", "due_day")) == [
        (2, day(365)),
        (9, day(465)),
    ]


def test_overdue_records_match_brute_force_with_late_data_and_replays(
    spark, deliver, tmp_path
):
    rng = random.Random(1)
    job = OverdueRecords(Workspace(spark, tmp_path))
    studies = ["hot"] * 40 + [None, "", *map(str, range(80))]
    statuses = ["RECRUITING", "RECRUITING", "COMPLETED", None]
    postings = [
        (2**60 + i, rng.choice(studies), ts, rng.choice(statuses))
        for i, ts in enumerate(generate_out_of_order_times(rng, 600, 2_000))
    ]
    for batch_id, start in enumerate(range(0, 600, 200)):
        deliver(job, studies=records(POSTING, *postings[start : start + 200]))
        assert rows(job.result()) == reference_overdue_records(postings[: start + 200])
        if batch_id == 1:
            delete_batch_commit(tmp_path / job.name, batch_id)
            delete_batch_commit(tmp_path / job.name / "follower", 2 * batch_id + 1)

    emitted = rows(job.verdicts())
    expected = reference_overdue_records(postings)
    assert (
        len(set(emitted)) == len(emitted)
        and len(set(emitted) & set(expected)) > 0.8 * len(expected) > 30
    )
    export = write_export(tmp_path / "export", studies=records(POSTING, *postings))
    assert rows(overdue_records(spark, export)) == expected


def test_state_key_count_is_bounded_and_studies_are_tracked_independently(
    spark, deliver, tmp_path
):
    job = OverdueRecords(Workspace(spark, tmp_path))
    studies = range(6_000)
    initial_postings = [(n, f"S{n}", at(0), "RECRUITING") for n in studies]
    updates = [(6_000 + n, f"S{n}", at(300), "RECRUITING") for n in studies[1::2]]
    deliver(
        job,
        studies=records(
            POSTING, *initial_postings, *updates, (12_000, "Z", at(500), None)
        ),
    )

    assert rows(job.verdicts().select("row_no")) == [(n,) for n in studies[::2]]
    assert job.waiting().count() == len(updates) + 1
    checkpoint_path = str(tmp_path / job.name / "follower" / "progress")
    assert spark.read.load(checkpoint_path, "statestore").count() <= 1024


def test_unmatched_report_is_emitted_after_both_watermarks_pass_its_window(
    spark, deliver, tmp_path
):
    job = StopsAfterReports(Workspace(spark, tmp_path))

    def process_batch(reports: list[tuple], stops: list[tuple]) -> list[tuple]:
        deliver(
            job,
            adverse_events=records(REPORT, *((s, at(n), "yes") for s, n in reports)),
            studies=records(POSTING, *((n, s, at(n), "TERMINATED") for s, n in stops)),
        )
        return rows(job.verdicts())

    reports = [("A", 200), ("A", 200.5), ("B", 200), ("C", 200), ("Z", 900)]
    same_day_pair = ("C", day(200), day(200))
    assert process_batch(reports, [("B", 199), ("C", 200), ("D", 210)]) == [
        same_day_pair
    ]
    assert job.waiting().count() == 4

    pairs = [("A", day(200), day(290)), same_day_pair, ("D", day(205), day(210))]
    assert (
        process_batch([("A", 200), ("D", 205)], [("A", 290), ("B", 291), ("Y", 320)])
        == pairs
    )

    assert set(process_batch([], [("Y", 321)])) - set(pairs) == {("B", day(200), None)}
    assert rows(job.waiting()) == [("D", day(205)), ("Z", day(900))]
    assert job.verdicts().count() == 4 and job.late_days().isEmpty()


def test_report_stop_pairs_match_brute_force_with_late_data_and_replays(
    spark, deliver, tmp_path
):
    rng = random.Random(2)
    job = StopsAfterReports(Workspace(spark, tmp_path))
    studies = ["hot"] * 30 + [None, *map(str, range(60))]
    events = [
        (rng.choice(studies), ts, rng.choice(["yes", "yes", "no"]))
        for ts in generate_out_of_order_times(rng, 900, 700)
    ]
    postings = [
        (row_no, rng.choice(studies), ts, rng.choice(["SUSPENDED"] * 3 + ["COMPLETED"]))
        for row_no, ts in enumerate(generate_out_of_order_times(rng, 400, 700))
    ]

    def build_tables(events: list[tuple], postings: list[tuple]) -> dict:
        return {
            "adverse_events": records(REPORT, *events),
            "studies": records(POSTING, *postings),
        }

    deliver(job, **build_tables(events[:600], postings[:150]))
    delete_batch_commit(tmp_path / job.name, 0)
    delete_batch_commit(tmp_path / job.name / "follower", 1)
    deliver(job, **build_tables(events[600:], postings[150:]))

    actual = rows(job.result())
    emitted = rows(job.verdicts())
    expected = reference_report_stop_pairs(events, postings)
    assert set(actual) == expected and len(actual) == len(expected)
    assert len(set(emitted)) == len(emitted) and len(
        set(emitted) & expected
    ) > 0.8 * len(expected)
    export = write_export(tmp_path / "export", **build_tables(events, postings))
    assert rows(stops_after_reports(spark, export)) == actual
