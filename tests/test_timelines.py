"""Test timeline jobs against hand-computed cases and for consistency with other jobs."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tests.support import records, rows, write_export
from toxledger.plans import timelines
from toxledger.plans.updates import study_status_history


def day(offset: float) -> datetime:
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(offset)


def test_event_joins_study_record_as_of_report_time(spark, tmp_path):
    studies = records(
        "study_id posted_at status enrollment",
        ("A", day(20), None, "n/a"),
        ("A", day(10), "WITHDRAWN", "1"),
        ("A", day(10), "RECRUITING", "12e0"),
        ("A", None, "COMPLETED", "5"),
        (None, day(0), "COMPLETED", "5"),
    )
    reports = [
        ("A", day(9)),
        ("A", day(10)),
        ("A", day(999)),
        ("A", None),
        (None, day(5)),
    ]
    events = records("study_id reported_at", *reports, ("a", day(15)))
    export = write_export(tmp_path, studies=studies, adverse_events=events)
    assert [
        row[3:] for row in rows(timelines.event_status_at_report(spark, export))
    ] == [
        (None, None, None, None),
        (3, day(10), "Recruiting", 12),
        (1, day(20), None, None),
        *[(None, None, None, None)] * 3,
    ]


def test_status_at_report_matches_status_history(spark, odd_export):
    periods = rows(study_status_history(spark, odd_export))
    events_df = timelines.event_status_at_report(spark, odd_export).where(
        "reported_at IS NOT NULL"
    )
    for _, study_id, reported_at, record, _, status, _ in rows(events_df):
        active_statuses = [
            p[2]
            for p in periods
            if p[0] == study_id and p[3] <= reported_at < (p[4] or day(9_999))
        ]
        assert active_statuses == ([] if record is None else [status])


def test_trailing_year_spans_365_utc_calendar_days(spark, tmp_path):
    drugs = records(
        "study_id drug_name", ("A", "x"), ("A", "X "), ("B", "x"), ("B", "placebo")
    )
    events = records(
        "study_id reported_at severity",
        ("A", day(0.99), "3"),
        ("B", day(364), "1"),
        ("A", day(365), "2"),
        ("A", day(730), "4"),
        ("A", day(100), "mild"),
        ("A", None, "5"),
    )
    export = write_export(tmp_path, drugs=drugs, adverse_events=events)
    assert rows(timelines.drug_trailing_toxicity(spark, export)) == [
        ("X", date(2020, 1, 1), 1, 1, 1, None),
        ("X", date(2020, 12, 30), 2, 1, 0.5, None),
        ("X", date(2020, 12, 31), 2, 0, 0, 1),
        ("X", date(2021, 12, 31), 1, 1, 1, 0),
    ]


def test_concurrent_trial_with_two_recruiting_periods_counts_once(spark, tmp_path):
    change_days = {
        "long": [0, 50],
        "twice": [10, 20, 30, 40],
        "next": [50],
        "other drug": [0],
    }
    studies = [
        {
            "study_id": study_id,
            "posted_at": day(offset),
            "status": ("RECRUITING", "SUSPENDED")[i % 2],
        }
        for study_id, offsets in change_days.items()
        for i, offset in enumerate(offsets)
    ]
    drug_rows = [
        ("long", "x"),
        ("long", "x"),
        ("twice", "x"),
        ("next", "x"),
        ("other drug", "y"),
    ]
    export = write_export(
        tmp_path, studies=studies, drugs=records("study_id drug_name", *drug_rows)
    )
    assert rows(timelines.concurrent_recruiting_trials(spark, export)) == [
        ("X", "long", 1, day(0), day(50), 1, 0),
        ("X", "next", 1, day(50), None, 0, 0),
        ("X", "twice", 1, day(10), day(20), 1, 1),
        ("X", "twice", 3, day(30), day(40), 1, 1),
        ("Y", "other drug", 1, day(0), None, 0, 0),
    ]


def test_burst_joins_statuses_in_following_90_days(spark, tmp_path):
    changes = [(0, "RECRUITING"), (20, "SUSPENDED"), (107, "TERMINATED")]
    studies = records(
        "study_id posted_at status", *(("A", day(offset), s) for offset, s in changes)
    )
    reports = [
        ("A", day(10), "y"),
        ("A", day(17), "n"),
        ("A", day(107), "n"),
        ("B", day(1), "y"),
    ]
    events = records("study_id reported_at serious", *reports)
    export = write_export(tmp_path, studies=studies, adverse_events=events)
    assert rows(timelines.statuses_after_bursts(spark, export)) == [
        ("A", day(10), day(17), 1, 1, "Recruiting", False, 10),
        ("A", day(10), day(17), 1, 2, "Suspended", True, 87),
        ("A", day(107), day(107), 0, 3, "Terminated", False, 90),
    ]


def test_trial_without_serious_event_is_censored_at_last_observation(spark, tmp_path):
    studies = records(
        "study_id posted_at", *((study, day(0)) for study in "ABCD"), ("E", None)
    )
    events = records(
        "study_id reported_at serious",
        ("A", day(-3), "y"),
        ("A", day(5.9), "y"),
        ("A", day(8), "y"),
        ("B", day(7), "n"),
        ("C", day(30), "y"),
        ("E", day(1), "y"),
    )
    drugs = records("study_id drug_name", *((study, "x") for study in "AABCDE"))
    export = write_export(tmp_path, studies=studies, adverse_events=events, drugs=drugs)
    assert rows(
        timelines.drug_time_to_serious_event(spark, export).drop("std_error")
    ) == [
        ("X", 5, 3, 1, pytest.approx(2 / 3)),
        ("X", 30, 1, 1, 0),
    ]


@pytest.mark.parametrize(
    "job",
    [
        timelines.event_status_at_report,
        timelines.drug_trailing_toxicity,
        timelines.concurrent_recruiting_trials,
        timelines.statuses_after_bursts,
        timelines.drug_time_to_serious_event,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_export, job):
    assert job(spark, empty_export).isEmpty()
