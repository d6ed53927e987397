"""Test which columns the sequential safety test replicates for each drug in a study."""

from datetime import UTC, datetime
from unittest.mock import Mock

from tests.support import make_df, records, rows
from toxledger.sources.workspace import Workspace
from toxledger.streaming import monitoring


def test_alerts_recover_report_details_from_event_id(
    spark, deliver, tmp_path, monkeypatch
):
    with_states_spy = Mock(wraps=monitoring.with_states)
    monkeypatch.setattr(monitoring, "with_states", with_states_spy)
    drugs = make_df(
        spark, "drug_name string, study_id string", [("A", "S"), ("B", "S"), ("C", "T")]
    )
    job = monitoring.SequentialSafetyTest(Workspace(spark, tmp_path), drugs)
    timestamps = [datetime(2020, 1, day, tzinfo=UTC) for day in range(1, 21)]
    events = [
        (row_no, study, ts, "3")
        for study in "ST"
        for row_no, ts in enumerate(timestamps)
    ]
    deliver(
        job, adverse_events=records("row_no study_id reported_at severity", *events)
    )

    expected_alerts = [
        (drug, 1, 14, study, timestamps[14], 15) for drug, study in rows(drugs)
    ]
    assert rows(job.result()) == expected_alerts
    assert rows(job.scores()) == [(drug, 10, 20, 1) for drug in "ABC"]
    replicated_columns = set(with_states_spy.call_args.args[0].columns)
    assert replicated_columns == {"drug_name", "event", "input", "position", "initial"}
