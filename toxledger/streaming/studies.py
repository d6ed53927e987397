"""Streaming job for study registry records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from toxledger.clinical.studies import (
    TRIAL_INFO_COLUMNS,
    clean_studies,
    get_latest_records,
)
from toxledger.sources.versioned import UpsertTable
from toxledger.sources.workspace import Workspace
from toxledger.streaming.job import StreamJob


class LatestStudies(StreamJob):
    """Upsert the latest record for each study. Late-arriving older records never overwrite it."""

    name = "latest_studies"

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self._studies = UpsertTable(self.spark, self._path("studies"), ["study_id"])

    def result(self) -> DataFrame:
        return self._studies.read()

    def _writer(self, rows: DataFrame) -> DataStreamWriter:
        columns = (
            "study_id",
            "row_no",
            "posted_at",
            *TRIAL_INFO_COLUMNS,
            "sample_size",
        )
        latest_records = get_latest_records(clean_studies(rows).select(*columns))
        return latest_records.writeStream.outputMode("update").foreachBatch(
            self._upsert
        )

    def _upsert(self, updates: DataFrame, _batch_id: int) -> None:
        # The stateful aggregation already selected the latest records, so replays are idempotent.
        self._studies.upsert(updates)
