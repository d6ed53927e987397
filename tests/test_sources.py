"""Tests for table ingestion, storage and upserts."""

from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests.support import assert_same_rows, get_file_mtimes, make_df, rows
from toxledger.plans import intake
from toxledger.sources import filesystem
from toxledger.sources.buckets import Buckets
from toxledger.sources.scratch import (
    materialize,
    get_checkpoint_dir,
    short_lived_scratch,
)
from toxledger.sources.tables import MissingTableError, read_table, with_row_order
from toxledger.sources.versioned import AppendTable, UpsertTable, AggregateTable
from toxledger.sources.workspace import Workspace


def write_file(path, **columns) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return str(path)


def test_ingest_copies_exactly_and_skips_already_loaded_tables(
    spark, odd_export, tmp_path
):
    intake.ingest_raw_tables(spark, odd_export, tmp_path, ["studies"])
    original_mtimes = get_file_mtimes(tmp_path / "studies.parquet")
    result = intake.ingest_raw_tables(
        spark, odd_export, tmp_path, ["studies", "results", "outcomes"]
    )

    assert rows(result) == [
        ("outcomes", "loaded", 132, 5),
        ("results", "missing", None, None),
        ("studies", "skipped", 176, 14),
    ]
    assert get_file_mtimes(tmp_path / "studies.parquet") == original_mtimes
    assert_same_rows(
        read_table(spark, tmp_path, "studies"), read_table(spark, odd_export, "studies")
    )


def test_ingest_continues_after_corrupt_table_and_overwrites_partial_write(
    spark, tmp_path
):
    source = tmp_path / "source"
    raw = tmp_path / "raw"
    write_file(source / "drugs/train/0.parquet", name=["z"])
    write_file(source / "drugs/train/1.parquet", extra=[1, 2], name=["b", "a"])
    (source / "studies.parquet").write_text("made up for the test, and not Parquet")
    write_file(raw / "drugs.parquet/part-0.parquet", name=["left behind"])

    result = intake.ingest_raw_tables(spark, source, raw, ["studies", "drugs"])
    assert rows(result) == [
        ("drugs", "loaded", 3, 2),
        ("studies", "failed", None, None),
    ]
    sorted_df = with_row_order(read_table(spark, raw, "drugs")).orderBy("row_no")
    assert sorted_df.select("name", "extra").collect() == [
        ("z", None),
        ("b", 1),
        ("a", 2),
    ]


def test_ingest_rejects_source_overwrite_and_path_traversal(spark, tmp_path):
    write_file(tmp_path / "drugs.parquet/0.parquet", name=["a"])
    with pytest.raises(ValueError, match="its own folder"):
        intake.ingest_raw_tables(spark, tmp_path, f"file:{tmp_path}/", ["drugs"])
    with pytest.raises(ValueError, match="not a table name"):
        intake.ingest_raw_tables(spark, tmp_path, tmp_path / "raw", ["../drugs"])


def test_shards_are_appended_by_column_name(spark, tmp_path):
    shards = [
        write_file(tmp_path / "second.parquet", a=[1, 1], b=["x", "x"]),
        write_file(tmp_path / "first.parquet", c=[True], b=["y"]),
    ]
    appended = intake.append_shards(spark, shards, "table")
    assert rows(appended) == [
        (0, 1, "x", None),
        (0, 1, "x", None),
        (1, None, "y", True),
    ]


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, odd_export, tmp_path
):
    intake.quarantine_event_rows(spark, odd_export, tmp_path)
    load = Workspace(spark, tmp_path).load
    combined = load("accepted_events").unionByName(
        load("quarantined_events").drop("reasons")
    )
    assert_same_rows(combined, read_table(spark, odd_export, "adverse_events"))


def test_empty_bucketed_table_preserves_schema_on_reload(spark, tmp_path):
    empty_df = spark.range(5).selectExpr("string(id) AS study_id", "id").where("id < 0")
    Workspace(spark, tmp_path).save(empty_df, "facts", Buckets("study_id", 4))
    reopened = Workspace(spark, tmp_path)
    for df in (reopened.load("facts"), reopened.load_bucketed("facts")):
        assert df.dtypes == empty_df.dtypes and df.isEmpty()


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in Workspace(spark).folder


def test_short_lived_scratch_deletes_only_its_own_tables_on_exit(spark):
    persistent_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        temp_file = materialize(persistent_df).inputFiles()[0]
        assert filesystem.exists(spark, temp_file)
    assert not filesystem.exists(spark, temp_file)
    assert materialize(persistent_df).count() == 3


def test_overwrite_recovers_from_crash_between_moves(spark, tmp_path, monkeypatch):
    def fail_on_second_move(session, source: str, target: str) -> None:
        if "_unfinished" in source:
            raise OSError("power cut")
        original_move(session, source, target)

    workspace = Workspace(spark, tmp_path)
    original_move = filesystem.move
    workspace.save(spark.range(1), "release")
    with pytest.raises(Exception, match="disk full"):
        workspace.save(
            spark.range(1).select(raise_error("disk full").cast("long")), "release"
        )
    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(filesystem, "move", fail_on_second_move)
        workspace.save(spark.range(2), "release")
    assert not (tmp_path / "release.parquet").exists()
    assert rows(Workspace(spark, tmp_path).load("release")) == [(0,), (1,)]


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


@pytest.fixture
def counts(spark):
    return lambda *data: make_df(spark, "key string, amount bigint", data)


def test_upserts_replace_by_key_across_snapshots(spark, tmp_path, counts):
    table = UpsertTable(spark, tmp_path, ["key"], snapshot_every=2)
    with pytest.raises(MissingTableError):
        table.read()

    table.upsert(counts(("a", 1), ("b", 1), (None, 1)))
    first_version = table.read()
    for change in [("a", 2), (None, 3), ("a", None), ("c", 5), ("c", 6)]:
        table.upsert(counts(change))
    assert rows(table.read()) == [(None, 3), ("a", None), ("b", 1), ("c", 6)]
    assert rows(first_version) == [(None, 1), ("a", 1), ("b", 1)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path, counts):
    table = UpsertTable(spark, tmp_path, ["key"])
    table.upsert(counts(("a", 1)))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(
            counts(("a", 2)).withColumn("amount", raise_error("lost").cast("bigint"))
        )
    write_file(tmp_path / "000000000001-changes/part-0.parquet", key=["a"], amount=[9])
    assert rows(table.read()) == [("a", 1)]

    table.upsert(counts(("b", 2)))
    assert rows(table.read()) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("snapshot_every", [1, 2, 16])
def test_aggregate_table_add_is_idempotent_per_version(
    spark, tmp_path, counts, snapshot_every
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    table = AggregateTable(spark, tmp_path, sum_by_key, snapshot_every)
    for version, row in [(0, ("a", 1)), (1, ("a", 10)), (1, ("a", 10)), (2, ("b", 5))]:
        table.add(counts(row), version)
    assert rows(table.read()) == [("a", 11), ("b", 5)]


def test_appended_rows_are_visible_only_after_commit(spark, tmp_path, counts):
    table = AppendTable(spark, tmp_path)
    table.append(counts(("a", 1)), 0)
    write_file(tmp_path / "version=1/part-0.parquet", key=["half written"], amount=[9])
    assert rows(table.read()) == [("a", 1)]
    for _ in range(2):
        table.append(counts(("b", 2)), 1)
    assert rows(table.read()) == [("a", 1), ("b", 2)]
