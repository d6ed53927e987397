"""Test helpers for writing small exports, running SQL definitions and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Schema of each raw table. Columns without a type suffix are strings.
TABLE_SCHEMAS = {
    "studies": "row_no:int study_id phase status start_year:int enrollment title brief_summary "
    "study_type sponsor_type minimum_age maximum_age gender posted_at:time",
    "drugs": "row_no:int study_id drug_name rx_normalized_name drugbank_id drug_moa_id "
    "drug_description fda_approved ema_approved pmda_approved",
    "conditions": "row_no:int study_id condition_name condition_mesh_id",
    "disposition": "row_no:int study_id intervention_type intervention_name group_type "
    "arm_group_label description",
    "relations": "row_no:int study_id relation_type related_id",
    "adverse_events": "row_no:int study_id adverse_event_name meddra_id severity num_affected "
    "num_at_risk serious reported_at:time",
    "outcomes": "row_no:int study_id outcome_type why_stopped outcome_text",
    "drug_moa": "row_no:int drug_moa_id drugbank_id drug_name target_name action_type",
    "organ_keywords": "rule_no:int organ_system keyword",
    "publications": "row_no:int pmid_or_doi text published_at:time",
    "alt_studies": "row_no:int study_id study_phase recruitment_status overall_status min_age sex "
    "target_size:int enrollment_count:float posted_at:time",
    "alt_drugs": "row_no:int study_id drug name rxnorm_name db_id moa fda_approved:bool "
    "ema_approved:int pmda_approval",
    "alt_adverse_events": "row_no:int study_id term event_name meddra_code subjects_affected:int "
    "num_events:int subjects_at_risk:float is_serious:bool",
}

# Disable AQE partition coalescing so that even small tables span many partitions and tasks.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_ARROW_TYPES = {
    "": pa.string(),
    "int": pa.int64(),
    "float": pa.float64(),
    "bool": pa.bool_(),
    "time": pa.timestamp("us", "UTC"),
}


def records(columns: str, *values: tuple) -> list[dict]:
    """Build row dictionaries from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build a raw Arrow table. Omitted fields are null; ``row_no`` auto-increments unless given."""
    column_specs = (spec.partition(":") for spec in TABLE_SCHEMAS[table_name].split())
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, _, type_name in column_specs]
    )
    return pa.Table.from_pylist(
        [{"row_no": i} | row for i, row in enumerate(rows, 1)], schema
    )


def write_export(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(query: str, export_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables of an export."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{export_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, ignoring small floating-point differences when sorting."""
    columns = (
        (
            column.cast(_ARROW_TYPES["time"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in _to_arrow(table).columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    rounded = (
        float(f"{value:.6g}") if isinstance(value, float) else value for value in row
    )
    return [(value is not None, value) for value in rounded]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to 9 digits."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    actual_counts = Counter(rows(actual))
    expected_counts = Counter(rows(expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert len(extra) == len(missing), f"surplus: {extra[:3]}, lacking: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def read_report(work_dir: Path, name: str) -> dict:
    """Read the metrics from the JSON report called ``name``."""
    return json.loads(
        (work_dir / "reports" / f"{name}.json").read_text(encoding="utf-8")
    )


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def delete_batch_commit(job_dir: Path, batch_id: int) -> None:
    """Delete a checkpoint commit to simulate a crash between writing a batch and committing it."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (job_dir / "progress" / "commits" / name).unlink()


def make_df(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from a DDL schema and one tuple per row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in values],
        arrow_schema,
    )
    return spark.createDataFrame(table).repartition(3)


def make_raw_df(
    spark: SparkSession, table_name: str, columns: str, *values: tuple
) -> DataFrame:
    """Create a DataFrame for a raw table, with the same defaults as :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records(columns, *values))
    ).repartition(3)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
