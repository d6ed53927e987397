"""Ingest a registry's nested JSON Lines study records into flat raw tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    from_json,
    inline,
    lit,
    when,
)

from toxledger.concurrency import run_concurrently
from toxledger.sources.scratch import materialize
from toxledger.sources.workspace import Workspace

QUARANTINE_TABLE = "broken_records"

# Each record has a study_id and one array of structs per table, with these element schemas.
RECORD_TABLE_SCHEMAS = {
    "studies": """row_no bigint, study_id string, phase string, status string, start_year bigint,
        enrollment string, title string, brief_summary string, study_type string,
        sponsor_type string, minimum_age string, maximum_age string, gender string,
        posted_at timestamp""",
    "drugs": """row_no bigint, study_id string, drug_name string, rx_normalized_name string,
        drugbank_id string, drug_moa_id string, drug_description string, fda_approved string,
        ema_approved string, pmda_approved string""",
    "conditions": "row_no bigint, study_id string, condition_name string, condition_mesh_id string",
    "disposition": """row_no bigint, study_id string, intervention_type string,
        intervention_name string, group_type string, arm_group_label string, description string""",
}

# Spark accepts non-standard JSON by default. Timestamps without an offset are parsed as UTC.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
    "columnNameOfCorruptRecord": "unread",
}


def read_records(
    spark: SparkSession,
    path: str,
    table_schemas: Mapping[str, str] = RECORD_TABLE_SCHEMAS,
) -> DataFrame:
    """Parse each non-blank line into a row with ``file`` and either ``record`` or ``broken_line``.

    A line is malformed unless it is a single JSON object whose values match the schema. Unknown
    fields are ignored, and missing fields are null.
    """
    lines = spark.read.text(path, lineSep="\n").where(col("value").rlike(r"\S"))
    array_fields_ddl = ", ".join(
        f"`{name}` array<struct<{fields}>>" for name, fields in table_schemas.items()
    )
    # The parser stops after the first JSON value. Wrapping the line in an outer object forces it to
    # parse the whole line, so trailing content is not silently dropped.
    wrapped_json = concat(lit('{"record":'), "value", lit(',"ended":true}'))
    schema = f"record struct<study_id string, {array_fields_ddl}>, ended boolean, unread string"
    parsed = inline(array(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)))
    is_valid = expr("unread IS NULL AND ended IS NOT NULL AND record IS NOT NULL")
    return lines.select(
        col("_metadata.file_path").alias("file"), "value", parsed
    ).select(
        "file",
        when(is_valid, col("record")).alias("record"),
        when(~is_valid, col("value")).alias("broken_line"),
    )


def ingest_records(
    path: str, raw: Workspace, table_schemas: Mapping[str, str] = RECORD_TABLE_SCHEMAS
) -> dict[str, int]:
    """Flatten the records at ``path`` into raw tables, and report and return the record counts.

    A nested row without a ``study_id`` inherits it from the parent record. Malformed lines produce
    no rows and are saved unchanged in the ``quarantine`` folder. The JSON is parsed once, and there
    is no shuffle.
    """
    observation = Observation()
    records = read_records(raw.spark, path, table_schemas).observe(
        observation,
        count("*").alias("records_read"),
        count("record").alias("records_landed"),
        count("broken_line").alias("records_quarantined"),
    )
    records = materialize(records)

    def write_table(name: str) -> None:
        exploded_df = records.select(
            col("record.study_id").alias("_id"), inline(f"record.`{name}`")
        )
        nested_study_id = (
            col("study_id") if "study_id" in exploded_df.columns else lit(None)
        )
        raw.save(
            exploded_df.withColumn("study_id", coalesce(nested_study_id, "_id")).drop(
                "_id"
            ),
            name,
        )

    malformed_df = records.where("broken_line IS NOT NULL").selectExpr(
        "file", "broken_line AS line"
    )
    write_quarantine = partial(quarantine(raw).save, malformed_df, QUARANTINE_TABLE)
    run_concurrently(
        raw.spark,
        write_quarantine,
        *(partial(write_table, name) for name in table_schemas),
    )
    raw.report("registry_records", observation.get)
    return observation.get


def quarantine(raw: Workspace) -> Workspace:
    """Return the workspace for malformed lines, kept separate so no job reads them as raw data."""
    return Workspace(raw.spark, raw.path("quarantine"))
