"""The cleaning rules exposed as SQL UDFs, for querying the tables with Spark SQL.

Scalar function bodies are generated from the same column expressions that the build uses, so the
two stay in sync. Spark inlines the functions, so they incur no Python UDF overhead.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructType

from toxledger.clinical import gold
from toxledger.clinical.data import TrialData
from toxledger.clinical.organs import OrganRules
from toxledger.functions import dosage, drugs, events, numbers, studies, text
from toxledger.sources.tables import ORGAN_RULES_TABLE

# Scalar function name -> (parameter DDL, column expression builder).
SCALAR_FUNCTIONS: dict[str, tuple[str, Callable[..., Column]]] = {
    "clean_drug_name": ("name string", drugs.clean_drug_name),
    "clean_identifier": ("id string", text.strip),
    "approval_flag": (
        "flag string",
        lambda flag: drugs.approval_flag(flag, StringType()),
    ),
    "nct_id": ("study_id string", studies.nct_id),
    "registry_source": ("study_id string", studies.registry_source),
    "normalize_phase": ("phase string", studies.normalize_phase),
    "normalize_status": ("status string", studies.normalize_status),
    "normalize_sex": ("sex string", studies.normalize_sex),
    "age_range": ("least_age string, greatest_age string", studies.age_range),
    "source_type": ("publication_id string", studies.source_type),
    "clean_event_name": ("name string", events.clean_event_name),
    "lenient_number": ("written string", numbers.to_number),
    "frequency_pct": ("affected double, at_risk double", events.frequency_pct),
    "serious_flag": ("flag string", events.serious_flag),
    "is_high_grade": ("grade double", events.is_high_grade),
    "dose_amount": ("wording string", dosage.dose_amount),
    "dose_unit": ("wording string", dosage.dose_unit),
    "dose_route": ("wording string", dosage.route),
    "dose_schedule": ("wording string", dosage.schedule),
    "dose_summary": (
        "amount double, unit string, route string, every string",
        dosage.dose_summary,
    ),
    "combination_flag": ("drug_arms bigint", dosage.combination_flag),
}

# Table-valued function name -> (parameter DDL, query). Intended for use in lateral joins.
TABLE_FUNCTIONS = {
    "parse_dosage": (
        "arm_text string",
        """SELECT *, dose_summary(dose_amount, dose_unit, route, frequency) AS dose_summary FROM (
            SELECT dose_amount(arm_text) AS dose_amount, dose_unit(arm_text) AS dose_unit,
                dose_route(arm_text) AS route, dose_schedule(arm_text) AS frequency)""",
    ),
    "listed_values": (
        "joined string",
        """SELECT pos + 1 AS value_no, col AS value
            FROM posexplode(CASE WHEN joined != '' THEN split(joined, '; ') END)""",
    ),
    "top_events": (
        "events_json string",
        f"""SELECT pos + 1 AS event_no, col.name AS ae_name, col.frequency_pct AS frequency_pct,
                try_cast(col.grade AS bigint) AS grade
            FROM posexplode(from_json(events_json, '{gold.TOP_EVENTS_TYPE}'))""",
    ),
    "grade_counts": (
        "grades_json string",
        f"""SELECT try_cast(substring_index(key, '_', -1) AS bigint) AS grade, value AS grade_rows
            FROM explode(from_json(grades_json, '{gold.HISTOGRAM_TYPE}'))""",
    ),
}


def register_functions(spark: SparkSession, rules: OrganRules | None = None) -> None:
    """Register all functions in the session, plus ``organ_system(name)`` if ``rules`` is given.

    ``organ_system`` is skipped if there are too many rules for a single expression. Such rule sets
    are applied with a join instead.
    """
    scalar_functions = dict(SCALAR_FUNCTIONS)
    if rules and rules.fits_expression:
        scalar_functions["organ_system"] = ("name string", rules.organ_system)
    for name, (parameters, build_expr) in scalar_functions.items():
        return_type, body = _render_sql_expression(spark, parameters, build_expr)
        _create_temporary_function(spark, name, parameters, return_type, body)
    for name, (parameters, query) in TABLE_FUNCTIONS.items():
        _create_temporary_function(spark, name, parameters, "TABLE", query)


def query(data: TrialData, statement: str, **tables: DataFrame) -> DataFrame:
    """Register all functions and run a SQL statement with placeholders such as ``FROM {drugs}``.

    Placeholders resolve to ``tables`` first, then to the raw tables. No temporary views are left
    in the session.
    """
    register_functions(
        data.spark, data.organ_rules if data.has(ORGAN_RULES_TABLE) else None
    )
    placeholders = set(re.findall(r"\{([A-Za-z_]\w*)\}", statement))
    tables = {
        name: data.raw(name) for name in placeholders - tables.keys() if data.has(name)
    } | tables
    template = statement.replace("{", "{{").replace("}", "}}")
    for name in tables:
        template = template.replace(f"{{{{{name}}}}}", f"{{{name}}}")
    return data.spark.sql(template, **tables) if tables else data.spark.sql(statement)


def _render_sql_expression(
    spark: SparkSession, parameters: str, build_expr: Callable
) -> tuple[str, str]:
    """Return the data type and SQL text of a column expression, as resolved by Spark's analyzer."""
    schema = StructType.fromDDL(parameters)
    empty_df = spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )
    result_df = empty_df.select(build_expr(*map(col, schema.names)).alias("result"))
    expression = result_df._jdf.queryExecution().analyzed().expressions().head().child()
    return result_df.dtypes[0][1], expression.sql()


def _create_temporary_function(
    spark: SparkSession, name: str, parameters: str, return_type: str, body: str
) -> None:
    signature = f"{name}({parameters}) RETURNS {return_type}"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
