"""Test the registered SQL functions against their equivalent column expressions."""

import random
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests import odd_tables as odd
from tests.support import assert_same_rows, make_df, rows
from toxledger import sql_functions
from toxledger.clinical.data import TrialData
from toxledger.clinical.events import study_events
from toxledger.clinical.gold import explode_events
from toxledger.clinical.organs import OrganRules
from toxledger.clinical.studies import parse_dosage_columns
from toxledger.sources.scratch import materialize

VALUES_BY_TYPE = {
    "string": [
        *(
            odd.STUDY_IDS
            + odd.DRUG_NAMES
            + odd.EVENT_NAMES
            + odd.INVALID_NUMBERS
            + odd.COUNTS
        ),
        *(
            odd.FLAGS
            + odd.PHASES
            + odd.STATUSES
            + odd.AGES
            + odd.SEXES
            + odd.DOSES
            + odd.TEXTS
        ),
    ],
    "double": [None, 0.0, 1.0, 0.125, 3.0, -1.0, 800.0],
    "bigint": [None, 0, 1, 2],
}


@pytest.fixture(scope="module")
def data(spark, odd_export) -> TrialData:
    data = TrialData(spark.newSession(), odd_export)
    sql_functions.register_functions(data.spark, data.organ_rules)
    return data


@pytest.mark.parametrize("name", sql_functions.SCALAR_FUNCTIONS)
def test_scalar_function_matches_column_expression_without_python_udf(
    data, name, capsys
):
    (param_schema, build_expr), rng = sql_functions.SCALAR_FUNCTIONS[
        name
    ], random.Random(0)
    first, *others = (
        VALUES_BY_TYPE[f.dataType.simpleString()]
        for f in StructType.fromDDL(param_schema)
    )
    input_rows = [(value, *map(rng.choice, others)) for value in first * 9]
    df = make_df(data.spark, param_schema, input_rows)

    call = f"{name}({', '.join(df.columns)})"
    result = data.spark.sql(f"SELECT *, {call} AS result FROM {{table}}", table=df)
    expected = df.withColumn("result", build_expr(*map(col, df.columns)))
    assert result.dtypes == expected.dtypes
    assert_same_rows(result, expected)
    result.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_organ_system_function_applies_user_rules(data):
    statement = """SELECT row_no, organ_system(clean_event_name(adverse_event_name)) AS organ_system
        FROM {adverse_events} WHERE '{x}' RLIKE '.{3}'"""
    expected = data.organ_rules.tag(data.events).select("row_no", "organ_system")
    assert_same_rows(sql_functions.query(data, statement), expected)
    assert not data.spark.catalog.listTables()


def test_organ_system_function_is_not_registered_when_rules_exceed_limit(spark, data):
    session = spark.newSession()
    sql_functions.register_functions(
        session, OrganRules(data.stored("organ_keywords"), 3)
    )
    with pytest.raises(AnalysisException, match="organ_system"):
        session.sql("SELECT organ_system('rash')")


def test_lateral_parse_dosage_runs_without_join_shuffle_or_python_udf(data, capsys):
    statement = """SELECT row_no, dosage.* EXCEPT (dose_summary)
        FROM {disposition}, LATERAL parse_dosage(intervention_name) dosage"""
    result = sql_functions.query(data, statement)
    parsed = parse_dosage_columns(col("intervention_name"))
    assert_same_rows(
        result, data.raw("disposition").withColumns(parsed).select("row_no", *parsed)
    )
    result.explain()
    assert not re.search("Join|Exchange|Python", capsys.readouterr().out)


def test_table_functions_explode_summary_lists(data, capsys):
    summaries = materialize(
        study_events(data.events).withColumnRenamed("study_id", "drug_name")
    )

    def run_lateral_query(call: str):
        statement = f"SELECT drug_name, part.* FROM {{summaries}}, LATERAL {call} part"
        result = data.spark.sql(statement, summaries=summaries)
        result.explain()
        assert not re.search("Join|Exchange|Python", capsys.readouterr().out)
        return result

    events = run_lateral_query("top_events(ae_frequency_data)")
    assert_same_rows(events, explode_events(summaries).drop("grade_rows"))
    assert rows(run_lateral_query("listed_values(adverse_event_names)")) == sorted(
        (row.drug_name, position, value)
        for row in summaries.where("adverse_event_names != ''").collect()
        for position, value in enumerate(row.adverse_event_names.split("; "), 1)
    )
    grade_4_by_study = data.events.where(
        "severity_grade = 4 AND study_id IS NOT NULL"
    ).groupBy("study_id")
    grade_4_counts = (
        run_lateral_query("grade_counts(severity_grades)")
        .where("grade = 4")
        .drop("grade")
    )
    assert rows(grade_4_counts) == rows(grade_4_by_study.count())
