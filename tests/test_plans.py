"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when

from tests.support import make_df, make_raw_df, rows, settings
from toxledger.clinical.data import TrialData
from toxledger.clinical.events import collect_event_names, top_events
from toxledger.clinical.lineage import TRACED_COLUMNS, trace_first_values
from toxledger.clinical.rollup import roll_up
from toxledger.clinical.studies import collect_study_conditions
from toxledger.literature.statements import findings
from toxledger.operators.joins import filter_connected_pairs, fan_out, lookup
from toxledger.operators.phrases import find_phrases
from toxledger.operators.profiling import profile_columns
from toxledger.plans import literature, reports, stages, updates

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final AQE plan."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return get_final_plan


def max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_drug_trials_plan_has_no_python_udfs_or_nested_loop_joins(
    spark, small_export, final_plan
):
    plan = final_plan(stages.build_drug_trials(TrialData(spark, small_export)))
    assert "FileScan" in plan
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_event_scans_prune_columns_and_conditions_are_read_once(
    spark, small_export, final_plan
):
    plan = final_plan(stages.build_drug_trials(TrialData(spark, small_export)))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    columns = (
        re.findall("adverse_event_name|severity|num_affected|serious", scan)
        for scan in scans
    )
    assert sorted(filter(None, columns)) == [
        ["adverse_event_name"],
        ["adverse_event_name", "severity", "num_affected"],
        ["severity", "serious"],
    ]
    assert sum("condition_" in scan for scan in scans) == 1


def test_rollup_sorts_only_rows_containing_a_first_value(
    spark, small_export, final_plan
):
    trials = stages.enrich_drug_trials(spark, small_export)
    with settings(spark, LARGE_TABLE_CONF):
        plan = final_plan(roll_up(trials, ["ae_frequency_data", "adverse_event_names"]))
    assert not re.search(
        r"hashpartitioning\([^)]*(adverse_event_names|ae_frequency_data)", plan
    )
    sort_subplan = plan.partition("partial_collect_list(")[2]
    assert "LeftSemi" in sort_subplan
    join_left_side, _, scan_details = sort_subplan.partition("LeftSemi")[2].partition(
        "FileScan"
    )
    assert "Sort " not in join_left_side and "ae_frequency_data" in scan_details


def test_rollup_shuffles_text_columns_only_by_drug(spark, small_export, final_plan):
    trials = stages.enrich_drug_trials(spark, small_export)
    with settings(spark, LARGE_TABLE_CONF):
        plan = final_plan(roll_up(trials, ["ae_frequency_data", "adverse_event_names"]))
    assert set(re.findall(r"hashpartitioning\((\w+)", plan)) == {"drug_name_clean"}


def test_event_name_list_and_count_share_one_scan(spark, small_export, final_plan):
    plan = final_plan(collect_event_names(TrialData(spark, small_export).events))
    assert plan.count("FileScan") == 1


def test_top_events_applies_group_limit_before_shuffle(spark, small_export, final_plan):
    plan = final_plan(top_events(TrialData(spark, small_export).events))
    assert re.search(
        r"Exchange hashpartitioning\(study_id.*\n.*WindowGroupLimit.*20, Partial", plan
    )


def test_find_phrases_does_not_shuffle_texts_or_tokens(spark, final_plan):
    texts = spark.range(50).selectExpr(
        "id", "concat('took drug ', id, ' twice') AS text"
    )
    phrases = spark.range(0, 50, 10).selectExpr("concat('drug ', id)")
    with settings(spark, LARGE_TABLE_CONF):
        result = find_phrases(texts, "text", phrases)
        plan = final_plan(result)
    assert sorted(map(tuple, result.collect())) == [
        (n, 2, 5, f"drug {n}") for n in range(0, 50, 10)
    ]
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert len(shuffles) == 2 and all("phrase" in key for key in shuffles)


def test_lookup_against_aggregate_splits_skewed_key(spark):
    key = when(col("id") % 3 == 0, "hot").when(col("id") > 1, col("id").cast("string"))
    skewed = spark.range(60_000, numPartitions=8).select(
        key.alias("key"), md5(F.hex("id")).alias("load")
    )
    with settings(spark, LARGE_TABLE_CONF):
        joined = lookup(skewed, skewed.groupBy("key").count(), "key")
        assert max_partition_share(joined.where("length(load) + count > 0")) < 0.1


def test_fan_out_spreads_exploding_join_key_across_partitions(spark):
    facts = spark.range(300).select(lit("hot").alias("key"), col("id").alias("fact"))
    members = spark.range(3000).select(
        lit("hot").alias("key"), col("id").alias("member")
    )
    with settings(spark, LARGE_TABLE_CONF):
        assert max_partition_share(fan_out(facts, members, "key")) < 0.15


def test_top_events_builds_json_without_object_hash_aggregate(spark, final_plan):
    base_schema = (
        "row_no long, study_id string, ae_name_clean string, frequency_pct double"
    )
    events = make_df(
        spark,
        f"{base_schema}, severity_grade double",
        [
            (1, "A", None, 0.0, None),
            (2, "A", '["x"]', 5.0, 2.5),
            (3, "A", "", float("-inf"), 1.0),
        ],
    )
    assert "ObjectHashAggregate" not in final_plan(top_events(events))
    expected_json = (
        r'[{"name":"[\"x\"]","frequency_pct":5.0,"grade":2},{"frequency_pct":0.0},'
        '{"name":"","frequency_pct":"-Infinity","grade":1}]'
    )
    assert rows(top_events(events)) == [("A", expected_json)]


def test_collect_event_names_avoids_object_hash_aggregate(spark, final_plan):
    data = [
        (4, "A", "Rash"),
        (1, "A", None),
        (3, "A", "Cough"),
        (2, "A", "Rash"),
        (5, "B", None),
    ]
    names = collect_event_names(
        make_df(spark, "row_no long, study_id string, ae_name_clean string", data)
    )
    assert "ObjectHashAggregate" not in final_plan(names)
    assert rows(names) == [("A", "Rash; Cough", 2), ("B", "", 0)]


def test_windows_use_listagg_instead_of_collect_list(spark, small_export, final_plan):
    plan = final_plan(stages.build_drug_trials(TrialData(spark, small_export)))
    assert "Window [listagg(" in plan
    assert "Window [collect_list(" not in plan


def test_condition_lists_are_combined_without_object_hash_aggregate(spark, final_plan):
    columns = "study_id condition_name condition_mesh_id"
    data = [
        ("A", "Gout", None),
        ("A", "", "D2"),
        ("A", "Gout", "D1"),
        ("B", None, "D3"),
    ]
    conditions = collect_study_conditions(
        make_raw_df(spark, "conditions", columns, *data)
    )
    assert "ObjectHashAggregate" not in final_plan(conditions)
    assert rows(conditions) == [("A", "Gout; ", "D2; D1"), ("B", "", "D3")]


def test_profile_shuffles_no_aggregate_buffers_and_distinguishes_long_strings(
    spark, final_plan
):
    prefix = "x" * 200
    data = [(1, None), (2, prefix + "a"), (3, prefix + "b"), (4, prefix + "a"), (5, "")]
    df = make_df(spark, "row_no long, text string", data)
    profile = profile_columns({"notes": df}, {"notes": ["text"]}, "row_no")
    partial_aggs = re.findall(
        r"hashpartitioning\(column_no#\d+, value.*\n(.*)", final_plan(profile)
    )
    assert partial_aggs and all(
        "functions=[]" in aggregate for aggregate in partial_aggs
    )
    assert rows(profile.select("nunique", "filled_rows", "sample_value")) == [
        (3, 4, prefix[:100])
    ]


def test_lineage_trace_counts_values_without_grouping_by_full_text(spark, final_plan):
    first = "x" * 40 + "a"
    most_common = "x" * 40 + "b"
    data = [
        (1, None, "D", first),
        (2, "B", "D", most_common),
        (3, "C", "D", most_common),
    ]
    schema = "row_no long, study_id string, drug_name_clean string, age_range string"
    null_cols = {
        name: lit(None).cast("string") for name in TRACED_COLUMNS if name != "age_range"
    }
    trials = make_df(spark, schema, data).withColumns(null_cols)
    gold = trials.where("row_no = 1").withColumnRenamed("drug_name_clean", "drug_name")
    trace = trace_first_values(gold, trials)
    assert not re.search(r"partial_count|keys?=\[[^]]*gold_value", final_plan(trace))
    assert rows(trace) == [("D", "age_range", first, 1, None, 3, 1, 2, most_common)]


def test_study_summaries_are_joined_without_reaggregation(
    spark, small_export, final_plan
):
    plan = final_plan(stages.build_drug_trials(TrialData(spark, small_export)))
    assert not re.search(r"partial_max\((trial_phase|adverse_event_names)", plan)


def test_rollup_scans_column_once_and_nulls_all_but_first_value(
    spark, final_plan, tmp_path
):
    data = [
        (n, "Rare" if n < 5 else "Common", f"text {n}" if n % 5 else None)
        for n in range(99)
    ]
    df = make_df(
        spark, "row_no long, drug_name_clean string, drug_description string", data
    )
    df.write.parquet(path := str(tmp_path / "trials"))
    drugs = roll_up(spark.read.parquet(path))
    plan = final_plan(drugs)
    assert len(re.findall(r"FileScan parquet \[[^]]*drug_description", plan)) == 1
    assert re.search(r"THEN drug_description#\d+ END AS drug_description", plan)
    assert rows(drugs) == [("Common", "text 6"), ("Rare", "text 1")]


@pytest.mark.parametrize("events_of_last_study", [3, 600])
def test_connected_pairs_uses_blocks_only_for_skewed_keys(
    spark, final_plan, events_of_last_study
):
    drug_studies = make_df(
        spark, "drug int, study int", [(1, 1), (1, 1), (2, 1), (3, 2), (3, 2), (4, 3)]
    )
    study_events = [
        (1, -1),
        (1, -2),
        *((2, event) for event in range(events_of_last_study)),
    ]
    candidate_pairs = [
        (1, -1),
        (2, -2),
        (4, -1),
        *((3, event) for event in range(-1, 600)),
    ]
    result = filter_connected_pairs(
        make_df(spark, "drug int, event int", candidate_pairs),
        drug_studies,
        make_df(spark, "study int, event int", study_events),
    )
    assert ("_block" in final_plan(result)) == (events_of_last_study == 600)
    assert rows(result) == [
        (1, -1),
        (2, -2),
        *((3, n) for n in range(events_of_last_study)),
    ]


def test_release_diff_scores_both_releases_in_one_pass(spark, small_export):
    with patch.object(updates, "attach", wraps=updates.attach) as attach_spy:
        changes = updates.gold_release_diff(spark, small_export, target_count=20)
    assert attach_spy.call_count == 1
    change_types = [
        change_type for (change_type,) in rows(changes.select("change_type"))
    ]
    assert "changed" in change_types and change_types.count(
        "entered"
    ) == change_types.count("left")


def test_sentences_without_findings_are_filtered_before_shuffle(
    spark, small_export, final_plan
):
    result = literature.extract_literature_findings(spark, small_export)
    scan_filters = re.findall(
        r"(.*)\n.*\n.*FileScan parquet \[[^]]*sentence#", final_plan(result)
    )
    assert scan_filters and all("endpoint|objective" in node for node in scan_filters)
    assert rows(result) == rows(
        findings(literature.tag_publication_sentences(spark, small_export))
    )


def test_gold_sample_rolls_up_only_selected_drugs(spark, small_export):
    with patch.object(reports, "roll_up", wraps=roll_up) as roll_up_spy:
        sample = reports.gold_sample_rows(spark, small_export)
    (trials,) = roll_up_spy.call_args.args
    assert rows(trials.select("drug_name_clean").distinct()) == rows(
        sample.select("drug_name")
    )
