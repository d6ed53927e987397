"""Ranking, validating and comparing tables with one row per drug."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    from_json,
    lit,
    posexplode_outer,
    try_element_at,
    when,
)

from toxledger.clinical.rollup import DRUG, ROLLUP_RULES
from toxledger.clinical.trials import ROW_KEY
from toxledger.operators.ordered import SortOrder, keep_first_per_group
from toxledger.operators.ranking import get_top_n_rows, with_rank
from toxledger.operators.rows import drop_null_rows
from toxledger.sources.fields import select_existing_columns

# Number of drugs published in the gold table.
TARGET_DRUG_COUNT = 5000

# Drugs with more participants than this are flagged for review.
MAX_PLAUSIBLE_PARTICIPANTS = 1_000_000

# The published columns. The last two are extra columns appended after the agreed schema.
GOLD_COLUMNS = ("drug_name", *ROLLUP_RULES)
SCHEMA_COLUMNS = GOLD_COLUMNS[:-2]

# The columns that count toward the completeness score.
SCORED_COLUMNS = (
    "adverse_event_names",
    "dose_range",
    "disease_indications",
    "primary_toxic_organ_system",
    "nct_ids",
    "trial_phases",
    "routes",
    "total_sample_size",
)
_SCORED_NUMERIC_COLUMNS = ("dose_range", "total_sample_size")

# Schemas of the two JSON string columns. The grade is a string because it may overflow a bigint.
TOP_EVENTS_TYPE = "array<struct<name: string, frequency_pct: double, grade: string>>"
HISTOGRAM_TYPE = "map<string, bigint>"


def completeness_score(drugs_df: DataFrame) -> Column:
    """Count the non-null scored columns. Empty strings and zeros count as populated."""
    scored_cols = select_existing_columns(drugs_df, SCORED_COLUMNS).columns
    # In a sort expression, a literal 0 would be interpreted as a column ordinal.
    zero = lit(False).cast("int")
    return sum((col(name).isNotNull().cast("int") for name in scored_cols), zero)


def with_completeness_score(drugs_df: DataFrame) -> DataFrame:
    """Add the ``completeness_score`` column."""
    return drugs_df.withColumn("completeness_score", completeness_score(drugs_df))


def rank_order(drugs_df: DataFrame) -> SortOrder:
    """Return the sort order for ranking: score descending, trial count descending, then name.

    The completeness score is computed if its column is missing.
    """
    has_score = "completeness_score" in drugs_df.columns
    score = col("completeness_score") if has_score else completeness_score(drugs_df)
    trial_count_order = [desc("num_trials")] if "num_trials" in drugs_df.columns else []
    return [score.desc(), *trial_count_order, "drug_name"]


def _select_rank_keys(scored_df: DataFrame) -> DataFrame:
    """Select only the ranking keys, to avoid sorting drug rows that are kilobytes wide."""
    return scored_df.select("drug_name", "completeness_score", "num_trials")


def select_scoring_inputs(df: DataFrame) -> DataFrame:
    """Select the ranking inputs from drug-trial or study rows, reducing text to presence flags."""
    numeric_cols = [ROLLUP_RULES[name].source for name in _SCORED_NUMERIC_COLUMNS]
    text_cols = [
        ROLLUP_RULES[name].source
        for name in SCORED_COLUMNS
        if name not in _SCORED_NUMERIC_COLUMNS
    ]
    inputs_df = select_existing_columns(df, [*ROW_KEY, *numeric_cols, *text_cols])
    return inputs_df.withColumns(
        {
            name: when(col(name).isNotNull(), True)
            for name in text_cols
            if name in inputs_df.columns
        }
    )


def aggregate_scoring_inputs(inputs_df: DataFrame, *flag_cols: str) -> DataFrame:
    """Aggregate the output of :func:`select_scoring_inputs` to one row per drug.

    The result has the trial count and the scored columns, with text reduced to presence flags.
    Each additional column in ``flag_cols`` is true if it is true in any of the drug's rows.
    """

    def aggregate_column(name: str) -> Column:
        rule = ROLLUP_RULES[name]
        return (
            rule.function(rule.source)
            if name in _SCORED_NUMERIC_COLUMNS
            else bool_or(rule.source)
        )

    return inputs_df.groupBy(col(DRUG).alias("drug_name")).agg(
        count_distinct("study_id").alias("num_trials"),
        *(aggregate_column(name).alias(name) for name in SCORED_COLUMNS),
        *(bool_or(name).alias(name) for name in flag_cols),
    )


def compute_rank_keys_from_trials(inputs_df: DataFrame) -> DataFrame:
    """Compute each drug's score and trial count without a full rollup.

    ``inputs_df`` is the output of :func:`select_scoring_inputs`.
    """
    return _select_rank_keys(
        with_completeness_score(aggregate_scoring_inputs(inputs_df))
    )


def compute_score_distribution(
    scored_df: DataFrame, count: int = TARGET_DRUG_COUNT
) -> DataFrame:
    """Count the drugs per completeness score, both overall and within the top ``count``."""

    def count_by_score(drugs_df: DataFrame, output_col: str) -> DataFrame:
        return drugs_df.groupBy("completeness_score").agg(
            F.count("*").alias(output_col)
        )

    gold_counts_df = count_by_score(get_top_ranks(scored_df, count), "gold_drugs")
    return (
        count_by_score(scored_df, "num_drugs")
        .join(gold_counts_df, "completeness_score", "left")
        .fillna(0)
    )


def with_drug_rank(scored_df: DataFrame) -> DataFrame:
    """Add a 1-based ``drug_rank`` with no gaps or ties."""
    ranks_df = with_rank(
        _select_rank_keys(scored_df), rank_order(scored_df), "drug_rank"
    )
    return scored_df.join(ranks_df.select("drug_name", "drug_rank"), "drug_name")


def get_top_ranks(scored_df: DataFrame, count: int = TARGET_DRUG_COUNT) -> DataFrame:
    """Return the name, score, trial count and ``drug_rank`` of the top ``count`` drugs."""
    return get_top_n_rows(
        _select_rank_keys(scored_df), rank_order(scored_df), count, "drug_rank"
    )


def top_drugs(scored_df: DataFrame, count: int = TARGET_DRUG_COUNT) -> DataFrame:
    """Return the full rows of the top ``count`` drugs, replacing the score with ``drug_rank``."""
    ranks_df = get_top_ranks(scored_df, count).select("drug_name", "drug_rank")
    return scored_df.join(ranks_df, "drug_name").drop("completeness_score")


def conform_schema(
    drugs_df: DataFrame, schema: Sequence[str] = SCHEMA_COLUMNS
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Reorder columns to match ``schema``, extras last. Missing columns are reported, not added."""
    present_cols = [name for name in schema if name in drugs_df.columns]
    schema_diff = {
        "missing_columns": [name for name in schema if name not in present_cols],
        "extra_columns": [name for name in drugs_df.columns if name not in schema],
    }
    return drugs_df.select(*present_cols, *schema_diff["extra_columns"]), schema_diff


class ValidationResult(NamedTuple):
    """The repaired drug table and its validation findings, with one row per check."""

    repaired: DataFrame
    findings: DataFrame


def validate_drugs(drugs_df: DataFrame, order: SortOrder) -> ValidationResult:
    """Deduplicate by drug name, drop null names, and report implausible participant totals.

    Deduplication keeps the first row per name according to ``order``. The checks run in sequence,
    each on the output of the previous one.
    """
    deduplicated_df = keep_first_per_group(drugs_df, ["drug_name"], order)
    has_name = col("drug_name").isNotNull()
    participants = (
        col("total_sample_size") if "total_sample_size" in drugs_df.columns else lit(0)
    )
    counts_df = deduplicated_df.agg(
        F.count("*").alias("different"),
        count_if(has_name).alias("named"),
        count_if(has_name & (participants > MAX_PLAUSIBLE_PARTICIPANTS)).alias("huge"),
    )
    findings_df = counts_df.withColumn(
        "given", drugs_df.agg(F.count("*")).scalar()
    ).selectExpr(
        """stack(3,
            'duplicate_names', 'WARN', given - different, different,
            'null_names', 'WARN', different - named, named,
            'huge_totals', 'NOTE', huge, named
        ) AS (check_name, level, found, rows_left)"""
    )
    return ValidationResult(deduplicated_df.where(has_name), findings_df)


def explode_events(gold_df: DataFrame) -> DataFrame:
    """Explode ``ae_frequency_data`` into typed rows, each with the histogram count of its grade."""
    parsed_df = gold_df.select(
        "drug_name",
        from_json("severity_grades", HISTOGRAM_TYPE).alias("histogram"),
        from_json("ae_frequency_data", TOP_EVENTS_TYPE).alias("events"),
    )
    # A non-outer explode would make Spark parse the JSON again to filter out empty arrays.
    events_df = parsed_df.select(
        "*", posexplode_outer("events").alias("position", "event")
    )
    return drop_null_rows(events_df, "position").select(
        "drug_name",
        (col("position") + 1).alias("event_no"),
        col("event.name").alias("ae_name"),
        "event.frequency_pct",
        col("event.grade").try_cast("long").alias("grade"),
        try_element_at("histogram", concat(lit("grade_"), "event.grade")).alias(
            "grade_rows"
        ),
    )


def diff_releases(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the drugs added, removed or changed between two outputs of :func:`top_drugs`.

    Comparisons are null-safe, and rank-only changes are ignored.
    """
    old_rank = col("old.drug_rank")
    new_rank = col("new.drug_rank")
    changed_cols = (
        when(~col(f"old.{name}").eqNullSafe(col(f"new.{name}")), name)
        for name in ROLLUP_RULES
        if name in new_df.columns
    )
    in_both = old_rank.isNotNull() & new_rank.isNotNull()
    change_type = (
        when(in_both, "changed").when(old_rank.isNull(), "entered").otherwise("left")
    )
    joined_df = old_df.alias("old").join(new_df.alias("new"), "drug_name", "full")
    changes_df = joined_df.select(
        "drug_name",
        change_type.alias("change_type"),
        when(in_both, concat_ws(",", *changed_cols)).alias("changed_columns"),
        old_rank.alias("old_rank"),
        new_rank.alias("new_rank"),
    )
    return changes_df.where(~col("changed_columns").eqNullSafe(""))
