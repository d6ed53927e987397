"""Cell-level lineage from the gold table back to its source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from toxledger.clinical.rollup import DRUG, ROLLUP_RULES, First
from toxledger.clinical.trials import LITERATURE_COLUMNS
from toxledger.functions.text import fingerprint
from toxledger.operators.rows import drop_null_rows
from toxledger.operators.sieves import apply_bloom_filter
from toxledger.sources.scratch import materialize

# The gold columns whose value comes from a single drug-trial row.
TRACED_COLUMNS = [
    name
    for name, rule in ROLLUP_RULES.items()
    if isinstance(rule, First) and name not in LITERATURE_COLUMNS
]


def trace_first_values(gold_df: DataFrame, trials_df: DataFrame) -> DataFrame:
    """Return the source row and agreement counts for each non-null gold cell in ``TRACED_COLUMNS``.

    Candidates are the drug's rows where the column is not null. They are pre-aggregated by value,
    which spreads a skewed drug across all tasks. Ties for the most common value go to the one seen
    first. Values are counted by hash, and the full text is fetched only from the selected rows.
    """
    cell_keys = ["drug_name", "column_name"]
    gold_cells_df = drop_null_rows(
        gold_df.unpivot("drug_name", TRACED_COLUMNS, cell_keys[1], "gold_value")
    )
    source_df = trials_df.withColumnRenamed(DRUG, "drug_name")

    def unpivot_and_hash(df: DataFrame) -> DataFrame:
        cells_df = df.unpivot(
            ["drug_name", "row_no"], TRACED_COLUMNS, cell_keys[1], "value"
        )
        return drop_null_rows(cells_df, "value").withColumn(
            "mark", fingerprint(col("value"))
        )

    by_value = unpivot_and_hash(
        apply_bloom_filter(source_df, gold_df.select("drug_name"))
    ).groupBy(*cell_keys, "mark")
    value_counts_df = by_value.agg(
        count("*").alias("rows"), F.min("row_no").alias("row_no")
    )
    gold_hashes_df = gold_cells_df.select(
        *cell_keys, fingerprint(col("gold_value")).alias("gold_mark")
    )
    matching_count = when(col("mark") == col("gold_mark"), col("rows"))
    most_common = F.min(struct(-col("rows"), "row_no", "mark"))
    stats_df = (
        gold_hashes_df.join(value_counts_df, cell_keys, "left")
        .groupBy(*cell_keys)
        .agg(
            F.min("row_no").alias("source_row_no"),
            zeroifnull(F.sum("rows")).alias("candidate_rows"),
            zeroifnull(F.sum(matching_count)).alias("agreeing_rows"),
            count("mark").alias("distinct_values"),
            most_common["row_no"].alias("row_no"),
            most_common["mark"].alias("mark"),
        )
    )
    stats_df = materialize(stats_df)

    value_lookup_df = (
        unpivot_and_hash(apply_bloom_filter(source_df, stats_df.select("row_no")))
        .drop("row_no")
        .distinct()
    )
    source_ids_df = source_df.selectExpr(
        "drug_name", "row_no AS source_row_no", "study_id AS source_study_id"
    )
    source_keys = ["drug_name", "source_row_no"]
    study_lookup_df = apply_bloom_filter(
        source_ids_df, stats_df.select(*source_keys)
    ).distinct()
    lineage_df = gold_cells_df.join(stats_df, cell_keys).join(
        value_lookup_df, [*cell_keys, "mark"], "left"
    )
    return lineage_df.join(study_lookup_df, source_keys, "left").select(
        *cell_keys,
        "gold_value",
        "source_row_no",
        "source_study_id",
        "candidate_rows",
        "agreeing_rows",
        "distinct_values",
        col("value").alias("commonest_value"),
    )
