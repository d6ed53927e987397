"""Metrics that each build stage reports on its output tables.

Each metric row has the columns ``metric``, ``item`` and ``amount``. Stages 2 to 8 count drug rows;
if a stage writes one row per study, each study is weighted by its ``drug_rows`` column. Row and
fill counts are collected with an ``Observation`` during the stage's write.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from toxledger.clinical.quality import is_filled
from toxledger.operators.profiling import count_values
from toxledger.operators.ranking import compute_exact_summary
from toxledger.operators.rows import single_row_df, union_all
from toxledger.reporting import report
from toxledger.sources.fields import FieldMapping
from toxledger.sources.workspace import Workspace

# Callback that a stage may return, after writing its tables, to compute its metrics on demand.
LazyMetrics = Callable[[], DataFrame]

# Maximum number of metrics logged per stage. The saved table contains all of them.
_MAX_LOGGED_METRICS = 60


def save_metrics(metrics: DataFrame, stage: int, workspace: Workspace) -> None:
    """Save and log a stage's metrics, overwriting those from its previous run."""
    stage_metrics = metrics.select(lit(stage).alias("stage"), "*")
    saved_metrics = _folder(workspace).save(stage_metrics, f"{stage:02d}")
    rows_to_log = saved_metrics.orderBy("item", "metric").take(_MAX_LOGGED_METRICS)
    report(
        f"stage {stage}",
        {f"{row.metric} {row.item}".strip(): row.amount for row in rows_to_log},
    )


def load_metrics(workspace: Workspace, stages: range) -> DataFrame:
    """Load the metrics saved by the latest run of each of the given stages."""
    return union_all(_folder(workspace).load(f"{stage:02d}") for stage in stages)


def observe_metrics(
    table: DataFrame, **aggregates: Column
) -> tuple[DataFrame, LazyMetrics]:
    """Return ``table`` with ``aggregates`` observed, and a callback to read them after the write.

    There must be no shuffle between this call and the write: Spark only guarantees that a retried
    task is counted once in a job's final stage.
    """
    observation = Observation()
    aliased_exprs = (expr.alias(name) for name, expr in aggregates.items())

    def get_metrics() -> DataFrame:
        observed_values = {
            name: lit(observation.get.get(name) or 0) for name in aggregates
        }
        return single_row_df(table.sparkSession).select(
            inline(_build_metrics_array(observed_values))
        )

    return table.observe(observation, *aliased_exprs), get_metrics


def drug_rows(*columns: str, **conditions: Column) -> dict[str, Column]:
    """Build sums of ``drug_rows`` over studies: total ``rows``, per filled column and per condition."""
    conditions = {
        "rows": lit(True),
        **conditions,
        **{name: is_filled(name) for name in columns},
    }
    return {
        name: F.sum(when(condition, col("drug_rows")))
        for name, condition in conditions.items()
    }


def row_count_aggregates(*columns: str) -> dict[str, Column]:
    """Build aggregates for the total number of ``rows`` and the fill count of each column."""
    return {"rows": count("*"), **{name: count_if(is_filled(name)) for name in columns}}


def compute_totals(table: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` over a saved table, for metrics that cannot be observed on write."""
    return table.agg(_build_metrics_array(aggregates).alias("figures")).select(
        inline("figures")
    )


def count_by_value(table: DataFrame, weight: Column, **values: Column) -> DataFrame:
    """Compute the weighted row count for each non-null value of each metric."""
    counts = count_values(table.withColumns(values), list(values), weight)
    metrics = counts.withColumn("row_count", col("row_count").cast("double"))
    return metrics.toDF("metric", "item", "amount")


def median(studies: DataFrame, column: str) -> DataFrame:
    """Compute the median of a study-level column, weighted by ``drug_rows``."""
    summary = compute_exact_summary(studies, [], column, weight=col("drug_rows"))
    return summary.select(
        inline(_build_metrics_array({f"median_{column}": col("median")}))
    )


def get_table_sizes(profile: DataFrame) -> DataFrame:
    """Return the row and column counts of each profiled table."""
    sizes = _build_metrics_array(
        {"rows": F.max("row_count"), "columns": count("*")}, "table_name"
    )
    return (
        profile.groupBy("table_name")
        .agg(sizes.alias("figures"))
        .select(inline("figures"))
    )


def field_sources(
    field_mappings: dict[str, FieldMapping], profile: DataFrame
) -> DataFrame:
    """Return each field's ``source_column`` with that column's filled and total row counts."""
    source_rows = [
        [table, *source]
        for table, mapping in field_mappings.items()
        for source in mapping.sources.items()
    ]
    entries = explode(lit(source_rows).cast("array<array<string>>")).alias("entry")
    key_columns = ["table_name", "field_name", "source_column"]
    sources = single_row_df(profile.sparkSession).select(entries)
    sources = sources.select(
        *(col("entry")[i].alias(name) for i, name in enumerate(key_columns))
    )
    is_source = col("column_name") == col("source_column")
    return (
        sources.join(profile, "table_name")
        .groupBy(*key_columns)
        .agg(
            F.max(when(is_source, col("filled_rows")).otherwise(0)).alias(
                "filled_rows"
            ),
            F.max("row_count").alias("row_count"),
        )
    )


def _build_metrics_array(
    metrics: Mapping[str, Column], item_column: str | None = None
) -> Column:
    label = (col(item_column) if item_column else lit("")).alias("item")
    metric_structs = (
        struct(lit(metric).alias("metric"), label, expr.cast("double").alias("amount"))
        for metric, expr in metrics.items()
    )
    return array(*metric_structs)


def _folder(workspace: Workspace) -> Workspace:
    return Workspace(workspace.spark, workspace.path("stage_figures"))
