"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    xxhash64,
)

from toxledger.analytics.safety import EVENT_NAME_COLUMN, filter_named_events
from toxledger.clinical.organs import UNMAPPED, OrganRules
from toxledger.operators.joins import lookup
from toxledger.operators.rows import filter_without_pushdown, filter_computed_not_null

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# With this many counters, the error in a name's count is below 0.03% of all rows.
_MAX_TRACKED_NAMES = 10_000

# 2^13 HyperLogLog registers give distinct counts a standard error of 1.2%.
_SKETCH_BITS = 13


def estimate_frequency_quantiles(events: DataFrame, rules: OrganRules) -> DataFrame:
    """Estimate the median and upper quantiles of ``frequency_pct`` per organ system."""
    with_frequency = filter_without_pushdown(events, col("frequency_pct").isNotNull())
    estimates = percentile_approx(
        "frequency_pct", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    by_organ = (
        rules.tag(with_frequency)
        .fillna({"organ_system": UNMAPPED})
        .groupBy("organ_system")
    )
    return by_organ.agg(
        count("*").alias("event_rows"),
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def estimate_frequent_events(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Estimate counts for the event names that make up at least ``min_share`` of named rows.

    The threshold is lowered by 10% so that estimation error does not cause false negatives.
    """
    threshold = 0.9 * min_share
    max_names = math.ceil(1 / threshold)
    top_k_expr = f"approx_top_k({EVENT_NAME_COLUMN}, {max_names}, {max(_MAX_TRACKED_NAMES, 40 * max_names)})"
    named_events = filter_computed_not_null(events, EVENT_NAME_COLUMN)
    top_k = named_events.agg(
        expr(top_k_expr).alias("top"), count("*").alias("named_rows")
    )
    estimates = top_k.select(
        inline("top").alias(EVENT_NAME_COLUMN, "approx_rows"), "named_rows"
    )
    return estimates.where(col("approx_rows") >= threshold * col("named_rows"))


def estimate_distinct_events(drug_studies: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate the number of distinct events across each drug's studies.

    Each drug is joined to one HyperLogLog sketch per study instead of to all its event names.
    """
    # Hash the names so that the empty string is counted; the sketch would otherwise skip it.
    name_sketch = hll_sketch_agg(xxhash64(EVENT_NAME_COLUMN), _SKETCH_BITS)
    sketches = (
        filter_named_events(events).groupBy("study_id").agg(name_sketch.alias("names"))
    )
    by_drug = lookup(drug_studies, sketches, "study_id", how="inner").groupBy(
        "drug_name"
    )
    return by_drug.agg(
        count("*").alias("event_studies"),
        hll_sketch_estimate(hll_union_agg("names")).alias("approx_events"),
    )
