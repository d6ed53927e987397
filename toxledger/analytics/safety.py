"""Adverse events per drug, pooled over all of the drug's trials.

Events belong to a study and not to an arm, so these figures describe the trials in which a drug
took part. They are not evidence that the drug caused the events.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    desc_nulls_last,
    get,
    greatest,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from toxledger.clinical.organs import OrganRules
from toxledger.concurrency import run_concurrently
from toxledger.functions.events import is_high_grade
from toxledger.functions.numbers import percent
from toxledger.operators.cooccurrence import split_hot_groups
from toxledger.operators.itemsets import find_frequent_itemsets
from toxledger.operators.joins import BLOCK_SIZE, fan_out, lookup
from toxledger.operators.ordered import top_k_per_group
from toxledger.operators.rows import (
    filter_without_pushdown,
    filter_computed_not_null,
    union_all,
    drop_null_rows,
)
from toxledger.sources.scratch import materialize

EVENT_NAME_COLUMN = "ae_name_clean"
ROW_COUNT_COLUMNS = ("event_rows", "serious_rows", "high_grade_rows")

# The studies of one tier differ in their number of drugs by at most this factor.
_TIER_FACTOR = 8


def row_count_aggregates() -> list[Column]:
    """Aggregates over cleaned events: all rows, the serious ones and those of a high grade."""
    high_grade = is_high_grade(col("severity_grade"))
    counts = (F.count("*"), count_if("is_serious"), count_if(high_grade))
    return [count.alias(name) for count, name in zip(counts, ROW_COUNT_COLUMNS)]


def filter_named_events(events: DataFrame) -> DataFrame:
    """The cleaned events that have both a study and a name."""
    return filter_computed_not_null(
        drop_null_rows(events, "study_id"), EVENT_NAME_COLUMN
    )


def compute_pooled_incidence(drug_studies: DataFrame, events: DataFrame) -> DataFrame:
    """People affected and at risk for each drug and event, from rows with consistent counts."""
    affected = col("affected")
    at_risk = col("at_risk")
    usable = filter_without_pushdown(
        filter_named_events(events), (at_risk > 0) & affected.between(0, at_risk)
    )
    per_study = usable.groupBy("study_id", EVENT_NAME_COLUMN).agg(
        F.sum(affected).alias("affected"), F.sum(at_risk).alias("at_risk")
    )
    by_drug = fan_out(per_study, drug_studies, "study_id").groupBy(
        "drug_name", EVENT_NAME_COLUMN
    )
    return by_drug.agg(
        F.count("*").alias("num_studies"),
        F.sum(affected).alias("total_affected"),
        F.sum(at_risk).alias("total_at_risk"),
        percent(F.sum(affected), F.sum(at_risk)).alias("incidence_pct"),
    )


def _count_studies(
    drug_studies: DataFrame,
    reports: DataFrame,
    crowded_size: int,
    cut: Callable[[DataFrame], DataFrame],
    also: DataFrame | None = None,
) -> DataFrame:
    """``cut`` of the exact ``num_studies`` of drugs and events, and the maxima over those studies.

    Both tables should be stored. ``reports`` holds a study, an event and the values to maximize.

    Studies with more than ``crowded_size`` drugs are taken in tiers of size, the largest first. A
    tier is counted once for all drugs that have the same studies so far, and hands on only the
    events that survive ``cut``. Other counts are looked up there when a lower tier needs them. A
    drug's largest crowded study is only ever looked up, so an event that the drug has in it alone
    is left out unless it is among the reports in ``also``.
    """
    values = reports.columns[2:]
    members = drug_studies.select("drug_name", "study_id")
    tiers = {crowded_size: split_hot_groups(members, crowded_size)}
    while not tiers[max(tiers)].peers.isEmpty():
        size = _TIER_FACTOR * max(*tiers, 1)
        tiers[size] = split_hot_groups(members, size)

    # Counts by ``peer`` and event, each with the peer that stands for every drug in them.
    layers: list[tuple[DataFrame, DataFrame]] = []
    if len(tiers) > 1:
        in_largest = reports.withColumns(
            {"peer": col("study_id"), "num_studies": lit(1)}
        )
        largest = tiers[crowded_size].peers.withColumn("peer", col("largest"))
        layers.append((in_largest, largest))

    def count(memberships: DataFrame, opened: list[DataFrame]) -> DataFrame:
        """The events of these memberships. A row of ``opened`` adds a pair but does not count."""
        met = [fan_out(reports, memberships, "study_id")]
        met += [pairs.select("drug_name", EVENT_NAME_COLUMN) for pairs in opened]
        maxima = (F.max(name).alias(name) for name in values)
        grouped = union_all(met).groupBy("drug_name", EVENT_NAME_COLUMN)
        return grouped.agg(F.count("study_id").alias("num_studies"), *maxima)

    def with_higher_tiers(counted: DataFrame) -> DataFrame:
        totals = {name: greatest(name, f"more.{name}") for name in values}
        totals["num_studies"] = col("num_studies") + zeroifnull("more.num_studies")
        for more, peers in layers:
            more = more.select(
                "peer", EVENT_NAME_COLUMN, struct("num_studies", *values).alias("more")
            )
            counted = lookup(counted, peers.select("drug_name", "peer"), "drug_name")
            counted = (
                lookup(counted, more, "peer", EVENT_NAME_COLUMN)
                .withColumns(totals)
                .drop("peer", "more")
            )
        return counted

    handed_on: list[DataFrame] = []
    for upper, lower in pairwise(reversed(tiers)):
        peers, further, _ = tiers[lower]
        each_peer = peers.where("drug_name = peer")
        opened = [
            lookup(pairs, each_peer, "drug_name", how="left_semi")
            for pairs in handed_on
        ]
        if also is not None:
            best = also.withColumnRenamed("study_id", "largest")
            opened.append(lookup(each_peer, best, "largest", how="inner"))
        own = further.where(col("size") <= upper).selectExpr(
            "peer AS drug_name", "study_id"
        )
        counted = materialize(count(own, opened))
        survivors = cut(with_higher_tiers(counted)).selectExpr(
            "drug_name AS peer", EVENT_NAME_COLUMN
        )
        handed_on = [fan_out(materialize(survivors), peers.drop("largest"), "peer")]
        layers.append((counted.withColumnRenamed("drug_name", "peer"), peers))
    return cut(with_higher_tiers(count(tiers[crowded_size].small, handed_on)))


def most_reported_events(
    drug_studies: DataFrame,
    events: DataFrame,
    k: int = 20,
    crowded_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Each drug's ``k`` events that most of its studies report. The higher frequency wins a tie."""
    maxima = {"max_frequency_pct": "frequency_pct", "max_grade": "severity_grade"}
    by_study = filter_named_events(events).groupBy("study_id", EVENT_NAME_COLUMN)
    exposures, reports = run_concurrently(
        events.sparkSession,
        lambda: materialize(drug_studies),
        lambda: materialize(
            by_study.agg(*(F.max(of).alias(name) for name, of in maxima.items()))
        ),
    )
    tie_break = [desc_nulls_last("max_frequency_pct"), EVENT_NAME_COLUMN]

    def best(counted: DataFrame) -> DataFrame:
        order = [desc("num_studies"), *tie_break]
        top = top_k_per_group(counted, ["drug_name"], order, k, "event_rank")
        return top.select(
            "drug_name", "event_rank", EVENT_NAME_COLUMN, "num_studies", *maxima
        )

    # An event of a single study can only be among a drug's best if it is among that study's best.
    best_of_study = top_k_per_group(reports, ["study_id"], tie_break, k, "rank").drop(
        "rank"
    )
    return _count_studies(exposures, reports, crowded_size, best, also=best_of_study)


def compute_organ_profiles(
    drug_studies: DataFrame, events: DataFrame, rules: OrganRules
) -> DataFrame:
    """Each drug's event rows per organ system, and the system's share of the drug's rows."""
    mapped = filter_computed_not_null(
        rules.tag(drop_null_rows(events, "study_id")), "organ_system"
    )
    per_study = mapped.groupBy("study_id", "organ_system").agg(*row_count_aggregates())
    event_rows, *graver_rows = (F.sum(name).alias(name) for name in ROW_COUNT_COLUMNS)
    by_drug = fan_out(per_study, drug_studies, "study_id").groupBy(
        "drug_name", "organ_system"
    )
    per_drug = by_drug.agg(event_rows, F.count("*").alias("num_studies"), *graver_rows)
    drug_rows = F.sum("event_rows").over(Window.partitionBy("drug_name"))
    return per_drug.withColumn("organ_share", col("event_rows") / drug_rows)


def disproportionality_signals(
    drug_studies: DataFrame,
    events: DataFrame,
    min_studies: int = 3,
    min_ratio: int = 2,
    crowded_size: int = BLOCK_SIZE,
) -> DataFrame:
    """The events that a drug's studies report at least ``min_ratio`` times as often as others do.

    Each signal comes with its two-by-two table over the studies that have both a drug and a named
    event, its proportional reporting ratio and its uncorrected chi-square.
    """
    if min_studies < 2:
        raise ValueError("A signal needs at least two studies.")
    exposures, reports = run_concurrently(
        events.sparkSession,
        lambda: materialize(drug_studies),
        lambda: materialize(
            filter_named_events(events).select("study_id", EVENT_NAME_COLUMN).distinct()
        ),
    )
    exposed, reporting = (
        rows.select("study_id").distinct() for rows in (exposures, reports)
    )
    studies = materialize(exposed.join(reporting, "study_id"))
    total = studies.count()

    def frequent(rows: DataFrame, key: str, count: str) -> tuple[DataFrame, DataFrame]:
        """The rows and the study counts of the drugs or events that can take part in a signal."""
        rows = lookup(rows, studies, "study_id", how="left_semi")
        counts = rows.groupBy(key).count().toDF(key, count)
        counts = materialize(counts.where(col(count) >= min_studies))
        return materialize(lookup(rows, counts, key, how="left_semi")), counts

    (exposures, per_drug), (reports, per_event) = run_concurrently(
        events.sparkSession,
        partial(frequent, exposures, "drug_name", "with_drug"),
        partial(frequent, reports, EVENT_NAME_COLUMN, "with_event"),
    )

    # Of drugs that share an event's studies, the one with the fewest studies has the highest ratio.
    def signals(counted: DataFrame) -> DataFrame:
        repeated = counted.where(col("num_studies") >= min_studies)
        tables = lookup(
            lookup(repeated, per_drug, "drug_name"), per_event, EVENT_NAME_COLUMN
        )
        return _filter_signals_by_ratio(tables, total, min_ratio)

    return _count_studies(exposures, reports, crowded_size, signals)


def _filter_signals_by_ratio(
    tables: DataFrame, total: int, min_ratio: int
) -> DataFrame:
    """Fill in each two-by-two table from its margins, and keep those whose ratio is high enough."""
    a = col("num_studies")
    b = col("with_drug") - a
    c = col("with_event") - a
    d = total - a - b - c

    def times(left: Column, right: Column) -> Column:
        """An exact product, which as a bigint could overflow."""
        return left.cast("decimal(18)") * right.cast("decimal(18)")

    excess = (times(a, d) - times(b, c)).cast("double")
    margins = times(a + b, c + d).cast("double") * times(a + c, b + d).cast("double")
    signals = tables.where((c >= 1) & (times(a, c + d) >= times(min_ratio * c, a + b)))
    return signals.select(
        "drug_name",
        EVENT_NAME_COLUMN,
        a.alias("both_studies"),
        b.alias("drug_only"),
        c.alias("event_only"),
        d.alias("neither"),
        ((a / (a + b)) / (c / (c + d))).alias("prr"),
        try_divide(total * excess * excess, margins).alias("chi_square"),
    )


def find_frequent_event_sets(
    events: DataFrame, min_studies: int = 3, min_percent: int = 1
) -> DataFrame:
    """The pairs and triples of events that many studies report together."""
    reports = (
        filter_named_events(events).select("study_id", EVENT_NAME_COLUMN).distinct()
    )
    return find_frequent_itemsets(reports, min_studies, min_percent).select(
        *(get("items", i).alias(f"event_{letter}") for i, letter in enumerate("abc")),
        col("baskets").alias("num_studies"),
        "support",
        "lift",
    )
