"""Per-drug dose statistics and dose-toxicity trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    contains,
    count,
    count_distinct,
    log2,
    lower,
    regr_slope,
    when,
)

from toxledger.clinical.events import compute_high_grade_shares
from toxledger.clinical.studies import select_arms
from toxledger.functions import dosage
from toxledger.operators.joins import BLOCK_SIZE, lookup, substring_join
from toxledger.operators.ranking import compute_exact_summary
from toxledger.operators.rows import filter_without_pushdown
from toxledger.sources.scratch import materialize

DRUG_UNIT_KEY = ["drug_name", "dose_unit"]

# A slope smaller than this is floating-point noise.
_SLOPE_EPSILON = 1e-9


def match_drug_arms(
    drug_studies: DataFrame, disposition: DataFrame, crowded_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return one row per drug and arm of its studies that mentions it and has a positive dose.

    Most studies have few drugs, so every arm is compared with every drug. Studies with more than
    ``crowded_size`` drugs use an indexed substring join to avoid the O(arms * drugs) cost.
    """
    intervention = col("intervention_name")
    parsed_arms = select_arms(disposition, drugs_only=True).select(
        "study_id",
        lower(intervention).alias("text"),
        dosage.dose_amount(intervention).alias("dose_amount"),
        dosage.dose_unit(intervention).alias("dose_unit"),
    )
    dosed_arms = filter_without_pushdown(parsed_arms, col("dose_amount") > 0)

    named_drugs = filter_without_pushdown(drug_studies, col("drug_name") != "")
    skew_flags = named_drugs.groupBy("study_id").agg(
        (count("*") > crowded_size).alias("crowded")
    )
    drugs = materialize(
        lookup(named_drugs, skew_flags, "study_id").withColumn(
            "name", lower("drug_name")
        )
    )
    regular_drugs = drugs.where(~col("crowded"))
    skewed_drugs = drugs.where(col("crowded"))
    matches = dosed_arms.join(regular_drugs, "study_id").where(contains("text", "name"))
    if not skewed_drugs.isEmpty():
        skewed_studies = skewed_drugs.select("study_id").distinct()
        skewed_arms = lookup(dosed_arms, skewed_studies, "study_id", how="left_semi")
        skewed_matches = substring_join(
            skewed_arms, "text", skewed_drugs, "name", by=["study_id"]
        )
        matches = matches.unionByName(skewed_matches)
    return matches.select(*DRUG_UNIT_KEY, "study_id", "dose_amount")


def compute_dose_statistics(drug_arms: DataFrame) -> DataFrame:
    """Compute the minimum, median and maximum dose per drug and unit.

    ``drug_arms`` should be the materialized output of :func:`match_drug_arms`.
    """
    study_counts = drug_arms.groupBy(*DRUG_UNIT_KEY).agg(
        count_distinct("study_id").alias("num_studies")
    )
    dose_stats = compute_exact_summary(drug_arms, DRUG_UNIT_KEY, "dose_amount")
    return dose_stats.join(study_counts, DRUG_UNIT_KEY).select(
        *DRUG_UNIT_KEY,
        col("count").alias("num_arms"),
        "num_studies",
        *(col(name).alias(f"{name}_dose") for name in ("min", "median", "max")),
    )


def compute_dose_toxicity_slopes(
    drug_arms: DataFrame, events: DataFrame, min_studies: int = 3
) -> DataFrame:
    """Estimate the change in the share of high-grade events per doubling of a drug's dose.

    Each study with graded events contributes one regression point per drug and unit, at its
    highest dose from :func:`match_drug_arms`.
    """
    shares = compute_high_grade_shares(events).withColumnRenamed("share", "y")
    log_doses = drug_arms.groupBy(*DRUG_UNIT_KEY, "study_id").agg(
        log2(F.max("dose_amount")).alias("x")
    )
    points = lookup(log_doses, shares, "study_id", how="inner")
    regressions = points.groupBy(*DRUG_UNIT_KEY).agg(
        count("*").alias("num_studies"),
        avg("y").alias("mean_high_grade_share"),
        when(F.min("x") < F.max("x"), regr_slope("y", "x")).alias("slope"),
    )
    slope = col("slope")
    trends = regressions.where((col("num_studies") >= min_studies) & slope.isNotNull())
    return trends.withColumn(
        "slope", when(F.abs(slope) < _SLOPE_EPSILON, 0.0).otherwise(slope)
    )
