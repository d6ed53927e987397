"""Separate each drug's contribution to toxicity from that of other drugs in the same studies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from toxledger.clinical.events import compute_high_grade_shares
from toxledger.operators.joins import lookup
from toxledger.operators.regression import fit_additive_effects
from toxledger.sources.scratch import materialize


def estimate_drug_effects(
    drug_studies: DataFrame,
    events: DataFrame,
    penalty: float = 5.0,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Estimate each drug's effect on a study's high-grade event share, relative to ``baseline``.

    Each study with a drug and a graded event is one observation, modeled as the mean share plus
    the effects of its drugs. ``penalty`` shrinks the effects of rarely tested drugs toward zero.
    ``crude_share`` is the unadjusted mean over the drug's studies, which other drugs in those
    studies can inflate.
    """
    observations = materialize(
        lookup(drug_studies, compute_high_grade_shares(events), "study_id", how="inner")
    )
    baseline = (
        observations.drop("drug_name").distinct().agg(avg("share")).first()[0] or 0.0
    )
    centered_shares = observations.select(
        "drug_name", "study_id", col("share") - baseline
    )
    effects = fit_additive_effects(
        centered_shares.toDF("item", "group", "target"), penalty, tolerance
    )
    crude_stats = observations.groupBy("drug_name").agg(
        count("*").alias("num_studies"),
        avg("share").alias("crude_share"),
        lit(baseline).alias("baseline"),
    )
    return crude_stats.join(effects.toDF("drug_name", "own_effect"), "drug_name")
