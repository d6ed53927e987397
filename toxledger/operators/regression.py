"""Ridge regression with one coefficient per item, for any number of items."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from toxledger.operators.cooccurrence import sum_through_groups
from toxledger.sources.scratch import materialize


def fit_additive_effects(
    members_df: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Fit an ``effect`` per ``item`` so that each ``group``'s effects sum to about its ``target``.

    ``members_df`` has one row per ``item`` and ``group`` with the ``target``, and should be
    materialized. The fit minimizes the squared error plus ``penalty`` times the squared effects.
    The conjugate gradient method (Chronopoulos and Gear, 1989) runs until every effect is accurate
    to ``tolerance``. All vectors stay distributed; each iteration collects three scalars.
    """
    preconditioned = (col("residual") / col("diagonal")).alias("value")
    state_df = members_df.groupBy("item").agg(
        (count("*") + penalty).alias("diagonal"), F.sum("target").alias("residual")
    )
    state_df = state_df.withColumns(
        dict.fromkeys(["effect", "direction", "response"], lit(0.0))
    )
    step_size, previous_rho = 1.0, math.inf
    while True:
        totals_df = sum_through_groups(
            members_df.select("item", "group"), state_df.select("item", preconditioned)
        )
        state_df = materialize(state_df.drop("total").join(totals_df, "item"))
        matvec = col("total") + penalty * preconditioned
        residual_norm_sq, rho, curvature = state_df.agg(
            F.sum(F.pow("residual", 2)),
            F.sum(col("residual") * preconditioned),
            F.sum(matvec * preconditioned),
        ).first()
        # All eigenvalues are at least the penalty, so the error is at most residual norm / penalty.
        if math.sqrt(residual_norm_sq or 0) <= penalty * tolerance:
            return state_df.select("item", "effect")

        beta = rho / previous_rho
        step_size = rho / (curvature - beta * rho / step_size)
        previous_rho = rho
        direction = preconditioned + beta * col("direction")
        response = matvec + beta * col("response")
        state_df = state_df.withColumns(
            {
                "effect": col("effect") + step_size * direction,
                "residual": col("residual") - step_size * response,
                "direction": direction,
                "response": response,
            }
        )
