"""Classifiers for rows whose features are an array of string ``tokens``.

Tokens are feature-hashed, so there is no vocabulary to collect and the model size is fixed.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    transform,
    unwrap_udt,
    when,
)

from toxledger.sources.scratch import new_scratch_path

TRAINING = "training"
HOLDOUT = "holdout"

# Labelled rows whose row_no is divisible by this value form the holdout set.
_HOLDOUT_MODULUS = 5

_MAX_ITERATIONS = 20


def row_role(label: Column, unlabelled_role: str) -> Column:
    """Assign rows to the training, holdout or unlabelled split, deterministically by ``row_no``."""
    is_holdout = col("row_no") % _HOLDOUT_MODULUS == 0
    return (
        when(label.isNull(), unlabelled_role)
        .when(is_holdout, HOLDOUT)
        .otherwise(TRAINING)
    )


def category_tokens(*columns: str) -> Column:
    """Return one ``column=value`` token per column. Nulls get their own token."""
    return array(
        *(concat_ws("=", lit(name), col(name).cast("string")) for name in columns)
    )


def magnitude(number: Column) -> Column:
    """Return the log-scale bucket ``floor(log2(number + 1))``, or null if null or negative."""
    return when(number >= 0, floor(log2(number + 1)).cast("int"))


def magnitude_tokens(bucket: Column) -> Column:
    """Encode a :func:`magnitude` as cumulative tokens, so that close values share most tokens."""
    thresholds = sequence(lit(0), bucket)
    tokens = transform(
        thresholds, lambda threshold: concat(lit("magnitude>="), threshold)
    )
    return coalesce(tokens, lit(["magnitude unknown"]))


def word_tokens(text: Column) -> Column:
    """Tokenize ``text`` into lowercase words. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)


def collect_tokens_by_key(
    df: DataFrame, key: str, token: Column, feature_bits: int
) -> DataFrame:
    """Collect the ``tokens`` of each ``key``, deduplicated by hashed feature index.

    With the same ``feature_bits``, this yields the same feature vector as the full token list,
    while bounding the array length by the number of features.
    """
    hashed = _build_hashing_tf(feature_bits).transform(
        df.select(key, array(token).alias("tokens"))
    )
    feature_index = unwrap_udt("features")["indices"][0]
    deduplicated = hashed.groupBy(key, feature_index).agg(
        F.min(col("tokens")[0]).alias("token")
    )
    return deduplicated.groupBy(key).agg(collect_list("token").alias("tokens"))


def _build_hashing_tf(feature_bits: int) -> HashingTF:
    num_features = 2**feature_bits
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )


def fit_predict_probabilities(
    train_df: DataFrame,
    inference_df: DataFrame,
    num_classes: int,
    feature_bits: int,
    shrinkage: float,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add class probabilities to ``inference_df``.

    The probabilities are added as the array column ``chances``. ``train_df`` should be materialized
    and needs a ``label`` from 0 to ``num_classes`` - 1 and a sample weight ``count``. ``shrinkage``
    is the precision of the prior on each coefficient (L2 regularization), which prevents
    overfitting to rare tokens. If the training data has fewer than two classes, every row gets the
    Laplace-smoothed class priors.
    """
    class_counts = dict(train_df.groupBy("label").sum("count").collect())
    total = sum(class_counts.values())
    if len(class_counts) < 2:
        priors = [
            (class_counts.get(label, 0) + 1) / (total + num_classes)
            for label in range(num_classes)
        ]
        return inference_df.withColumn("chances", lit(priors).cast("array<double>"))

    hasher = _build_hashing_tf(feature_bits)
    regression = LogisticRegression(
        weightCol="count",
        regParam=shrinkage / total,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    # A freshly fitted model references the session through its training summary, so it cannot
    # always be serialized to executors. Saving and reloading it keeps only the coefficients.
    model_path = new_scratch_path(train_df.sparkSession)
    regression.fit(hasher.transform(train_df)).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(inference_df)
    )
    return scored.select(
        *inference_df.columns, vector_to_array("probability").alias("chances")
    )


def evaluate_holdout(scored: DataFrame, label_col: str) -> dict[str, float | None]:
    """Compute holdout metrics for ``probability`` against the boolean ``label_col``."""
    label = col(label_col).cast("double").alias("label")
    holdout = scored.where(col("row_role") == HOLDOUT).select(label, "probability")
    summary = holdout.agg(
        count("*").alias("holdout_rows"),
        avg("label").alias("true_share"),
        avg("probability").alias("mean_probability"),
    )
    metrics = summary.first().asDict()
    has_both_classes = metrics["true_share"] not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return metrics | {
        "roc_auc": evaluator.evaluate(holdout) if has_both_classes else None
    }
