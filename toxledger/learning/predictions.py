"""Predict missing severity grades, organ systems of unmapped events and trial termination risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    when,
)

from toxledger.clinical.studies import get_latest_records
from toxledger.functions.events import is_high_grade
from toxledger.learning.tokens import (
    TRAINING,
    category_tokens,
    collect_tokens_by_key,
    magnitude,
    magnitude_tokens,
    row_role,
    fit_predict_probabilities,
    word_tokens,
)
from toxledger.operators.joins import lookup
from toxledger.operators.rows import filter_without_pushdown, drop_null_rows
from toxledger.sources.scratch import materialize


def _is_training_row() -> Column:
    return col("row_role") == TRAINING


def predict_high_grade_probabilities(
    events: DataFrame, feature_bits: int = 16
) -> DataFrame:
    """Predict the probability of grade 3 or higher for each ungraded or holdout event row.

    Rows with identical features are aggregated first, so training and scoring scale with the number
    of distinct feature combinations. Tokens are hashed into 2 ** ``feature_bits`` features.
    """
    categorical_cols = ("ae_name_clean", "meddra_id", "is_serious")
    feature_cols = (*categorical_cols, "frequency")
    label = is_high_grade(col("severity_grade"))
    dataset = materialize(
        events.select(
            "row_no",
            row_role(label, "ungraded").alias("row_role"),
            label.alias("is_high_grade"),
            *categorical_cols,
            magnitude(col("frequency_pct")).alias("frequency"),
        )
    )
    train_label = when(_is_training_row(), col("is_high_grade").cast("int")).alias(
        "label"
    )
    feature_counts = materialize(dataset.groupBy(*feature_cols, train_label).count())
    tokens = concat(
        category_tokens(*categorical_cols),
        word_tokens(col("ae_name_clean")),
        magnitude_tokens(col("frequency")),
    )
    train_df = drop_null_rows(feature_counts, "label").withColumn("tokens", tokens)
    inference_df = feature_counts.where(col("label").isNull()).withColumn(
        "tokens", tokens
    )
    scored = fit_predict_probabilities(
        train_df, inference_df, 2, feature_bits, shrinkage=3.0
    )
    probabilities = scored.select(*feature_cols, col("chances")[1].alias("probability"))
    return lookup(
        dataset.where(~_is_training_row()), probabilities, *feature_cols
    ).drop(*feature_cols)


def predict_termination_probabilities(
    records: DataFrame, drug_studies: DataFrame, feature_bits: int = 18
) -> DataFrame:
    """Predict the probability of early termination for each unfinished or holdout study.

    Drug names and all other tokens are hashed once, into 2 ** ``feature_bits`` features. Keep this
    well above the number of drugs, since drugs with a hash collision share a coefficient.
    """
    categorical_cols = ("trial_phase", "sponsor_type", "study_type")
    studies = get_latest_records(
        records.select(
            "study_id",
            "row_no",
            "posted_at",
            "raw_status",
            "sample_size",
            *categorical_cols,
        )
    )
    drug_token = concat(lit("drug="), "drug_name")
    study_drug_tokens = collect_tokens_by_key(
        drug_studies, "study_id", drug_token, feature_bits
    )

    status = col("raw_status")
    terminated = when(status.isin("TERMINATED", "COMPLETED"), status == "TERMINATED")
    tokens = concat(
        category_tokens(*categorical_cols),
        magnitude_tokens(magnitude(col("sample_size"))),
        coalesce("tokens", array()),
    )
    dataset = materialize(
        studies.join(study_drug_tokens, "study_id", "left").select(
            "study_id",
            row_role(terminated, "unlabelled").alias("row_role"),
            terminated.alias("was_terminated"),
            tokens.alias("tokens"),
        )
    )
    train_cols = {"label": col("was_terminated").cast("int"), "count": lit(1)}
    train_df = dataset.where(_is_training_row()).withColumns(train_cols)
    scored = fit_predict_probabilities(
        train_df, dataset.where(~_is_training_row()), 2, feature_bits, shrinkage=20
    )
    probability = col("chances")[1].alias("probability")
    return scored.select("study_id", "row_role", "was_terminated", probability)


def predict_organ_systems(event_names: DataFrame, feature_bits: int = 12) -> DataFrame:
    """Predict the organ system of each unmapped or holdout event name, training on mapped names.

    ``event_names`` holds the classified event names. Character 4-grams let the model generalize to
    unseen words, e.g. from ``gastric`` to ``gastritis``. Tokens are hashed into
    2 ** ``feature_bits`` features.
    """
    name = col("ae_name_clean")
    char_ngrams = regexp_extract_all(lower(name), lit(r"(?=(\p{L}{4}))"), 1)
    dataset = materialize(
        filter_without_pushdown(event_names, name != "").select(
            name,
            row_role(col("organ_system"), "unmapped").alias("row_role"),
            col("organ_system").alias("rule_organ_system"),
            concat(word_tokens(name), char_ngrams).alias("tokens"),
        )
    )
    train_df = dataset.where(_is_training_row())
    inference_df = dataset.where(~_is_training_row())
    classes = train_df.agg(sort_array(collect_set("rule_organ_system"))).first()[0]
    class_array = lit(classes).cast("array<string>")

    label = array_position(class_array, col("rule_organ_system")) - 1
    train_df = train_df.withColumns({"label": label, "count": lit(1)})
    scored = fit_predict_probabilities(
        train_df, inference_df, len(classes), feature_bits, shrinkage=0.3
    )
    confidence = array_max("chances")
    prediction = get(
        class_array, (array_position("chances", confidence) - 1).cast("int")
    )
    return scored.select(
        name,
        "row_role",
        "rule_organ_system",
        prediction.alias("predicted_organ_system"),
        confidence.alias("confidence"),
    )
