"""Standardization of drug names, identifiers and approval flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, grouping, lit

from toxledger.functions.drugs import approval_flag, clean_drug_name, is_drug_name
from toxledger.functions.text import strip
from toxledger.operators.rows import filter_computed_not_null, drop_null_rows
from toxledger.sources.fields import DRUG_FIELDS, FieldMapping

APPROVAL_FLAGS = ("fda_approved", "ema_approved", "pmda_approved")


def standardize_drugs(raw_df: DataFrame) -> DataFrame:
    """Standardize all raw drug rows, keeping the raw ``drug_name`` alongside the cleaned name."""
    fields = FieldMapping(raw_df, DRUG_FIELDS)

    def parse_approval(flag: str) -> Column:
        source_col = fields.sources[flag]
        if source_col is None:
            return lit(False)
        # Under an alias, the source column holds free text that is only populated on approval.
        data_type = raw_df.schema[source_col].dataType
        return approval_flag(
            col(source_col), data_type, any_text_counts=source_col != flag
        )

    return raw_df.select(
        "row_no",
        "study_id",
        fields["drug_name"].alias("drug_name"),
        clean_drug_name(fields["drug_name"]).alias("drug_name_clean"),
        strip(fields["rx_normalized_name"]).alias("rx_normalized_name"),
        strip(fields["drugbank_id"]).alias("drugbank_id_clean"),
        fields["drug_moa_id"].alias("drug_moa_id"),
        fields["drug_description"].alias("drug_description"),
        *(parse_approval(flag).alias(flag) for flag in APPROVAL_FLAGS),
    )


def filter_named_drugs(standardized_df: DataFrame) -> DataFrame:
    """Drop placebo and unnamed rows from the standardized drugs. Duplicates are kept."""
    return filter_computed_not_null(standardized_df, "drug_name_clean").drop(
        "drug_name"
    )


def clean_drugs(raw_df: DataFrame) -> DataFrame:
    """Standardize raw drug rows and drop placebo and unnamed entries."""
    return filter_named_drugs(standardize_drugs(raw_df))


def count_drug_rows_by_study(raw_df: DataFrame) -> DataFrame:
    """Count each study's raw rows (``listed``) and those with a valid drug name (``drug_rows``).

    The same scan counts distinct raw names across the whole table, reported as ``raw_names`` on
    the row with a null ``study_id``.
    """
    drug_name = FieldMapping(raw_df, DRUG_FIELDS)["drug_name"]
    names_df = raw_df.select(
        "study_id", drug_name.alias("name"), is_drug_name(drug_name).alias("is_drug")
    )
    counts_df = names_df.groupingSets([["study_id"], ["name"]], "study_id", "name").agg(
        (grouping("name") == 1).alias("is_study"),
        count("*").alias("listed"),
        count_if("is_drug").alias("drug_rows"),
    )
    return counts_df.groupBy("study_id").agg(
        expr("sum(listed) FILTER (WHERE is_study) AS listed"),
        expr("sum(drug_rows) FILTER (WHERE is_study) AS drug_rows"),
        count("name").alias("raw_names"),
    )


def select_drug_study_pairs(drugs_df: DataFrame) -> DataFrame:
    """Select ``drug_name`` and ``study_id`` from cleaned rows with a study, keeping duplicates."""
    with_study_df = drop_null_rows(drugs_df, "study_id")
    return with_study_df.select(col("drug_name_clean").alias("drug_name"), "study_id")


def drug_studies(drugs_df: DataFrame) -> DataFrame:
    """Return the distinct (``drug_name``, ``study_id``) pairs."""
    return select_drug_study_pairs(drugs_df).distinct()
