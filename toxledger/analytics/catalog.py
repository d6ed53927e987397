"""Match drugs to the mechanism-of-action catalog for targets, classes and spelling corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from toxledger.clinical.rollup import roll_up
from toxledger.functions.drugs import clean_drug_name
from toxledger.functions.text import blank_to_null, strip
from toxledger.operators.fuzzy import find_fuzzy_matches
from toxledger.operators.joins import fan_out, lookup
from toxledger.operators.ordered import first_non_null
from toxledger.operators.rows import filter_without_pushdown, drop_null_rows
from toxledger.sources.scratch import materialize


def _key_by_drugbank_id(mechanisms: DataFrame) -> DataFrame:
    clean_id = blank_to_null(strip(col("drugbank_id")))
    return drop_null_rows(
        mechanisms.withColumn("drugbank_id_clean", clean_id), "drugbank_id_clean"
    )


def get_drug_mechanisms(drugs: DataFrame, mechanisms: DataFrame) -> DataFrame:
    """Roll up drug rows, then apply :func:`resolve_catalog_mechanisms`."""
    return resolve_catalog_mechanisms(
        roll_up(drugs, ["drugbank_id_clean", "drug_moa_id"]), mechanisms
    )


def resolve_catalog_mechanisms(
    drug_identifiers: DataFrame, mechanisms: DataFrame
) -> DataFrame:
    """Return each drug's mechanism, falling back to the catalog, and all its catalog targets."""
    by_id = _key_by_drugbank_id(mechanisms).groupBy("drugbank_id_clean")
    catalog_entries = by_id.agg(
        first_non_null("drug_moa_id", "row_no").alias("catalog_moa_id"),
        sort_array(collect_set("target_name")).alias("targets"),
    )
    drug_moa_id = col("drug_moa_id")
    catalog_moa_id = col("catalog_moa_id")
    num_targets = zeroifnull(array_size("targets")).cast("long")
    return lookup(drug_identifiers, catalog_entries, "drugbank_id_clean").select(
        "drug_name",
        "drugbank_id_clean",
        coalesce(drug_moa_id, catalog_moa_id).alias("drug_moa_id"),
        when(drug_moa_id.isNotNull(), "drugs")
        .when(catalog_moa_id.isNotNull(), "lookup")
        .alias("moa_source"),
        when(num_targets > 0, array_join("targets", "; ")).alias("targets"),
        num_targets.alias("num_targets"),
    )


def get_drug_targets(drugs: DataFrame, mechanisms: DataFrame) -> DataFrame:
    """Return the distinct (``drug_name``, ``target_name``) pairs."""
    catalog_entries = _key_by_drugbank_id(mechanisms).select(
        "drugbank_id_clean", "target_name"
    )
    targets = drop_null_rows(catalog_entries).distinct()
    drug_identifiers = roll_up(drugs, ["drugbank_id_clean"])
    return drug_identifiers.join(targets, "drugbank_id_clean").select(
        "drug_name", "target_name"
    )


def compute_target_safety(
    targets: DataFrame, drug_studies: DataFrame, studies: DataFrame
) -> DataFrame:
    """Aggregate toxicity per target over the distinct studies of all drugs with that target.

    ``studies`` must contain ``has_high_grade`` and ``primary_toxic_organ_system``.
    """
    organ = col("primary_toxic_organ_system")
    num_studies = col("num_studies")
    target_studies = (
        fan_out(drug_studies, targets, "drug_name").drop("drug_name").distinct()
    )
    by_organ = lookup(target_studies, studies, "study_id").groupBy("target_name", organ)
    per_organ = by_organ.agg(
        count("*").alias("num_studies"),
        count("has_high_grade").alias("graded_studies"),
        count_if("has_high_grade").alias("high_grade_studies"),
    )
    count_columns = per_organ.columns[2:]
    main_organ = min_by(organ, when(organ.isNotNull(), struct(-num_studies, organ)))
    per_target = per_organ.groupBy("target_name").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        main_organ.alias("main_organ_system")
    )
    drug_counts = targets.groupBy("target_name").agg(count("*").alias("num_drugs"))
    return drug_counts.join(per_target, "target_name", "left").fillna(0, count_columns)


def suggest_spelling_corrections(drugs: DataFrame, mechanisms: DataFrame) -> DataFrame:
    """Return the nearest catalog name within edit distance 2 for each unmatched drug name."""
    cleaned_names = mechanisms.select(clean_drug_name(col("drug_name")).alias("text"))
    catalog_names = filter_without_pushdown(cleaned_names, col("text") != "").distinct()
    by_name = drugs.groupBy(col("drug_name_clean").alias("text"))
    name_counts = materialize(by_name.agg(count("*").alias("drug_rows")))
    # Each name explodes into about 100 join keys, so repartition even a small table to use all cores.
    unmatched = name_counts.where(col("text") != "").join(
        catalog_names, "text", "left_anti"
    )
    unmatched = unmatched.repartition(
        drugs.sparkSession.sparkContext.defaultParallelism, "text"
    )

    matches = find_fuzzy_matches(unmatched.select("text"), catalog_names)
    nearest = matches.groupBy("text").agg(
        F.min(struct("distance", "entry")).alias("nearest")
    )
    return nearest.join(unmatched, "text").select(
        col("text").alias("drug_name"),
        col("nearest.entry").alias("catalog_name"),
        "nearest.distance",
        "drug_rows",
    )
