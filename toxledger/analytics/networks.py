"""Graph analyses of linked studies, drug synonyms and drug co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    min_by,
    struct,
    try_divide,
)

from toxledger.clinical.events import compute_severity_indicators
from toxledger.concurrency import run_concurrently
from toxledger.operators.cooccurrence import CoOccurrence
from toxledger.operators.graphs import connected_components, find_roots
from toxledger.operators.joins import lookup
from toxledger.operators.rows import drop_null_rows
from toxledger.sources.scratch import materialize

# The relation types whose target is another study.
STUDY_LINK_TYPES = ("same_trial", "extension_of", "sibling")


def _with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Materialize ``nodes`` with a ``component`` column. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    labelled_nodes = nodes.join(components, node_col, "left")
    return materialize(
        labelled_nodes.withColumn("component", coalesce("component", node_col))
    )


def find_study_families(studies: DataFrame, relations: DataFrame) -> DataFrame:
    """Return each known or linked study with the lowest id and size of its connected component."""
    edges = relations.where(col("relation_type").isin(*STUDY_LINK_TYPES))
    edges = drop_null_rows(edges.select("study_id", "related_id"))
    linked_ids = edges.select(explode(array(*edges.columns)))
    study_ids = drop_null_rows(studies.select("study_id")).union(linked_ids).distinct()
    members = _with_component(study_ids, "study_id", edges)
    families = members.groupBy("component").agg(
        F.min("study_id").alias("family_id"), count("*").alias("family_size")
    )
    return lookup(members, families, "component").drop("component")


def find_extension_roots(relations: DataFrame) -> DataFrame:
    """Return each extension study with its first listed parent and the root trial of its chain."""
    extensions = relations.where(col("relation_type") == "extension_of")
    by_study = extensions.where(col("study_id") != col("related_id")).groupBy(
        "study_id"
    )
    parents = materialize(
        by_study.agg(min_by("related_id", "row_no").alias("parent_id"))
    )
    roots = find_roots(parents).toDF("study_id", "root_id", "depth")
    return (
        parents.join(roots, "study_id", "left")
        .withColumn("depth", col("depth").cast("int"))
        .withColumn("cyclic", col("root_id").isNull())
    )


def find_synonym_groups(drugs: DataFrame) -> DataFrame:
    """Group drug names that are transitively linked by shared DrugBank ids or RxNorm names."""
    identifier_cols = ["drugbank_id_clean", "rx_normalized_name"]
    rows = drugs.select(
        col("drug_name_clean").alias("drug_name"), "study_id", *identifier_cols
    )
    rows = materialize(rows).where(col("drug_name") != "")

    # Link all names of an identifier to one hub name, which connects them without pairwise edges.
    unpivoted = rows.unpivot("drug_name", identifier_cols, "kind", "identifier")
    name_identifiers = unpivoted.where(col("identifier") != "").distinct()
    hubs = name_identifiers.groupBy("kind", "identifier").agg(
        F.min("drug_name").alias("hub")
    )
    edges = lookup(name_identifiers, hubs, "kind", "identifier").select(
        "drug_name", "hub"
    )

    names = _with_component(rows.groupBy("drug_name").count(), "drug_name", edges)
    groups = names.groupBy("component").agg(
        min_by("drug_name", struct(-col("count"), "drug_name")).alias("group_name"),
        count("*").alias("group_size"),
    )
    by_component = lookup(rows, names, "drug_name").groupBy("component")
    trial_counts = by_component.agg(count_distinct("study_id").alias("group_trials"))
    return lookup(names, groups.join(trial_counts, "component"), "component").drop(
        "component", "count"
    )


def find_combination_pairs(drug_studies: DataFrame, events: DataFrame) -> DataFrame:
    """Return drug pairs that share at least two studies, with those studies' high-grade share."""
    severity_flags = compute_severity_indicators(events).select(
        "study_id",
        col("has_high_grade").isNotNull().cast("long").alias("graded_studies"),
        col("has_high_grade").cast("long").alias("high_grade_studies"),
    )
    return (
        CoOccurrence(drug_studies)
        .repeated_pairs(severity_flags)
        .withColumnsRenamed(
            {"item_a": "drug_a", "item_b": "drug_b", "shared": "shared_studies"}
        )
        .withColumn(
            "high_grade_share", try_divide("high_grade_studies", "graded_studies")
        )
    )


def compute_drug_pagerank(
    drug_studies: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each drug's degree and weighted PageRank in the graph of drugs that share studies."""
    graph = CoOccurrence(drug_studies)
    degrees, scores = run_concurrently(
        drug_studies.sparkSession,
        lambda: materialize(graph.partner_counts()),
        lambda: graph.page_rank(iterations, damping),
    )
    return degrees.join(scores, "item").withColumnRenamed("item", "drug_name")
