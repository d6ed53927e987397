"""Compare drugs by the distribution of their adverse events across organ systems."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    map_keys,
    sqrt,
    struct,
    zeroifnull,
    zip_with,
)

from toxledger.operators.joins import lookup
from toxledger.operators.neighbors import find_nearest_neighbors
from toxledger.sources.scratch import materialize

# Below this many event rows, a drug's organ system shares are mostly noise.
MIN_EVENT_ROWS = 20


class ToxicityProfiles:
    """Toxicity profiles of the drugs with at least ``min_event_rows`` event rows.

    A drug's ``profile`` is the vector of its event shares, one per organ system in ``systems``.
    """

    def __init__(
        self, organ_profiles: DataFrame, min_event_rows: int = MIN_EVENT_ROWS
    ) -> None:
        shares = map_from_entries(collect_list(struct("organ_system", "organ_share")))
        drugs = organ_profiles.groupBy("drug_name").agg(
            F.sum("event_rows").alias("event_rows"), shares.alias("shares")
        )
        drugs = materialize(drugs.where(col("event_rows") >= min_event_rows))
        distinct_systems = drugs.select(explode(map_keys("shares"))).distinct()
        self.systems: list[str] = sorted(
            system for (system,) in distinct_systems.collect()
        )
        profile = array(*(zeroifnull(col("shares")[system]) for system in self.systems))
        self.drugs = drugs.withColumn("profile", profile.cast("array<double>")).drop(
            "shares"
        )

    def most_alike(self, k: int = 5) -> DataFrame:
        """Return the approximate ``k`` nearest neighbors of each drug by profile."""
        neighbors = find_nearest_neighbors(self.drugs.select("drug_name", "profile"), k)
        return neighbors.toDF("drug_name", "neighbor_no", "neighbor_name", "distance")

    def cluster(self, k: int = 13, seed: int = 1) -> tuple[DataFrame, DataFrame]:
        """Group the drugs into at most ``k`` clusters with k-means.

        Returns two DataFrames: the drugs with their ``cluster_id`` and ``distance`` to the
        centroid, and the clusters with their ``size`` and centroid (``centre``).
        """
        drugs = self.drugs.withColumn("features", array_to_vector("profile"))
        if self.systems:
            kmeans = KMeans(
                k=k, seed=seed, maxIter=30, tol=1e-3, predictionCol="cluster_id"
            )
            assigned = kmeans.fit(drugs).transform(drugs)
        else:
            assigned = drugs.withColumn("cluster_id", lit(0))

        # Recompute the centroids, since the model's lag one iteration behind its final assignment.
        centroid = vector_to_array(Summarizer.mean(col("features")))
        clusters = materialize(
            assigned.groupBy("cluster_id").agg(
                count("*").alias("size"), centroid.alias("centre")
            )
        )
        squared_diffs = zip_with(
            "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
        )
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        members = lookup(assigned, clusters, "cluster_id").withColumn(
            "distance", distance
        )
        return (
            members.select("drug_name", "event_rows", "cluster_id", "distance"),
            clusters,
        )
