"""Partition suffixes by variable-length prefix into groups that fit in memory.

A prefix that would take up too much of a group is extended (Mansour et al., "ERA", 2011), and the
resulting prefixes are hash-partitioned into groups. Only the oversized prefixes need to be listed.
They are estimated from a sample, which affects the partitioning but never the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, posexplode, xxhash64

from toxledger.llm import arrays
from toxledger.llm.repeats.fragments import SuffixIndex
from toxledger.llm.workers import iter_chunk_slices
from toxledger.sources.scratch import materialize

# Cap the list of oversized prefixes, because it is sent to every executor.
MAX_LISTED_PREFIXES = 1 << 20

_SAMPLE_BYTES_PER_GROUP = 32_768
_PREFIXES_PER_GROUP = 3
_MIN_OVERSIZED_COUNT = 16


@dataclass(frozen=True)
class Partitioning:
    """A plan for assigning fragments to groups by prefix.

    ``overfull`` holds the sorted hashes of oversized prefixes. The first ``skipped`` prefix lengths
    are treated as oversized whether or not they are listed.
    """

    groups: int
    overfull: np.ndarray
    skipped: int = 0

    def routes(self, prefix_hashes: np.ndarray) -> pa.Array:
        """Return a 32-bit hash of each row's shortest non-oversized prefix, or null if none."""
        prefix_hashes = prefix_hashes[
            :, min(self.skipped, prefix_hashes.shape[1] - 1) :
        ]
        left, right = (
            np.searchsorted(self.overfull, prefix_hashes, side)
            for side in ("left", "right")
        )
        fits = left == right
        partition_keys = prefix_hashes[
            np.arange(len(prefix_hashes)), fits.argmax(axis=1)
        ]
        return pa.array(
            arrays.mix64(partition_keys).astype(np.uint32), mask=~fits.any(axis=1)
        )


def iter_fragment_batches(
    index: SuffixIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield fragments and their prefix hashes from batches of documents."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        texts = batch["text"].to_pylist()
        for chunk in iter_chunk_slices(texts):
            yield from index.fragments(doc_ids[chunk], texts[chunk])


def plan_partitioning(
    docs: DataFrame,
    index: SuffixIndex,
    group_bytes: int,
    max_listed: int = MAX_LISTED_PREFIXES,
) -> Partitioning:
    """Plan groups that each hold the fragments of up to about ``group_bytes`` of text."""
    total_bytes = docs.agg(F.sum(length("text"))).first()[0] or 1
    parallelism = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_groups = max(parallelism, math.ceil(total_bytes / group_bytes))
    sample_df = docs.sample(
        min(1.0, n_groups * _SAMPLE_BYTES_PER_GROUP / total_bytes), seed=0
    )

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments, prefix_hashes in iter_fragment_batches(index, batches):
            offsets = np.arange(len(prefix_hashes) + 1) * prefix_hashes.shape[1]
            prefix_lists = arrays.to_list_array(
                prefix_hashes.ravel().view(np.int64), offsets
            )
            yield fragments.select(["before", "suffix"]).append_column(
                "prefixes", prefix_lists
            )

    fragments_df = sample_df.mapInArrow(
        extract_prefixes, "before binary, suffix binary, prefixes array<long>"
    )
    distinct_df = materialize(
        fragments_df.select(
            xxhash64("before", "suffix").alias("content"), "prefixes"
        ).distinct()
    )
    threshold = max(
        _MIN_OVERSIZED_COUNT, distinct_df.count() / n_groups / _PREFIXES_PER_GROUP
    )
    counts_df = distinct_df.select(posexplode("prefixes")).groupBy("pos", "col").count()
    oversized_df = counts_df.where(col("count") > threshold).orderBy(
        desc("pos"), desc("count"), "col"
    )
    listed_prefixes = oversized_df.limit(max_listed).toArrow()
    n_skipped = (
        listed_prefixes["pos"][-1].as_py() + 1
        if len(listed_prefixes) == max_listed
        else 0
    )
    return Partitioning(
        n_groups, np.sort(listed_prefixes["col"].to_numpy().view(np.uint64)), n_skipped
    )
