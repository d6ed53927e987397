"""Shingle sets, MinHash signatures, and LSH table keys from tensored banding.

Standard banding needs independent minhashes for every table. Here a few minhashes form a *half key*,
and every pair of half keys is the key of one table (Andoni and Indyk, 2006), so the number of
minhashes grows only with the square root of the number of tables.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    posexplode,
    size,
    sort_array,
    xxhash64,
)
from xxhash import xxh3_128_digest

from toxledger.llm import arrays
from toxledger.llm.words import Words
from toxledger.llm.workers import with_computed_columns, encode_utf8
from toxledger.operators.joins import lookup


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding scheme with ``halves`` half keys of ``rows`` minhashes each."""

    halves: int
    rows: int = 3

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_probability: float
    ) -> "TensoredBanding":
        """Return the smallest banding with at most ``miss_probability`` at this ``similarity``."""
        if not (0.5 <= similarity <= 1 and miss_probability > 0):
            raise ValueError(
                "Need a similarity from 0.5 to 1 and a positive miss probability"
            )
        banding = cls(2)
        while banding.miss_probability(similarity) > miss_probability:
            banding = cls(banding.halves + 1)
        return banding

    @property
    def tables(self) -> int:
        """The number of LSH tables, one per pair of half keys."""
        return self.halves * (self.halves - 1) // 2

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets of this Jaccard similarity share under two half keys."""
        collision_prob = similarity**self.rows
        return (1 - collision_prob) ** (self.halves - 1) * (
            1 + (self.halves - 1) * collision_prob
        )

    def half_keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one row of half keys per non-empty set, given the sets' offsets in ``starts``."""
        values = (shingles >> 32).astype(np.uint32)
        seeds = arrays.mix64(np.arange(1, self.halves * self.rows + 1, dtype=np.uint64))
        keys = np.repeat(seeds[: self.halves, None], len(starts), axis=1)
        for hash_index, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            key_index = hash_index // self.rows
            keys[key_index] = arrays.mix64(
                keys[key_index] + np.minimum.reduceat(values * multiplier, starts)
            )
        return keys.T


def compute_shingle_sets(
    texts: list[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array and its offsets.

    A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
    """
    words = Words(texts, lower=True)
    pad_counts = np.where(
        words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0
    )
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_counts), 0)
    counts = words.counts + pad_counts
    shingles = arrays.window_hashes(padded, shingle_words)
    shingles = shingles[
        arrays.full_window_mask(arrays.lengths_to_offsets(counts), shingle_words)
    ]

    offsets = arrays.lengths_to_offsets(np.maximum(counts - shingle_words + 1, 0))
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    distinct_mask = arrays.run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], arrays.lengths_to_offsets(
        arrays.segment_sums(distinct_mask, offsets)
    )


def compute_signatures(
    docs: DataFrame, shingle_words: int, banding: TensoredBanding
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, a 128-bit set ``fingerprint`` and half keys (``halves``)."""

    def compute_batch(texts: list[bytes]) -> dict:
        shingles, offsets = compute_shingle_sets(texts, shingle_words)
        non_empty = np.diff(offsets) > 0
        keys = (
            banding.half_keys(shingles, offsets[:-1][non_empty]).ravel().view(np.int64)
        )
        return {
            "n_shingles": np.diff(offsets),
            "fingerprint": [
                xxh3_128_digest(doc_shingles)
                for doc_shingles in np.split(shingles, offsets[1:-1])
            ],
            "halves": arrays.to_list_array(
                keys, arrays.lengths_to_offsets(non_empty * banding.halves)
            ),
        }

    schema = "n_shingles long, fingerprint binary, halves array<long>"
    return with_computed_columns(
        docs.select("doc_id", "text"), [encode_utf8("text")], compute_batch, schema
    ).drop("text")


def with_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with its full set of ``shingles``."""

    def compute_batch(texts: list[bytes]) -> dict:
        shingles, offsets = compute_shingle_sets(texts, shingle_words)
        return {"shingles": arrays.to_list_array(shingles.view(np.int64), offsets)}

    return with_computed_columns(
        docs, [encode_utf8("text")], compute_batch, "shingles array<long>"
    ).drop("text")


def find_shared_half_keys(doc_signatures: DataFrame) -> DataFrame:
    """Return documents that share at least two half keys with others, listing those in ``shared``.

    A half key unique to one document cannot be part of a shared table key.
    """
    half_keys = doc_signatures.select("doc_id", explode("halves").alias("half"))
    repeated_keys = half_keys.groupBy("half").count().where("count > 1")
    shared_keys = sort_array(collect_list("half")).alias("shared")
    per_document = (
        join_buckets(half_keys, repeated_keys, "half")
        .groupBy("doc_id")
        .agg(shared_keys)
    )
    return per_document.where(size("shared") > 1)


def explode_table_keys(docs: DataFrame) -> DataFrame:
    """Emit one row with a table ``key`` for each pair of a document's ``shared`` half keys."""
    exploded = docs.select("*", posexplode("shared").alias("place", "first"))
    later_keys = F.slice("shared", col("place") + 2, size("shared"))
    pairs = exploded.withColumn("second", explode(later_keys))
    key = xxhash64("first", "second").alias("key")
    return pairs.select(*docs.drop("shared").columns, key)


def join_buckets(rows: DataFrame, buckets: DataFrame, key: str) -> DataFrame:
    """Inner-join exploded ``rows`` to ``buckets`` with a join that can split skewed keys.

    Spark's size estimates ignore an explode, so neither side may be broadcast.
    """
    return lookup(rows, buckets.hint("merge"), key, how="inner")
