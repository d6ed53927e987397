"""BM25 top-k retrieval. Query items are broadcast to the executors, so no text is shuffled.

Items are processed in size-bounded query batches; a typical benchmark fits in one. For each batch,
a scan of the documents builds postings for the terms that its items use. Spark computes corpus
statistics from these postings, each task scores its own documents tile by tile, and only the
per-partition top-k results are merged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    ln,
    pmod,
    xxhash64,
    zeroifnull,
)

from toxledger.llm import arrays
from toxledger.llm.documents import deduplicate_documents
from toxledger.llm.search.tiles import Entries, ItemTile, TileShape
from toxledger.llm.words import ALPHANUMERIC, Words
from toxledger.llm.workers import with_computed_columns, encode_utf8
from toxledger.operators.ordered import top_k_per_group
from toxledger.operators.rows import union_all
from toxledger.sources.scratch import materialize

# Each query batch is broadcast. It holds at most this much text, plus one item of any length.
QUERY_BATCH_BYTES = 4 << 20

# The batch vocabulary is rehashed for every chunk, so chunks are larger here than elsewhere.
_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class BM25:
    """BM25 (Robertson and Zaragoza, 2009) in fixed point, with k1 in tenths and b in percent."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    def rarity(self, doc_freq: Column, num_docs: int) -> Column:
        """Return the inverse document frequency (IDF), scaled by 1000."""
        return floor(1000 * ln((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def length_norm(self, length: Column, num_docs: int, total_length: int) -> Column:
        """Return the length normalization ``1 - b + b * length / avg_length``, in percent."""
        scaled = length.cast("decimal(19)") * (self.b_percent * num_docs)
        return (
            100
            - self.b_percent
            + call_function("div", scaled, lit(max(total_length, 1)))
        )

    def impacts(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_norms)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    model: BM25 = BM25(),
    shape: TileShape = TileShape(),
    wave_bytes: int = QUERY_BATCH_BYTES,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each item's top ``k`` documents.

    Terms are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A
    score is the sum of IDF times impact over the item's terms, including repeats. Only positive
    scores are returned, with ties broken by ascending ``doc_id``. Texts are never truncated, and
    ``shape`` and ``wave_bytes`` (the query batch size) do not affect the result.

    A null or empty text has no terms and matches nothing. Both inputs are deduplicated by id,
    keeping the lexicographically greatest text. Documents with a null id are dropped, while a null
    ``item_id`` is treated like any other id. Other columns are ignored. If either input is empty,
    so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    docs = deduplicate_documents(docs.select(col("doc_id").cast("long"), "text"))
    items = materialize(
        items.groupBy("item_id").agg(F.max(encode_utf8("text")).alias("text"))
    )
    ranked = (
        _rank_query_batch(docs, batch, k, model, shape)
        for batch in _split_query_batches(items, wave_bytes)
    )
    return union_all(ranked).select("item_id", "rank", "doc_id", "score")


def _split_query_batches(items: DataFrame, wave_bytes: int) -> list[DataFrame]:
    """Hash-partition the items, adding batches until each one's measured size is within limits."""
    num_batches, text_bytes = 1, F.length("text")
    while True:
        batch_id = pmod(xxhash64("item_id"), lit(num_batches))
        sizes = items.groupBy(batch_id).agg(
            (F.sum(text_bytes) - F.max(text_bytes)).alias("size")
        )
        max_size = sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= wave_bytes:
            return [items.where(batch_id == i) for i in range(num_batches)]
        num_batches = math.ceil(num_batches * min(2, max_size / wave_bytes))


def _rank_query_batch(
    docs: DataFrame, query_batch: DataFrame, k: int, model: BM25, shape: TileShape
) -> DataFrame:
    items = query_batch.toArrow()
    words = Words(items["text"].to_pylist(), ALPHANUMERIC, lower=True)
    encoded = words.strings().dictionary_encode()
    query_tf = _count_term_frequencies(
        arrays.offsets_to_segment_ids(words.bounds), encoded.indices.to_numpy()
    )

    postings = materialize(_build_postings(docs, encoded.dictionary))
    corpus_stats = postings.agg(
        count_if(col("length") > 0), zeroifnull(F.sum("length"))
    )
    num_docs, total_length = corpus_stats.first()
    doc_freqs = postings.select(explode("terms").alias("term")).groupBy("term").count()
    idf_table = doc_freqs.withColumn(
        "rarity", model.rarity(col("count"), num_docs)
    ).toArrow()
    idf = np.zeros(len(encoded.dictionary), np.int64)
    idf[idf_table["term"].to_numpy()] = idf_table["rarity"].to_numpy()
    weights = query_tf._replace(values=query_tf.values * idf[query_tf.terms])
    weights = weights.where(weights.values > 0)
    queries_bc = docs.sparkSession.sparkContext.broadcast(
        (items["item_id"].combine_chunks(), weights)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compute_partition_top_k(batches, *queries_bc.value, k, model, shape)

    norm = model.length_norm(col("length"), num_docs, total_length).alias("norm")
    schema = (
        query_batch.select("item_id").schema.add("doc_id", "long").add("score", "long")
    )
    candidates = postings.select("doc_id", norm, "terms", "counts").mapInArrow(
        score_partition, schema
    )
    return _merge_top_k(
        candidates, k, spread=math.isqrt(num_docs // shape.documents) + 1
    )


def _count_term_frequencies(rows: np.ndarray, terms: np.ndarray) -> Entries:
    """Count the occurrences of each (row, term) pair, sorted by row."""
    packed_keys, counts = np.unique(rows << 32 | terms, return_counts=True)
    return Entries(packed_keys >> 32, packed_keys.astype(np.int32), counts)


def _build_postings(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Compute each document's token ``length``, in-vocabulary ``terms`` and their ``counts``."""
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute_postings(texts: list[bytes]) -> dict:
        words = Words(texts, ALPHANUMERIC, lower=True)
        terms = (
            pc.index_in(words.strings(), vocabulary_bc.value).fill_null(-1).to_numpy()
        )
        doc_tf = _count_term_frequencies(
            arrays.offsets_to_segment_ids(words.bounds)[terms >= 0], terms[terms >= 0]
        )
        offsets = np.searchsorted(doc_tf.rows, np.arange(len(texts) + 1))
        return {
            "length": words.counts,
            "terms": arrays.to_list_array(doc_tf.terms, offsets),
            "counts": arrays.to_list_array(doc_tf.values.astype(np.int32), offsets),
        }

    schema = "length long, terms array<int>, counts array<int>"
    return with_computed_columns(
        docs, [encode_utf8("text")], compute_postings, schema, _CHUNK_BYTES
    ).drop("text")


def _compute_partition_top_k(
    batches: Iterator[pa.RecordBatch],
    item_ids: pa.Array,
    weights: Entries,
    k: int,
    model: BM25,
    shape: TileShape,
) -> Iterator[pa.RecordBatch]:
    tiles = {}
    for offset in range(0, len(item_ids), shape.items):
        size = min(shape.items, len(item_ids) - offset)
        tile_weights = weights.where(
            slice(*np.searchsorted(weights.rows, [offset, offset + size]))
        )
        tiles[offset] = ItemTile(
            tile_weights._replace(rows=tile_weights.rows - offset), size, k, shape
        )

    for batch in batches:
        for start in range(0, len(batch), shape.documents):
            doc_tile = batch.slice(start, shape.documents)
            rows = np.repeat(
                np.arange(len(doc_tile)), doc_tile["terms"].value_lengths()
            )
            term_freqs = doc_tile["counts"].flatten().to_numpy().astype(np.int64)
            values = model.impacts(term_freqs, doc_tile["norm"].to_numpy()[rows])
            impacts = Entries(rows, doc_tile["terms"].flatten().to_numpy(), values)
            for tile in tiles.values():
                tile.meet(impacts, doc_tile["doc_id"].to_numpy())

    for offset, tile in tiles.items():
        is_hit = tile.scores > 0
        hit_item_ids = item_ids.take(offset + np.nonzero(is_hit)[0])
        yield pa.record_batch(
            {
                "item_id": hit_item_ids,
                "doc_id": tile.doc_ids[is_hit],
                "score": tile.scores[is_hit],
            }
        )


def _merge_top_k(candidates: DataFrame, k: int, spread: int) -> DataFrame:
    """Merge per-partition top-k lists in two stages, salting so no task gets all of an item's."""
    order = [desc("score"), "doc_id"]
    salted = candidates.withColumn("salt", pmod(xxhash64("doc_id"), lit(spread)))
    partial_top_k = top_k_per_group(salted, ["item_id", "salt"], order, k, "rank")
    return top_k_per_group(partial_top_k.drop("rank"), ["item_id"], order, k, "rank")
