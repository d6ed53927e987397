"""Merge half-open ``[start, end)`` spans and remove them from documents."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_list, flatten

from toxledger.llm import arrays

SPAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()})
SPAN_LIST_TYPE = "array<struct<start: int, end: int>>"


def merge_span_arrays(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans within each document."""
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    doc_offsets = np.cumsum(arrays.run_start_mask(doc_ids)) << 32
    first_indices, merged_ends = _group_overlapping_spans(
        starts[order] + doc_offsets, ends[order] + doc_offsets
    )
    return pa.record_batch(
        [
            doc_ids[first_indices],
            starts[order][first_indices],
            merged_ends - doc_offsets[first_indices],
        ],
        SPAN_SCHEMA,
    )


def with_span_endpoints(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``span_ends``, a flat array of each document's (start, end) pairs in arbitrary order.

    The array length is bounded by a small multiple of the document length.
    """
    endpoints = flatten(collect_list(array("start", "end"))).alias("span_ends")
    joined_df = docs.join(spans.groupBy("doc_id").agg(endpoints), "doc_id", "left")
    return joined_df.withColumn(
        "span_ends", coalesce("span_ends", array().cast("array<int>"))
    )


def merge_span_endpoints(span_ends: np.ndarray) -> list[tuple[int, int]]:
    """Convert one document's flat endpoint array to sorted, merged spans."""
    if not len(span_ends):
        return []
    order = np.argsort(span_ends[0::2])
    starts = span_ends[0::2][order]
    ends = span_ends[1::2][order]
    first_indices, merged_ends = _group_overlapping_spans(starts, ends)
    return list(zip(starts[first_indices].tolist(), merged_ends.tolist()))


def iter_uncovered_slices(
    symbols: Sequence, spans: list[tuple[int, int]]
) -> Iterator[Sequence]:
    """Yield the slices of ``symbols`` before, between and after ``spans``."""
    prev_end = 0
    for start, end in spans:
        yield symbols[prev_end:start]
        prev_end = end
    yield symbols[prev_end:]


def _group_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the end of each group of overlapping or adjacent spans.

    The spans must be sorted by start.
    """
    max_ends = np.maximum.accumulate(ends)
    is_first = starts > np.append(-1, max_ends[:-1])
    return np.flatnonzero(is_first), max_ends[np.roll(is_first, -1)]
