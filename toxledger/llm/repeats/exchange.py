"""Shuffle sorted runs of fragments into groups and find the repeats within each group.

Each run is split into one compressed chunk per destination. With more than ``fan_out`` groups the
chunks would be too small to compress well, so the shuffle uses multiple levels, each of which
merges the runs and partitions them more finely (Kurpicz et al., "Scalable distributed string
sorting", 2024).
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from toxledger.llm import arrays
from toxledger.llm.documents import deduplicate_documents
from toxledger.llm.packing import serialize_batch, unpack
from toxledger.llm.repeats.fragments import (
    FRAGMENT_SCHEMA,
    SuffixIndex,
    deduplicate_fragments,
    find_maximal_repeats,
)
from toxledger.llm.repeats.partitioning import iter_fragment_batches, plan_partitioning
from toxledger.llm.repeats.spans import SPAN_SCHEMA, with_span_endpoints
from toxledger.llm.workers import prepare_workers, encode_utf8
from toxledger.sources.scratch import materialize

# A group's fragments are about four times the size of their source text.
GROUP_BYTES = 4 << 20
FAN_OUT = 1_024

_SORTED_RUN_BYTES = 16 << 20
_MAX_HOT_RANGES_PER_PASS = 500
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A chunk contains fragments or, if "settled" is true, spans already confirmed as repeats.
_CHUNK_SCHEMA = pa.schema(
    {"group": pa.int32(), "settled": pa.bool_(), "content": pa.binary()}
)
_ROUTED_FRAGMENT_SCHEMA = FRAGMENT_SCHEMA.append(pa.field("route", pa.uint32()))


def with_repeat_spans(
    docs: DataFrame, index: SuffixIndex, group_bytes: int, fan_out: int
) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` as bytes and the ``span_ends`` of its repeats."""
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    prepare_workers(docs.sparkSession)
    docs = deduplicate_documents(
        docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    )
    plan = plan_partitioning(docs, index, group_bytes)
    broadcast_plan = docs.sparkSession.sparkContext.broadcast(plan)
    level = first_level = _ExchangeLevel(index, plan.groups, min(fan_out, plan.groups))

    def route_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return first_level.send(
            fragments.append_column("route", broadcast_plan.value.routes(prefixes))
            for fragments, prefixes in iter_fragment_batches(index, batches)
        )

    chunks = docs.mapInArrow(route_fragments, from_arrow_schema(_CHUNK_SCHEMA))
    while level.ranges < plan.groups:
        level = _ExchangeLevel(
            index, plan.groups, min(level.ranges * fan_out, plan.groups)
        )
        chunks = _apply_per_group(chunks, 2 * plan.groups, level.forward, _CHUNK_SCHEMA)
    spans = _apply_per_group(chunks, plan.groups, level.finish, SPAN_SCHEMA)
    return with_span_endpoints(docs, _materialize_and_free_shuffle(spans))


@dataclass(frozen=True)
class _ExchangeLevel:
    """Range-partitions runs by route. Ranges too large for one group are salted across several."""

    index: SuffixIndex
    groups: int
    ranges: int

    def send(self, fragments: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split input fragments into chunks. Fragments with a hot anchor are routed per window."""
        for run in _coalesce_batches(fragments):
            run, duplicate_spans = deduplicate_fragments(self.index, run)
            hot_fragments = run.filter(run["route"].is_null())
            run = self.index.sort(run.drop_null())
            yield self._pieces(run, duplicate_spans)
            yield from self.send(self._single_windows(hot_fragments))

    def forward(
        self, runs: list[pa.RecordBatch], settled: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Merge a group's chunks from the previous level and repartition them for this level."""
        yield from settled.to_batches()
        if runs:
            yield self._pieces(
                *deduplicate_fragments(self.index, self.index.merge(runs))
            )

    def finish(
        self, runs: list[pa.RecordBatch], settled: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Yield the repeat spans confirmed upstream and those found in this final group."""
        yield from map(unpack, settled["content"])
        if runs:
            yield find_maximal_repeats(self.index, self.index.merge(runs))

    def _pieces(
        self, run: pa.RecordBatch, duplicate_spans: pa.RecordBatch
    ) -> pa.RecordBatch:
        range_ids = run["route"].to_numpy().astype(np.int64) * self.ranges >> 32
        order = np.argsort(range_ids, kind="stable")
        range_ids = range_ids[order]
        starts = np.flatnonzero(arrays.run_start_mask(range_ids))
        if self.ranges == self.groups:
            run = run.drop_columns("route")
        run = self.index.encode(run.take(order), starts)

        rows = []
        n_salts = math.ceil(self.groups / self.ranges)
        for start, end in pairwise([*starts, len(run)]):
            content = serialize_batch(run[start:end])
            rows.append(
                (
                    int(range_ids[start]) * n_salts + zlib.crc32(content) % n_salts,
                    False,
                    content,
                )
            )
        if len(duplicate_spans):
            content = serialize_batch(duplicate_spans)
            rows.append((zlib.crc32(content) % self.groups, True, content))
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_CHUNK_SCHEMA))
        )

    def _single_windows(
        self, hot_fragments: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(hot_fragments), _MAX_HOT_RANGES_PER_PASS):
            columns = (
                hot_fragments.slice(start, _MAX_HOT_RANGES_PER_PASS)
                .select(FRAGMENT_SCHEMA.names)
                .to_pydict()
            )
            rows = [
                (
                    doc_id,
                    [anchor + offset for anchor in anchors],
                    b"",
                    window,
                    zlib.crc32(window),
                )
                for doc_id, anchors, left_context, suffix in zip(*columns.values())
                for offset, window in self.index.windows(left_context, suffix)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_ROUTED_FRAGMENT_SCHEMA))
            )


def _apply_per_group(
    chunks: DataFrame, max_groups: int, step: Callable, schema: pa.Schema
) -> DataFrame:
    """Apply ``step`` to each group of chunks, given at most ``max_groups`` groups.

    Groups are sized to fit in memory, while the task count is sized for the cluster. Each task
    processes its groups sequentially.
    """

    def process_group(group: pa.Table) -> pa.Table:
        settled_mask = group["settled"].to_pylist()
        runs = [
            unpack(content)
            for content, is_settled in zip(group["content"], settled_mask)
            if not is_settled
        ]
        return pa.Table.from_batches(step(runs, group.filter(settled_mask)), schema)

    shuffle_partitions = int(
        chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = chunks.repartitionById(
        min(max_groups, shuffle_partitions), "group"
    )
    return partitioned_df.groupBy("group").applyInArrow(
        process_group, from_arrow_schema(schema)
    )


def _materialize_and_free_shuffle(spans: DataFrame) -> DataFrame:
    """Materialize the spans so Spark can delete their shuffle files before the join with the texts.

    Cleanup requires a session config, so the write runs in an isolated session to avoid affecting
    other queries.
    """
    isolated_session = spans.sparkSession.newSession()
    for key, value in (
        spans.sparkSession.conf.getAll | {_SHUFFLE_CLEANUP_CONF: "true"}
    ).items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    # A union runs in the session of its left-hand DataFrame.
    empty_df = isolated_session.range(0).select(
        *(lit(None).alias(name) for name in spans.columns)
    )
    return materialize(empty_df.limit(0).union(spans))


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _SORTED_RUN_BYTES:
            run = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield run
    if buffer:
        yield pa.concat_batches(buffer)
