"""Serialize record batches into single compressed values, to shuffle similar rows cheaply."""

import pyarrow as pa


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch to the Arrow IPC stream format with per-column compression."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(content: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a record batch written by :func:`serialize_batch`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_py(), options=options).read_next_batch()
