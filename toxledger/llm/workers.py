"""Helpers for running vectorized Python UDFs over text in size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import toxledger
from toxledger.sources import filesystem
from toxledger.sources.scratch import new_scratch_path

# Vectorized code uses tens of bytes of memory per byte of text, so limit the text per chunk.
CHUNK_BYTES = 1 << 19

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 1 << 21


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless already configured.

    If the package was imported from an archive, ``spark-submit`` has already distributed it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)
    package = Path(toxledger.__file__).parent
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{new_scratch_path(spark)}.zip"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))


def encode_utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def iter_chunk_slices(
    values: Sequence[Sequence], chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of ``values``, cut once the total length reaches ``chunk_size``."""
    start = total = 0
    for stop, value in enumerate(values, 1):
        total += len(value)
        if total >= chunk_size or stop == len(values):
            yield slice(start, stop)
            start, total = stop, 0


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute_fn: Callable[..., Mapping[str, Sequence]],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same name.

    ``compute_fn`` receives one list of non-null values per input and returns the new columns by
    name. Rows are chunked by the size of the first input. Only ``inputs`` leave the JVM.
    """
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        lists = [_column_to_list(column) for column in columns]
        batches = [
            pa.RecordBatch.from_pydict(
                compute_fn(*(values[chunk] for values in lists)), arrow_schema
            )
            for chunk in iter_chunk_slices(lists[0], chunk_size)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    result = arrow_udf(compute_batch, spark_schema)(*inputs)
    return df.withColumns({name: result[name] for name in spark_schema.names})


def _column_to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Integer lists become NumPy views, not Python objects."""
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        offsets = column.offsets.to_numpy()
        return np.split(column.flatten().to_numpy(), offsets[1:-1] - offsets[0])
    return column.to_pylist()
