"""Helpers for applying vectorised functions to a column in size-bounded chunks."""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CHUNK_SIZE = 2 << 20

T = TypeVar("T")


def split_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, size: int = MAX_CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``size`` bytes or list elements in ``column``.

    An oversized row gets its own chunk. An integer column is interpreted as precomputed row sizes.
    Intermediate arrays are many times larger than the input text, so the chunk size bounds a task's memory usage.
    """
    for batch in batches:
        lengths = batch.column(column)
        if not pa.types.is_integer(lengths.type):
            lengths = (
                pc.list_value_length(lengths)
                if pa.types.is_list(lengths.type)
                else pc.binary_length(lengths)
            )
        ends = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
        start = 0
        while start < len(ends):
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        ends, size + (ends[start - 1] if start else 0), "right"
                    )
                ),
            )
            yield batch.slice(start, stop - start)
            start = stop


def release_memory_after(results: Iterator) -> Iterator:
    """Yield a task's results, then release unused memory to the operating system.

    Spark reuses Python workers across stages. Without this, each would retain its peak memory while the JVM needs it.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def cache_per_worker(spark: SparkSession, value: T) -> Callable[[], T]:
    """Return a getter that shares one copy of ``value`` per Python worker, so its caches persist across tasks.

    The copy is stored in a broadcast variable, which a worker deserialises once and evicts when it runs unrelated work.
    """
    worker_cache = spark.sparkContext.broadcast({})
    return lambda: worker_cache.value.setdefault("copy", value)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_arrow_arrays(columns: Sequence, schema: pa.Schema) -> list[pa.Array]:
    """Convert lists, NumPy arrays or Arrow arrays to Arrow arrays with the types in ``schema``."""
    return [
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(columns, schema.types, strict=True)
    ]


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_computed_columns(
    df: DataFrame,
    source: Column | str,
    ddl: str,
    func: Callable[..., Sequence],
    size: int = MAX_CHUNK_SIZE,
    beside: str | None = None,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``func`` to chunks of ``source``, without a shuffle.

    ``func`` must return one value per row for each new column. ``beside`` optionally names a second column to pass
    to it. As with ``withColumn``, a new column replaces an existing column of the same name.
    """
    return_type = StructType.fromDDL(ddl)
    schema = ddl_to_arrow_schema(ddl)
    temp_col = temp_column_name()

    def map_chunk(chunk: pa.RecordBatch) -> pa.Array:
        return pa.StructArray.from_arrays(
            to_arrow_arrays(func(*chunk.columns), schema), fields=list(schema)
        )

    def compute_columns(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(
            map(
                map_chunk,
                split_batches(map(pa.RecordBatch.from_struct_array, inputs), 0, size),
            )
        )

    # Mark the UDF nondeterministic so Spark does not inline and re-evaluate it in downstream filters and projections.
    compute_udf = F.arrow_udf(compute_columns, return_type).asNondeterministic()
    computed_df = df.withColumn(
        temp_col, compute_udf(F.struct(source, *([beside] if beside else [])))
    )
    return computed_df.withColumns(
        {field: F.col(temp_col)[field] for field in return_type.names}
    ).drop(temp_col)


def map_chunks(
    df: DataFrame,
    column: str,
    ddl: str,
    func: Callable[[pa.RecordBatch], Sequence],
    size: int = MAX_CHUNK_SIZE,
) -> DataFrame:
    """Apply ``func`` to chunks sized by ``column``. Each chunk may produce any number of rows with schema ``ddl``."""
    schema = ddl_to_arrow_schema(ddl)

    def map_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(to_arrow_arrays(func(chunk), schema), schema=schema)

    return df.mapInArrow(
        lambda batches: release_memory_after(
            map(map_chunk, split_batches(batches, column, size))
        ),
        ddl,
    )


def map_partition_rows(
    df: DataFrame,
    ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    batch_rows: int = 10_000,
) -> DataFrame:
    """Stream each partition's batches through ``func``, which yields individual rows with schema ``ddl``."""
    schema = ddl_to_arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(batches)
        while rows := list(islice(results, batch_rows)):
            yield pa.record_batch(
                to_arrow_arrays(list(zip(*rows)), schema), schema=schema
            )

    return df.mapInArrow(
        lambda batches: release_memory_after(map_partition(batches)), ddl
    )
