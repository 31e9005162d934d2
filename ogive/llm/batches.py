"""Helpers for running vectorised kernels over documents or row groups in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ogive.functions.sql import quoted
from ogive.llm.texts import TextBatch, lengths_to_offsets
from ogive.session import limit_batch_bytes

# Treat null as an empty string and replace invalid UTF-8 with the Unicode replacement character.
TEXT_EXPR = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"
CHUNK_BYTES = 1 << 20

TextKernel = Callable[[TextBatch], Sequence]


def map_texts(
    docs: DataFrame,
    kernel_factory: Callable[[], TextKernel],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply a kernel to each row's text and return the ``keep`` columns followed by the computed ``schema`` columns.

    The kernel is created once per task. A computed column replaces a ``keep`` column of the same name.
    """
    limit_batch_bytes(docs.sparkSession)
    computed_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(computed_schema)
    input_df = docs.selectExpr(
        *(quoted(name) for name in keep if name.lower() not in computed_schema.names),
        TEXT_EXPR,
    )
    positional_df = input_df.toDF(*(f"column{i}" for i in range(len(input_df.columns))))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        kernel = kernel_factory()
        for chunk in chunk_batches(batches, -1, CHUNK_BYTES):
            *passthrough_columns, texts = chunk.columns
            columns = (
                passthrough_columns
                + to_record_batch(kernel(TextBatch(texts)), arrow_schema).columns
            )
            yield pa.RecordBatch.from_arrays(
                columns, chunk.schema.names[:-1] + arrow_schema.names
            )
            pa.default_memory_pool().release_unused()

    return positional_df.mapInArrow(
        process_partition,
        StructType(input_df.schema.fields[:-1] + computed_schema.fields),
    )


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply a kernel to each Arrow batch. Each sequence of columns it yields becomes one output batch."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(columns, arrow_schema)
            for batch in batches
            for columns in kernel(batch)
        )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch, np.ndarray], Iterable[Sequence]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`map_batches`, but each batch contains only complete groups. The caller must bound the group size.

    The kernel also receives the group offsets within the batch, so one call can process many small groups. Keys must
    be non-null integers. If the kernel's output depends on row order within a group, set ``order_by`` to keep task
    retries deterministic.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _iter_complete_groups(batches, keys):
            yield from (
                to_record_batch(columns, arrow_schema)
                for columns in kernel(batch, offsets)
            )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` of data in ``column``, plus at most one extra row."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch.column(column)).to_numpy())
        for start, end in pairwise(
            group_offsets(
                offsets[:-1] * round(offsets[-1] / target_bytes) // (offsets[-1] + 1)
            )
        ):
            yield batch.slice(start, end - start)


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def to_numpy_columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as numpy arrays."""
    return [batch.column(name).to_numpy(zero_copy_only=False) for name in names]


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Convert lists, numpy arrays or Arrow arrays to a record batch with the given schema."""
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending_group = None
    for batch in batches:
        combined = pa.concat_batches([pending_group, batch]) if pending_group else batch
        starts = group_offsets(*to_numpy_columns(combined, *keys))[:-1]
        if len(starts) > 1:
            yield combined.slice(0, starts[-1]), starts
        pending_group = combined.slice(starts.max(initial=0))
    if pending_group:
        yield pending_group, np.array([0, len(pending_group)])
