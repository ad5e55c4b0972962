"""Helpers for running NumPy code over Arrow batches in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays are about 40x the size of the text; this limit keeps them in the CPU cache.
SLICE_BYTES = 2**16


def slice_by_bytes(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text column into row slices of at most ``max_bytes`` bytes plus one row each."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(run_starts((np.cumsum(sizes) - sizes) // max_bytes))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(column)])
    )


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a column to Python strings. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in column.cast(pa.binary()).to_pylist()
    ]


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield small slices of a task's batches, each with its decoded ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice], decode_strings(batch["text"][row_slice])


def make_text_udf(
    func: Callable[..., Sequence], schema_ddl: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the fields in ``schema_ddl``.

    ``func`` receives slices of the input columns, with the text column first, and returns
    one sequence per field.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in slice_by_bytes(columns[0], slice_bytes):
            values = func(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(data, field.type)
                for data, field in zip(values, fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    return arrow_udf(apply, schema)


def rebatch_arrays(
    chunks: Iterable[Sequence[np.ndarray]], min_size: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive array tuples, flushing when the first array reaches ``min_size``."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk[0])
        if size >= min_size:
            batch, buffer, size = (
                [np.concatenate(arrays) for arrays in zip(*buffer)],
                [],
                0,
            )
            yield batch
    if size:
        yield [np.concatenate(arrays) for arrays in zip(*buffer)]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    keys = np.sort(keys)
    starts = np.flatnonzero(run_starts(keys))
    return keys[starts], np.diff(starts, append=len(keys))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets in a flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
