"""Run NumPy code on a column's Arrow batches, in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.llm.expressions import with_struct_fields

# Intermediate arrays use dozens of bytes per byte of text, so these limits bound task memory.
SLICE_SIZE = 1 << 20
SLICE_ROWS = 4096


def iter_slices(
    values: pa.Array, size: int = SLICE_SIZE, rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Split a string or list array into balanced slices of bounded size.

    Each slice holds up to about ``size`` bytes or list elements and ``rows`` rows. Values are
    never split, so a slice may exceed ``size`` by its last value.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(values)
    costs = np.maximum(
        lengths.fill_null(0).to_numpy().astype(np.int64), max(size // rows, 1)
    )
    total_cost = max(int(costs.sum()), 1)
    slice_ids = (np.cumsum(costs) - costs) * -(-total_cost // size) // total_cost
    return iter_key_runs(slice_ids)


def iter_key_runs(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values in ``keys``."""
    boundaries = [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any of ``keys`` changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets: the start of each list, followed by the total length."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def find_indices(value_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=pa.array(value_set)).fill_null(-1).to_numpy()


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``source``.

    Only ``source`` is serialized to the Python workers, and there is no shuffle. Existing columns
    with the same names are replaced.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, rows=slice_rows):
                columns = zip(compute(batch[batch_slice]), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return with_struct_fields(
        df, compute_udf.asNondeterministic()(source), output_schema.names
    )
