"""Helpers for applying plain Python functions to Arrow batches, per row or per slice of rows."""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

# Maximum number of rows of a batch held as Python objects at a time.
_MAX_SLICE_ROWS = 512

# Large enough to amortize NumPy call overhead, small enough for the arrays to fit in CPU cache.
TARGET_SLICE_BYTES = 2**17

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB for the session, unless a size is already configured.

    Several copies of each batch are held in memory at once, all outside the executor's heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def _values(column: pa.Array) -> list:
    """Convert like ``to_pylist``, but field by field, which is much faster for nested types."""
    if pa.types.is_binary(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(column.type):
        values = (
            (column.fill_null(0) if column.null_count else column).to_numpy().tolist()
        )
    elif pa.types.is_list(column.type):
        items = _values(column.flatten())
        sizes = _values(column.value_lengths())
        offsets = accumulate((size or 0 for size in sizes), initial=0)
        values = [items[start:end] for start, end in pairwise(offsets)]
    elif pa.types.is_struct(column.type) and (names := column.type.names):
        values = [dict(zip(names, row)) for row in zip(*map(_values, column.flatten()))]
    else:
        return column.to_pylist()
    if column.null_count:
        for i in np.flatnonzero(column.is_null()).tolist():
            values[i] = None
    return values


def _map_slices(
    func: Callable, columns: Sequence[pa.Array]
) -> Iterator[tuple[int, list]]:
    """Yield the row offset and the per-row results of ``func`` for each slice of a batch."""
    for offset in range(0, len(columns[0]), _MAX_SLICE_ROWS):
        values = [_values(column.slice(offset, _MAX_SLICE_ROWS)) for column in columns]
        yield offset, list(map(func, *values))


def make_row_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with the values of each row."""
    configure_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def row_udf(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(results, arrow_type) for _, results in _map_slices(func, columns)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return row_udf


def flat_map_rows(
    df: DataFrame,
    func: Callable,
    inputs: Sequence[str],
    schema: str,
    together: bool = False,
) -> DataFrame:
    """Map each row to zero or more rows, repeating the columns that are not in ``inputs``.

    ``func`` takes the ``inputs`` values and returns one sequence per column of ``schema``. If
    ``together`` is set, it takes multiple rows per call, as described in `BatchFlatMapper`.
    """
    configure_arrow_batch_size(df.sparkSession)
    if together:
        mapper = BatchFlatMapper(df.schema, func, inputs, schema)
        return df.mapInArrow(mapper, mapper.schema)
    passthrough_fields = [field for field in df.schema if field.name not in inputs]
    new_fields = StructType.fromDDL(schema).fields
    output_schema = StructType(passthrough_fields + new_fields)
    list_types = [pa.list_(to_arrow_type(field.dataType)) for field in new_fields]

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, results in _map_slices(func, [batch[name] for name in inputs]):
                list_arrays = list(
                    map(pa.array, zip(*results, strict=True), list_types)
                )
                parent_indices = offset + np.asarray(
                    list_arrays[0].value_parent_indices()
                )
                columns = [
                    batch[field.name].take(parent_indices)
                    for field in passthrough_fields
                ]
                yield pa.record_batch(
                    columns + [array.flatten() for array in list_arrays],
                    output_schema.names,
                )

    return df.mapInArrow(flat_map_batches, output_schema)


class BatchFlatMapper:
    """Flat-maps Arrow batches by calling ``func`` on slices of about `TARGET_SLICE_BYTES`.

    The function receives one list of values per column in ``inputs``. It returns the index of the
    source row for each output row, followed by the columns of ``schema``.
    """

    def __init__(
        self, source: StructType, func: Callable, inputs: Sequence[str], schema: str
    ):
        passthrough_fields = [field for field in source if field.name not in inputs]
        new_fields = StructType.fromDDL(schema).fields
        self.schema = StructType(passthrough_fields + new_fields)
        self._function, self._inputs = func, inputs
        self._types = [
            pa.int64(),
            *(to_arrow_type(field.dataType) for field in new_fields),
        ]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            parent_indices, *new_columns = map(
                pa.concat_arrays, zip(*self._parts(batch), strict=True)
            )
            passthrough_columns = [
                column.take(parent_indices)
                for column in batch.drop_columns(self._inputs).columns
            ]
            yield pa.record_batch(passthrough_columns + new_columns, self.schema.names)

    def _parts(self, batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        slice_rows = len(batch) * TARGET_SLICE_BYTES // batch.nbytes + 1
        for offset in range(0, len(batch), slice_rows):
            values = [
                _values(batch[name].slice(offset, slice_rows)) for name in self._inputs
            ]
            parent_indices, *new_columns = self._function(*values)
            yield list(
                map(
                    pa.array,
                    [offset + np.asarray(parent_indices, np.int64), *new_columns],
                    self._types,
                )
            )
