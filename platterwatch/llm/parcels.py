"""Find the few duplicates in a large set of hashes without creating a Spark row per hash.

Entries are hash-partitioned into small groups, and each Arrow batch emits one packed row per group.
A hash that is frequent within a batch is already known to be a duplicate, so only its first entry
has to go to that hash's group. The rest are distributed round-robin to avoid skew, so no hash adds
more than a few entries per batch to its own group.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    IntegralType,
    LongType,
    StructType,
)

from platterwatch.llm.batches import BatchFlatMapper, configure_arrow_batch_size
from platterwatch.llm.frames import materialize
from platterwatch.llm.windows import changes, window_hashes

ENTRIES_PER_GROUP = 2**16

# Groups are hash-partitioned across tasks, so each task needs several to balance the load.
_GROUPS_PER_TASK = 4

# A hash is frequent (a hot key) if it has more than this many entries in a batch.
_FEW_ENTRIES = 8

# Entry roles: _PLAIN for an infrequent hash, _LEADS for the first entry of a frequent hash, and
# _SPREAD for its remaining entries, which are distributed round-robin.
_PLAIN, _LEADS, _SPREAD = range(3)

# Spark copies binary values in bulk, but would convert an array element by element.
_PACKED_SCHEMA = "struct<numbers: binary, nulls: binary>"

_Batches = Iterator[pa.RecordBatch]


def explode_duplicate_entries(
    df: DataFrame, value: str, group_entries: int = ENTRIES_PER_GROUP
) -> DataFrame:
    """Explode parallel arrays into rows, keeping only entries whose ``value`` is duplicated.

    The ``value`` column holds 64-bit hashes, as an array or as packed bytes. Non-array columns are
    repeated for each entry, and rows with null arrays produce no entries. ``df`` is read twice, so
    it should be materialized.
    """
    entry_schema = StructType()
    for field in df.schema:
        is_array = isinstance(field.dataType, ArrayType)
        data_type = field.dataType.elementType if is_array else field.dataType
        entry_schema.add(field.name, LongType() if field.name == value else data_type)
    is_array = isinstance(df.schema[value].dataType, ArrayType)
    entry_count = F.array_size(value) if is_array else F.octet_length(value) / 8
    num_groups = df.agg(F.zeroifnull(F.sum(entry_count))).first()[0] / group_entries
    return _apply_by_group(
        df,
        partial(_explode_batches, value),
        entry_schema,
        value,
        num_groups,
        _passthrough_entries,
        entry_schema,
    )


def find_non_first_entries(
    df: DataFrame, mapper: BatchFlatMapper, value: str, estimated_entries: float
) -> DataFrame:
    """Return the entries from ``mapper`` that differ from the first entry with the same ``value``.

    Entries are ordered by their other columns, nulls last. The output has those columns, followed
    by the first entry's columns as ``first_<name>``. ``estimated_entries`` only affects how the
    work is partitioned. ``df`` is read once.
    """
    names = [name for name in mapper.schema.names if name != value]
    first_names = [f"first_{name}" for name in names]
    schema = StructType()
    for name, source_name in zip(names + first_names, names + names, strict=True):
        schema.add(name, mapper.schema[source_name].dataType)
    schema.add(value, LongType()).add("role", ByteType())
    num_groups = estimated_entries / ENTRIES_PER_GROUP
    duplicates = _apply_by_group(
        df, mapper, mapper.schema, value, num_groups, _pair_with_first, schema
    )
    duplicates = materialize(duplicates, "later", plain=True)
    role = F.col("role")
    first_entries = materialize(
        duplicates.where(role == _LEADS).select(value, *first_names).distinct(),
        "firsts",
    )
    redistributed = (
        duplicates.where(role == _SPREAD).drop(*first_names).join(first_entries, value)
    )
    paired = (
        duplicates.where(role != _SPREAD).unionByName(redistributed).drop(value, "role")
    )
    return paired.where(" OR ".join(f"NOT {name} <=> first_{name}" for name in names))


def _apply_by_group(
    df: DataFrame,
    explode_fn: Callable[[_Batches], _Batches],
    entry_schema: StructType,
    value: str,
    num_groups: float,
    group_fn: Callable[[pa.RecordBatch, np.ndarray, str], pa.RecordBatch],
    output_schema: StructType,
) -> DataFrame:
    """Group entries by hash and apply ``group_fn`` to each group's duplicates and their roles."""
    configure_arrow_batch_size(df.sparkSession)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_groups = max(math.ceil(num_groups), _GROUPS_PER_TASK * num_partitions)
    column_types = {field.name: field.dataType for field in entry_schema} | {
        "role": ByteType()
    }
    shuffle_schema = StructType().add("group", LongType())
    packed_type = DataType.fromDDL(_PACKED_SCHEMA)
    for name, data_type in column_types.items():
        shuffle_schema.add(
            name,
            (
                packed_type
                if isinstance(data_type, IntegralType)
                else ArrayType(data_type)
            ),
        )

    def pack_batches(batches: _Batches) -> _Batches:
        return (
            _pack_by_group(entries, value, num_groups)
            for entries in filter(len, explode_fn(batches))
        )

    def process_group(packed: pa.Table) -> pa.Table:
        *columns, roles = (
            _unpack_column(packed[name], data_type)
            for name, data_type in column_types.items()
        )
        entries = pa.record_batch(columns, entry_schema.names)
        roles = roles.to_numpy()
        is_duplicate = roles != _PLAIN
        is_duplicate[_find_frequent_hashes(1, entries[value].to_numpy())] = True
        return pa.table(
            group_fn(entries.filter(is_duplicate), roles[is_duplicate], value)
        )

    return (
        df.mapInArrow(pack_batches, shuffle_schema)
        .groupBy("group")
        .applyInArrow(process_group, output_schema)
    )


def _explode_batches(value: str, batches: _Batches) -> _Batches:
    for batch in batches:
        if pa.types.is_list(batch[value].type):
            row_indices, hashes = (
                batch[value].value_parent_indices(),
                batch[value].flatten(),
            )
        else:
            entry_counts = pc.binary_length(batch[value]).fill_null(0).to_numpy() // 8
            row_indices = np.repeat(np.arange(len(batch)), entry_counts)
            hashes = _decode_numbers(batch[value].drop_null(), np.int64)
        payload = batch.drop_columns(value)
        entries = {
            name: (
                column.flatten()
                if pa.types.is_list(column.type)
                else column.take(row_indices)
            )
            for name, column in zip(payload.column_names, payload.columns, strict=True)
        }
        yield pa.record_batch(entries | {value: hashes}).select(batch.column_names)


def _pack_by_group(
    entries: pa.RecordBatch, value: str, num_groups: int
) -> pa.RecordBatch:
    hashes = entries[value].to_numpy()
    roles = np.full(len(entries), _PLAIN, np.int8)
    hot_indices = _find_frequent_hashes(_FEW_ENTRIES, hashes)
    hot_indices = hot_indices[_argsort_entries(entries.take(hot_indices), value)]
    roles[hot_indices] = np.where(changes(hashes[hot_indices]), _LEADS, _SPREAD)
    partition_keys = np.where(roles == _SPREAD, np.arange(len(hashes)), hashes)
    group_ids = (partition_keys % num_groups).astype(np.min_scalar_type(num_groups))
    order = np.argsort(group_ids, kind="stable")
    starts = np.flatnonzero(changes(group_ids[order]))
    offsets = np.append(starts, len(order))
    grouped = entries.append_column("role", pa.array(roles)).take(order)
    return pa.record_batch(
        [
            group_ids[order[starts]].astype(np.int64),
            *(_pack_column(col, offsets) for col in grouped.columns),
        ],
        ["group", *grouped.column_names],
    )


def _pack_column(column: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Split a column at ``offsets``, packing integers as `_PACKED_SCHEMA` and the rest as arrays."""
    if not pa.types.is_integer(column.type):
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), column)

    def to_binary(values: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )

    fields = (
        to_binary(np.asarray(array))
        for array in (column.fill_null(0), column.is_null())
    )
    return pa.StructArray.from_arrays(list(fields), ["numbers", "nulls"])


def _unpack_column(packed: pa.ChunkedArray, data_type: DataType) -> pa.Array:
    if not isinstance(data_type, IntegralType):
        return pc.list_flatten(packed).combine_chunks()
    numbers, nulls = packed.flatten()
    values = _decode_numbers(numbers, to_arrow_type(data_type).to_pandas_dtype())
    is_null = _decode_numbers(nulls, bool)
    return pa.array(values, mask=is_null if is_null.any() else None)


def _decode_numbers(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)


def _passthrough_entries(
    entries: pa.RecordBatch, roles: np.ndarray, value: str
) -> pa.RecordBatch:
    return entries


def _pair_with_first(
    entries: pa.RecordBatch, roles: np.ndarray, value: str
) -> pa.RecordBatch:
    """Pair each entry with the first entry that has the same hash, or null for `_SPREAD` entries.

    `_SPREAD` and `_LEADS` entries keep their hash as a join key, so those nulls can be filled in
    later. `_PLAIN` entries that are themselves first are dropped.
    """
    local_indices = np.flatnonzero(roles != _SPREAD)
    local_indices = local_indices[_argsort_entries(entries.take(local_indices), value)]
    is_first = changes(entries[value].to_numpy()[local_indices])
    first_indices = np.zeros(len(entries), np.int64)
    first_indices[local_indices] = local_indices[is_first][np.cumsum(is_first) - 1]
    payload = entries.drop_columns(value)
    first_payload = payload.take(pa.array(first_indices, mask=roles == _SPREAD))
    hashes = pa.array(entries[value].to_numpy(), mask=roles == _PLAIN)
    names = [
        *payload.column_names,
        *(f"first_{name}" for name in payload.column_names),
        value,
    ]
    paired = pa.record_batch(
        [*payload.columns, *first_payload.columns, hashes, roles], [*names, "role"]
    )
    return paired.filter((roles != _PLAIN) | (first_indices != np.arange(len(entries))))


def _argsort_entries(entries: pa.RecordBatch, value: str) -> np.ndarray:
    """Return the indices that sort entries by hash and then by their other columns, nulls last."""
    sort_cols = [value, *entries.drop_columns(value).column_names]
    return pc.sort_indices(
        entries, [(name, "ascending") for name in sort_cols]
    ).to_numpy()


def _find_frequent_hashes(threshold: int, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that occur more than ``threshold`` times.

    Prefiltering on bucket counts leaves only a few candidates to sort.
    """
    shift = np.uint64(63 - (2 * len(hashes) // threshold).bit_length())
    buckets = (window_hashes(hashes, 1).view(np.uint64) >> shift).view(np.int64)
    candidates = np.flatnonzero((np.bincount(buckets) > threshold)[buckets])
    _, inverse, counts = np.unique(
        hashes[candidates], return_inverse=True, return_counts=True
    )
    return candidates[counts[inverse] > threshold]
