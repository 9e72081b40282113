"""Batch many small rows into a single row for shuffling or storage.

Spark's per-row overhead is many times NumPy's per-element cost. A task that produces hundreds of
thousands of entries for a few destinations therefore emits one row per destination.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.functions.arrays import run_offsets


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by ``serialize_table``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()


def group_into_lists(table: pa.Table, key_column: str, keys: np.ndarray) -> pa.Table:
    """Group rows by ``keys`` and collect each column into a list, concatenating list columns.

    Returns one row per distinct key, with the key in ``key_column``.
    """
    order = np.argsort(keys, kind="stable")
    table, group_offsets = table.take(order), run_offsets(keys[order]).astype(np.int32)

    def collect_list(column: pa.Array) -> pa.Array:
        if pa.types.is_list(column.type):
            return pa.ListArray.from_arrays(
                column.offsets.take(group_offsets), column.values
            )
        return pa.ListArray.from_arrays(group_offsets, column)

    list_columns = {
        name: collect_list(table[name].combine_chunks()) for name in table.column_names
    }
    return pa.table({key_column: keys[order[group_offsets[:-1]]], **list_columns})


def flatten_list_columns(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> list[np.ndarray]:
    """Flatten each of the given numeric list columns into one NumPy array."""
    return [pc.list_flatten(table[name]).to_numpy() for name in columns]
