"""Serialise integer or binary arrays into one compressed blob, so Spark shuffles one row per blob, not per value."""

import struct
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from gradehouse.llm.arrays import to_binary_array, flatten_to_bytes, lengths_to_offsets

ColumnValues = np.ndarray | pa.Array

# Section header: type code, number of values, and compressed payload size in bytes.
_HEADER_FORMAT = "<cII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BINARY_TYPE_CODE = b"y"


def _encode_section(type_code: bytes, values: np.ndarray) -> bytes:
    """Encode integers as a header plus compressed byte planes, so unused high bytes take almost no space."""
    planes = np.concatenate(
        [(values >> 8 * plane).astype(np.uint8) for plane in range(values.itemsize)]
    )
    compressed = pa.compress(planes, "zstd", asbytes=True)
    return (
        struct.pack(_HEADER_FORMAT, type_code, len(values), len(compressed))
        + compressed
    )


def pack(columns: Iterable[ColumnValues]) -> bytes:
    """Serialise columns into one blob. Each must be a NumPy integer array or an Arrow string array without nulls."""
    sections = []
    for column in columns:
        if isinstance(column, np.ndarray):
            sections.append(_encode_section(column.dtype.char.encode(), column))
        else:
            data, offsets = flatten_to_bytes(column)
            sections += [
                _encode_section(b"I", np.diff(offsets).astype(np.uint32)),
                _encode_section(_BINARY_TYPE_CODE, data),
            ]
    return b"".join(sections)


def unpack(blob: bytes) -> list[ColumnValues]:
    """Deserialise a blob produced by `pack`. String columns are returned as binary arrays."""
    columns, remaining = [], memoryview(blob)
    while remaining:
        type_code, count, size = struct.unpack_from(_HEADER_FORMAT, remaining)
        compressed = remaining[_HEADER_BYTES : _HEADER_BYTES + size]
        remaining = remaining[_HEADER_BYTES + size :]
        dtype = np.dtype(
            np.uint8 if type_code == _BINARY_TYPE_CODE else type_code.decode()
        )
        planes = np.frombuffer(
            pa.decompress(compressed, count * dtype.itemsize, "zstd", asbytes=True),
            np.uint8,
        )
        values = (
            np.stack(planes.reshape(dtype.itemsize, count), axis=1).view(dtype).ravel()
        )
        columns.append(
            to_binary_array(values, lengths_to_offsets(columns.pop()))
            if type_code == _BINARY_TYPE_CODE
            else values
        )
    return columns


def concat_columns(batches: Sequence[Sequence[ColumnValues]]) -> list[ColumnValues]:
    """Concatenate the corresponding columns of several unpacked blobs."""
    return [
        (
            np.concatenate(parts)
            if isinstance(parts[0], np.ndarray)
            else pa.concat_arrays(parts)
        )
        for parts in zip(*batches)
    ]
