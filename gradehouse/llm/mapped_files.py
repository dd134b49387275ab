"""Write named arrays to Arrow files on shared storage and memory-map them from tasks."""

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray | pa.Array]) -> None:
    """Write an uncompressed Arrow file atomically, so task retries are safe."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    table = pa.table(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, table.schema
    ) as writer:
        writer.write_table(table)
    filesystem.move(temp_path, path)


def memory_map_arrays(uri: str) -> dict[str, pa.Array]:
    """Load a file's arrays, using a zero-copy memory map on a mounted filesystem and a full read on a remote one."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    source = (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
    with source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values for name in batch.column_names}
