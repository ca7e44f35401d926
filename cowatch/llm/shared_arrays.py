"""Arrays that tasks write to a shared folder and other tasks memory-map.

A file appears under its name only when it is complete, so a task that runs
twice or is lost half-way leaves no damaged array behind.  On a mounted
folder (``file:`` or a plain path) readers map the file itself; on any other
store a worker maps a private copy, which has no name any more and vanishes with
the worker.
"""

from __future__ import annotations

import functools
import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


#: Bytes copied at once from stores that cannot be mapped.
COPIED = 16 * 2**20


@functools.lru_cache(maxsize=64)
def _place(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_bytes(folder: str, name: str, data) -> None:
    """Write ``name`` in ``folder``, whole or not at all."""
    store, path = _place(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part, compression=None) as out:
        out.write(data)
    store.move(part, f"{path}/{name}")


def write_array(folder: str, name: str, array: np.ndarray) -> None:
    write_bytes(folder, name, memoryview(np.ascontiguousarray(array)).cast("B") if len(array) else b"")


@functools.lru_cache(maxsize=4096)
def map_array(folder: str, name: str, dtype: str | np.dtype) -> np.ndarray:
    """The array ``name`` of ``folder``, memory-mapped read-only; empty if no task wrote any."""
    store, path = _place(folder)
    file = f"{path}/{name}"
    if store.get_file_info(file).type == fs.FileType.NotFound:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(file, dtype, "r") if os.path.getsize(file) else np.zeros(0, dtype)
    with tempfile.TemporaryFile() as copy, store.open_input_stream(file, compression=None) as source:
        while part := source.read(COPIED):
            copy.write(part)
        copy.flush()
        return np.memmap(copy, dtype, "r") if copy.tell() else np.zeros(0, dtype)
