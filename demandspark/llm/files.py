"""Files that tasks write and read themselves, in any store that Arrow knows (local, HDFS, S3, GCS)."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def new_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file in ``folder`` and its path.

    Every attempt of a task writes a file of its own.  The task returns the path, so
    that only files of attempts that succeeded are ever read.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)


def open_file(path: str) -> pa.NativeFile:
    store, path = fs.FileSystem.from_uri(path)
    return store.open_input_file(path)
