"""Small files that tasks read and write on shared storage."""

from __future__ import annotations

import sys
import uuid

import pyarrow.fs
from pyspark import cloudpickle


def open_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path for a Hadoop-style location (``s3a://``, ``hdfs://``, ``file:/`` or a plain path)."""
    for other, known in (("s3a://", "s3://"), ("s3n://", "s3://"), ("file:///", "/"), ("file:/", "/")):
        if path.startswith(other):
            path = known + path[len(other):]
            break
    return pyarrow.fs.FileSystem.from_uri(path) if "://" in path else (pyarrow.fs.LocalFileSystem(), path)


def read_small(path: str) -> bytes | None:
    """The file's content, or ``None`` when there is none."""
    files, place = open_path(path)
    if files.get_file_info(place).type != pyarrow.fs.FileType.File:
        return None
    with files.open_input_file(place) as source:
        return source.read()


def write_small(path: str, data: bytes) -> None:
    """Write under another name first, so readers never see half a file."""
    files, place = open_path(path)
    files.create_dir(place.rsplit("/", 1)[0], recursive=True)
    part = f"{place}.{uuid.uuid4().hex}"
    with files.open_output_stream(part, compression=None) as out:
        out.write(data)
    files.move(part, place)


# Python workers may not have this package installed; ship these helpers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
