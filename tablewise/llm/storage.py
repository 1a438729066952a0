"""Binary files in the shared folder, opened inside tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a local path or a file, s3, gs or hdfs address."""
    path = re.sub("^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def open_input(path: str):
    system, plain = store(path)
    return system.open_input_file(plain)


def open_output(path: str):
    system, plain = store(path)
    system.create_dir(plain.rpartition("/")[0], recursive=True)
    return system.open_output_stream(plain)
