"""Whole files in shared storage, written by tasks that may be retried."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyarrow import fs

#: Hadoop's names of schemes that Arrow knows by another.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_uri(location: str) -> str:
    """The same place as Arrow names it; credentials come from the worker's environment."""
    scheme, mark, rest = location.partition("://")
    return ARROW_SCHEMES.get(scheme, scheme) + mark + rest


def write_file(folder: str, name: str, chunks: Iterable[bytes]) -> str:
    """Write ``chunks`` as ``folder/name`` and return its location.

    The file appears under its name only when it is complete, so an attempt that is
    lost halfway, or runs twice, never leaves half a file to a reader.
    """
    system, path = fs.FileSystem.from_uri(arrow_uri(folder))
    system.create_dir(path, recursive=True)
    unfinished = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as out:
        for chunk in chunks:
            out.write(chunk)
    system.move(unfinished, f"{path}/{name}")
    return f"{folder}/{name}"


def read_file(location: str) -> bytes:
    system, path = fs.FileSystem.from_uri(arrow_uri(location))
    with system.open_input_stream(path) as source:
        return source.read()
