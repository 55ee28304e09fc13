"""Binary files that tasks open themselves, on any shared file system that Arrow can reach."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system and path for a qualified Hadoop path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    files, inner = _resolve_filesystem(path)
    return files.open_input_file(inner)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name, and give it its own only once it is complete."""
    files, inner = _resolve_filesystem(path)
    folder = inner.rpartition("/")[0]
    files.create_dir(folder)
    draft = f"{folder}/_draft-{uuid.uuid4().hex}"
    with files.open_output_stream(draft, compression=None) as stream:
        yield stream
    files.move(draft, inner)
