"""Write and memory-map files of 64-bit arrays from tasks, on any filesystem PyArrow supports.

The file format is a sequence of little-endian words: a file type tag, the number of arrays, their
lengths, and then the array data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def write_arrays(uri: str, tag: bytes, arrays: Sequence[np.ndarray]) -> None:
    """Write the arrays to a file atomically, so task retries are safe."""
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(tag)
        stream.write(np.array([len(arrays), *map(len, arrays)], "<u8"))
        for array in arrays:
            stream.write(np.ascontiguousarray(array))
    fs.move(temp_path, path)


def map_arrays(uri: str, tag: bytes) -> Iterator[np.ndarray]:
    """Load a file's arrays, memory-mapping local files and reading remote files into memory."""
    fs, path = _resolve_filesystem(uri)
    is_local = isinstance(fs, LocalFileSystem)
    with pa.memory_map(path) if is_local else fs.open_input_file(path) as source:
        words = np.frombuffer(source.read_buffer(), "<u8")
    if words[:1].tobytes() != tag:
        raise ValueError(f"{uri} is not a {tag.decode()} file")
    lengths, payload = np.split(words[2:], [int(words[1])])
    if lengths.sum() != len(payload):
        raise ValueError(f"{uri} is cut short")
    return iter(np.split(payload, np.cumsum(lengths, dtype=np.int64)[:-1]))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path, percent-encoding Hadoop's unescaped URIs for PyArrow."""
    return FileSystem.from_uri(quote(uri, safe="/:@") if ":/" in uri else uri)
