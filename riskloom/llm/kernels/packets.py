"""Pack narrow integer records into compressed packets to reduce shuffle size.

A packed record takes a few bytes, several times less than a shuffle row. The first field is
delta-encoded, and the records are split into byte planes so that they entropy-code well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard

from riskloom.llm.kernels.ragged import find_runs, stable_argsort


def pack_by_key(keys: np.ndarray, records: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Yield one ``(key, packet)`` per key. Each record is a column of non-negative integers."""
    order = stable_argsort(keys * (records[0].max(initial=0) + 1) + records[0])
    keys = keys[order]
    records = records.take(order, axis=1)
    compressor = zstandard.ZstdCompressor(level=1)
    for run in find_runs(keys):
        yield int(keys[run.start]), _pack(records[:, run].copy(), compressor)


def unpack(packet: bytes) -> np.ndarray:
    """Decode a packet into its records, in ascending order of the first field."""
    num_fields, byte_width = packet[:2]
    payload = zstandard.ZstdDecompressor().decompress(packet[2:])
    planes = np.frombuffer(payload, np.uint8).reshape(num_fields, byte_width, -1)
    records = sum(
        planes[:, byte].astype(np.int64) << 8 * byte for byte in range(byte_width)
    )
    np.cumsum(records[0], out=records[0])
    return records


def _pack(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    records[0] = np.diff(records[0], prepend=0)
    byte_width = int(records.max()).bit_length() // 8 + 1
    planes = (
        records.view(np.uint8)
        .reshape(*records.shape, 8)[:, :, :byte_width]
        .transpose(0, 2, 1)
    )
    stream = compressor.compressobj(planes.size)
    chunks = [bytes([len(records), byte_width])]
    for plane in np.ascontiguousarray(planes).reshape(-1, records.shape[1]):
        chunks += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, stream.flush()])
