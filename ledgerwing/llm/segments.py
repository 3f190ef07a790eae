"""Split texts at boundaries that no token can span, so each distinct segment is encoded once."""

import os
from collections.abc import Callable, Sized
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MEMO_BYTES = 64 << 20
ENTRY_BYTES = 120


class Segments(NamedTuple):
    """Text ``t`` consists of ``distinct[i]`` for ``i`` in ``places[bounds[t] : bounds[t + 1]]``."""

    distinct: np.ndarray
    places: np.ndarray
    bounds: np.ndarray


class BoundedCache(dict):
    """Caches function results by argument. Cleared when its estimated size exceeds ``MEMO_BYTES``."""

    def __init__(self, compute: Callable) -> None:
        self.compute, self.size = compute, 0

    def __missing__(self, key: Sized):
        if self.size > MEMO_BYTES:
            self.clear()
            self.size = 0
        self.size += ENTRY_BYTES + 2 * len(key)
        value = self[key] = self.compute(key)
        return value


def read_tokenizer_file(name: str) -> bytes:
    """Read a file on the submitting machine, resolving bare filenames against ``$TOKENIZER_DIR``."""
    return Path(
        "" if os.path.dirname(name) else os.environ["TOKENIZER_DIR"], name
    ).read_bytes()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the text offsets, including the final end offset."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_segments(texts: pa.Array, can_split: np.ndarray) -> Segments:
    """Split texts between adjacent bytes ``a`` and ``b`` wherever ``can_split[a, b]`` is true."""
    data, text_offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    encoded = segments.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return Segments(
        distinct, encoded.indices.to_numpy(), np.searchsorted(offsets, text_offsets)
    )


def sum_per_text(segments: Segments, values: np.ndarray) -> np.ndarray:
    """Sum the segment values for each text. ``values`` has one entry per distinct segment."""
    return np.diff(np.append(0, np.cumsum(values[segments.places]))[segments.bounds])
