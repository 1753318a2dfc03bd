"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than the space and the control characters from
tab to carriage return; the letters A-Z count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = [0x20, *range(0x09, 0x0E)]
BASE = 0x9E3779B97F4A7C15
# Characters hashed together; a longer text is hashed on its own.
CHARACTERS_AT_ONCE = 250_000


@dataclass
class Words:
    """The words of several texts, one after another."""

    hashes: np.ndarray
    last_bytes: np.ndarray
    #: How many words each text has.
    counts: np.ndarray


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64."""
    steps = np.ones((2, size), dtype=np.uint64)
    steps[0, 1:], steps[1, 1:] = BASE, pow(BASE, -1, 2**64)
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits, one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(texts: list[str | None]) -> Words:
    """Hash all words of ``texts`` (null: no words).

    A word's hash is a polynomial over its bytes, read off the running sums of
    the whole buffer, so the work per byte is a few array operations.
    """
    encoded = [(text or "").encode().lower() for text in texts]
    buffer = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", dtype=np.uint8)
    inside = np.ones(256, dtype=bool)
    inside[SPACES] = False
    edges = np.flatnonzero(np.diff(inside[buffer]))
    starts, ends = edges[::2], edges[1::2]
    size = max(len(buffer), 2 * CHARACTERS_AT_ONCE)
    forward, back = powers(1 << (size - 1).bit_length())
    sums = np.cumsum((buffer + np.uint64(1)) * forward[: len(buffer)], dtype=np.uint64)
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    return Words(hashes, buffer[ends], np.diff(np.searchsorted(starts, text_ends), prepend=0))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about as much text as is hashed together."""
    for batch in batches:
        sizes = np.cumsum([len(t) if t else 0 for t in batch[text].to_pylist()])
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + CHARACTERS_AT_ONCE)))
            yield batch.slice(start, end - start)
            start = end
