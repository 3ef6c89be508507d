"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than the ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return).  Tasks read Arrow batches
in slices of a few megabytes, so memory stays bounded whatever the batch holds;
a single longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that a task handles at once.
SLICE_BYTES = 1 << 20
#: From this length on, parts of texts are hashed one by one: long texts can be made up to have equal rolling hashes.
LONG_BYTES = 256

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and of its inverse modulo 2^64."""
    out = []
    for base in (_BASE, _INVERSE):
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    ups, downs = _powers(1 << max(21, int(n).bit_length()))
    return ups[:n], downs[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair of a start and an end; equal spans have equal hashes.

    Spans must be short (see LONG_BYTES), or different ones made up for it get equal hashes.
    """
    ups, downs = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * ups[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * downs[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a list of texts, in order."""

    buffer: bytes  #: all texts, each followed by a line feed
    text_starts: np.ndarray  #: first byte of each text, and the end
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray
    firsts: np.ndarray  #: number of the first word of each text, and the count of all

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @property
    def texts(self) -> np.ndarray:
        """Number of each word's text."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)

    def bytes(self) -> np.ndarray:
        return np.frombuffer(self.buffer, np.uint8)

    def hashes(self) -> np.ndarray:
        return self.hashes_of(self.starts, self.ends)

    def hashes_of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of parts of the buffer."""
        hashes = span_hashes(_LETTERS[self.bytes()], starts, ends)
        for i in np.flatnonzero(ends - starts >= LONG_BYTES):
            hashes[i] = xxhash.xxh64_intdigest(self.buffer[starts[i] : ends[i]])
        return hashes


def split_words(texts: list[bytes]) -> Words:
    buffer = b"\n".join([*texts, b""])
    text_starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)])
    space = np.concatenate([[True], _SPACE[np.frombuffer(buffer, np.uint8)]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    return Words(buffer, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def text_slices(
    batches: Iterable[pa.RecordBatch], text: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows in slices of bounded size, with their texts in UTF-8; a missing text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
        sizes = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + slice_bytes, side="right")))
            yield batch.slice(start, end - start), column.slice(start, end - start).to_pylist()
            start = end
