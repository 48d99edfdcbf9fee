"""Words of whole Arrow batches as hashed numpy arrays.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``. Every word gets a
64-bit polynomial hash, and every run of ``k`` words a Rabin-Karp hash over its words'
hashes. Both come from prefix sums modulo 2**64, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; arrays of this length stay in the processor's cache.
CHUNK_BYTES = 1 << 20
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(20_231).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"): ord("Z") + 1] = _BYTE_VALUES[ord("a"): ord("z") + 1]


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, extended on demand."""

    def __init__(self, base: np.uint64) -> None:
        self.base, self.inverse = base, np.uint64(pow(int(base), -1, 2**64))
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * CHUNK_BYTES)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


@dataclass
class Words:
    """The words of consecutive documents: document ``d`` has words ``first[d]`` to ``first[d + 1]``."""

    rows: slice
    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def text(self, doc: int, keep: np.ndarray | None = None) -> bytes:
        """The document's words, or those that ``keep`` marks, joined by one space."""
        lo, hi = self.first[doc], self.first[doc + 1]
        starts, ends = self.starts[lo:hi], self.ends[lo:hi]
        if keep is not None:
            starts, ends = starts[keep], ends[keep]
        raw = self.data.data
        return b" ".join([raw[s:e] for s, e in zip(starts.tolist(), ends.tolist(), strict=True)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array of the batch's texts, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def split_words(texts: pa.Array, fold_case: bool = False) -> Iterator[Words]:
    """Words of the texts, some ``CHUNK_BYTES`` at a time but always whole documents.

    ``fold_case`` hashes A-Z as a-z. Null and blank texts have no words.
    """
    texts = text_column(texts)
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    values = _LOWER_VALUES if fold_case else _BYTE_VALUES
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        raw = everything[offsets[row]: offsets[end]]
        yield _hashed(raw, offsets[row: end + 1] - offsets[row], values, slice(row, end))
        row = end
    # Arrow keeps freed memory for later batches, which would add up to several batches a worker.
    pa.default_memory_pool().release_unused()


def _hashed(raw: np.ndarray, bounds: np.ndarray, values: np.ndarray, rows: slice) -> Words:
    size = len(raw)
    inside = ~_SPACE[raw]
    after_gap = np.ones(size + 1, dtype=bool)
    after_gap[1:] = ~inside
    after_gap[bounds] = True
    starts = np.flatnonzero(inside & after_gap[:-1])
    before_gap = np.ones(size + 1, dtype=bool)
    before_gap[:-1] = ~inside
    before_gap[bounds] = True
    ends = np.flatnonzero(inside & before_gap[1:]) + 1
    up, down = _BYTE_POWERS.upto(size + 1)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values[raw] * up[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(rows, np.searchsorted(starts, bounds), hashes, starts, ends, raw)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of each run of ``length`` consecutive hashes, by its first position."""
    n = len(hashes)
    if n < length:
        return np.zeros(0, dtype=np.uint64)
    up, down = _WORD_POWERS.upto(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:n], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[: n - length + 1])


def windows_inside(first: np.ndarray, length: int) -> np.ndarray:
    """Mask over all window positions: true where the window lies within one document."""
    total = int(first[-1])
    if total < length:
        return np.zeros(0, dtype=bool)
    inside = np.ones(total + 1, dtype=bool)
    for back in range(1, length):
        cut = first[1:] - back
        inside[cut[cut >= 0]] = False
    return inside[: total - length + 1]


def ranges_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mask of ``size`` places that is true from each start up to its end (exclusive)."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def joined_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Per document its kept words, unchanged, joined by one space."""
    kept = np.flatnonzero(keep)
    docs = words.doc_of_word[kept]
    ends = words.ends[kept].copy()
    ends[:-1] += docs[1:] == docs[:-1]  # with the gap after it, if another word follows
    wanted = ranges_mask(len(words.data), words.starts[kept], ends)
    raw = np.where(_SPACE[words.data], np.uint8(0x20), words.data)[wanted]
    sizes = np.bincount(docs, ends - words.starts[kept], len(words.first) - 1).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(bounds), pa.py_buffer(raw))
