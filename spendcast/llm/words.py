"""Word hashes of whole text columns, computed on Arrow buffers with numpy.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D; the letters A-Z count as a-z.  Each word becomes one 64-bit hash, so
shingles, n-grams and vocabularies work on integer arrays instead of Python
strings.  Two different words share a hash with a probability of about
2**-64, which the callers treat as never.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, so that the working
# arrays stay small whatever the size of an Arrow batch.  A longer text is a
# slice of its own.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct stays distinct)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_CODES = np.arange(256)
_IN_WORD = (_CODES != 32) & ((_CODES < 9) | (_CODES > 13))
# A pseudo-random value for each byte; in the second row, A-Z have those of a-z.
_BYTE_VALUES = mix(
    np.stack([_CODES, np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES)]).astype(np.uint64)
    + np.uint64(1)
)


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def text_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text each."""
    start, n = 0, len(offsets) - 1
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = min(max(end, start + 1), n)
        yield start, end
        start = end


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data if data is not None else b"", np.uint8), offsets


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word in ``data``; ``bounds`` are the rows' offsets in it."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_WORD[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def flat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the ranges ``[start, start + length)``, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - ends + lengths, lengths)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Hash of each byte range, from one running sum over the whole slice."""
    size = max(SLICE_BYTES, len(data)) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[int(fold_case)][data] * _powers(size, _BASE)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(size, pow(_BASE, -1, 1 << 64))[starts])


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, word_hashes, row_offsets)`` for consecutive rows of ``texts``.

    Row ``first_row + i`` has the words ``word_hashes[row_offsets[i]:row_offsets[i + 1]]``.
    """
    data, offsets = text_buffers(texts)
    for first, last in text_slices(offsets):
        own = data[offsets[first] : offsets[last]]
        bounds = offsets[first : last + 1] - offsets[first]
        starts, ends = word_spans(own, bounds)
        yield first, hash_spans(own, starts, ends), np.searchsorted(starts, bounds)
