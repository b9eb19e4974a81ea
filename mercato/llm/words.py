"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than ASCII white space. Its hash depends on its bytes
alone, so all workers agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, which bounds a worker's memory.
SLICE_BYTES = 1 << 21

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: White space and ASCII punctuation.
_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_VALUE = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUE[65:91] = _VALUE[97:123]
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all others."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _grow(n: int) -> None:
    """Tables of the base's powers and their inverses modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        base = np.full(n, _BASE, np.uint64)
        inverse = np.full(n, np.uint64(pow(int(_BASE), -1, 1 << 64)), np.uint64)
        base[0] = inverse[0] = 1
        _powers, _inverses = np.cumprod(base, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``SLICE_BYTES`` together, one text at least."""
    ends = _offsets(texts)[1:]
    first = 0
    while first < len(texts):
        start = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, start + SLICE_BYTES, "right")))
        yield first, last
        first = last


def plain(texts: pa.Array) -> pa.Array:
    """The texts as one array with 64-bit offsets from 0; nulls become empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])


def _offsets(texts: pa.Array) -> np.ndarray:
    found = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return found - found[0]


def text_bytes(texts: pa.Array) -> np.ndarray:
    """The UTF-8 bytes of all texts together."""
    found = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[found[0] : found[-1]]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of 64-bit values, which depends on these values and their order alone."""
    _grow(len(values) + 1)
    sums = np.cumsum(values * _powers[: len(values)], dtype=np.uint64)
    first = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[ends - 1] - first) * _inverses[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array, bare: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and where each text's words start and end among them.

    ``texts`` comes from ``plain``. ASCII letters are equal in either case. ``bare`` words
    end at ASCII punctuation too.
    """
    return words_with_places(texts, bare)[:2]


def words_with_places(texts: pa.Array, bare: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``word_hashes`` and each word's first byte and the byte after its last, among ``text_bytes``."""
    data, bounds = text_bytes(texts), _offsets(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), none, none
    space = (_BREAK if bare else _SPACE)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = edge[:-1].copy()
    before[1:] |= space[:-1]
    after = edge[1:].copy()
    after[:-1] |= space[1:]
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    hashes = run_hashes(_VALUE[data], starts, ends)
    return hashes, np.searchsorted(starts, bounds), starts, ends


def shingle_hashes(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words, as text number << 44 | 44-bit hash in order, and how often each occurs.

    A text of fewer words has one shingle of all its words; a text without words has none.
    There may be up to 2**20 texts.
    """
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(texts)), counts)
    left = bounds[1:][text] - np.arange(len(words))  # words from here to the text's end
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        total = total * _BASE + np.where(left > k, padded[k : k + len(words)], np.uint64(0))
    full = (left >= size) | (np.arange(len(words)) == bounds[:-1][text])
    keys = (text[full].astype(np.uint64) << np.uint64(44)) | (mix(total[full]) >> np.uint64(20))
    return np.unique(keys, return_counts=True)
