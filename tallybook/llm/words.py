"""Words of whole texts as numpy arrays, without a Python step per word.

A batch of texts arrives as one Arrow buffer of UTF-8 bytes.  Word borders are found over the
whole buffer at once, and each word gets a 64-bit hash from running sums of its bytes, so a
task handles tens of millions of words a second and its memory follows the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
# Texts are taken in groups of about this many bytes, so that arrays stay small.
GROUP_BYTES = 4 << 20
_STEP = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    start = np.uint64(seed) * np.uint64(1 << 32)
    return mix((np.arange(1, n + 1, dtype=np.uint64) + start) * np.uint64(_BASE))


_BYTE = numbers(256, 1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_NOT_SPACE = np.ones(256, dtype=bool)
_NOT_SPACE[list(SPACES)] = False
_LETTER = np.arange(256) >= 128
_LETTER[65:91] = _LETTER[97:123] = True


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@dataclass
class Words:
    """Words of several texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # the texts' bytes, one after the other
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray
    hash: np.ndarray

    def beginnings(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of each word, without regard to the case of A-Z."""
        return _hashes(self.data, self.start, np.minimum(self.end, self.start + size), lower=True)

    def runs(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on (meaningless where a text ends sooner)."""
        out = self.hash[: max(0, len(self.hash) - n + 1)].copy()
        for k in range(1, n):
            out *= np.uint64(_BASE)
            out += self.hash[k : k + len(out)]
        return mix(out)


def split_words(texts: pa.Array, lower: bool, letters: bool = False) -> Words:
    """Words between white space (space and U+0009 to U+000D); a null text has none.

    With ``lower``, words that differ only in the case of A-Z get one hash.  With ``letters``,
    words are runs of A-Z, a-z and non-ASCII characters.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = (_LETTER if letters else _NOT_SPACE)[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    start = np.flatnonzero(word[1:] & (~word[:-1] | border))
    end = np.flatnonzero(word[:-1] & (~word[1:] | border))
    return Words(data, start, end, np.searchsorted(start, offsets), _hashes(data, start, end, lower))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    out = np.empty(len(start), dtype=np.uint64)
    value = _BYTE_LOWER if lower else _BYTE
    k = 0
    while k < len(start):
        at = start[k]
        stop = max(k + 1, int(np.searchsorted(end, at + _STEP, side="right")))
        size = int(end[stop - 1] - at)
        power, inverse = _powers(max(_STEP, 1 << (size - 1).bit_length()))
        total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(value[data[at : at + size]] * power[:size], out=total[1:])
        a, b = start[k:stop] - at, end[k:stop] - at
        out[k:stop] = (total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64)
        k = stop
    return mix(out)


def groups(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``GROUP_BYTES`` of text (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < len(sizes):
        done = total[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(total, done + GROUP_BYTES, side="right")))
        yield batch.slice(at, stop - at)
        at = stop
