"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than the space and the bytes 0x09 to 0x0D, so
word borders can be found on the UTF-8 bytes. A word's hash is a polynomial
over its bytes modulo 2**64, taken from one running sum over the whole batch
and then mixed; equal words have equal hashes in every batch and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RADIX = 0x9E3779B97F4A7C15
_INVERSE = pow(_RADIX, -1, 2**64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of text hashed at a time; a longer text is hashed as one piece.
SLICE_BYTES = 1 << 21


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result, one to one."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, by doubling."""
    out = np.ones(max(count, 1), dtype=np.uint64)
    done = 1
    while done < count:
        step = min(done, count - done)
        out[done : done + step] = out[:step] * np.uint64(pow(base, done, 2**64))
        done += step
    return out


class WordHasher:
    """Hashes batches of texts; keeps its tables of powers between batches."""

    def __init__(self, lower_case: bool) -> None:
        self._fold = _LOWER if lower_case else None
        self._values = _BYTE_VALUES[_LOWER] if lower_case else _BYTE_VALUES
        self._up = self._down = np.ones(0, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._up) < size:
            self._up, self._down = _powers(_RADIX, size), _powers(_INVERSE, size)

    def hash_bytes(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """data: the bytes of texts on end; starts: where each text starts, then the end.

        Returns the words' hashes, the first word of each text (then the count),
        and each word's first and last byte position."""
        size = len(data)
        space = _IS_SPACE[data]
        cut = np.ones(size + 1, dtype=bool)  # cut[i]: no word goes on from byte i - 1 to byte i
        cut[1:size] = space[:-1] | space[1:]
        cut[starts] = True
        first, last = np.flatnonzero(cut[:-1] & ~space), np.flatnonzero(cut[1:] & ~space)
        self._grow(size + 1)
        sums = np.empty(size + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(self._values[data] * self._up[:size], out=sums[1:])
        hashes = mixed((sums[last + 1] - sums[first]) * self._down[first])
        return hashes, np.searchsorted(first, starts), first, last

    def slices(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Goes through the texts (null: no words) in slices of about SLICE_BYTES.

        Yields the first text's index, then what hash_bytes returns, then the bytes."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        held = texts.buffers()[2]
        data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, dtype=np.uint8)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
            piece = data[offsets[at] : offsets[end]]
            yield at, *self.hash_bytes(piece, offsets[at : end + 1] - offsets[at]), piece
            at = end
