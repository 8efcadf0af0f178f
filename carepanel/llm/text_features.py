"""Hashed character n-grams of texts, and samples and folds by document id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of a text counted at a time.
PIECE_BYTES = 1 << 20


def text_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text; none for a null."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, dtype=np.uint8)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        yield data[start:end]


def ngram_counts(data: np.ndarray, orders: tuple[int, ...], bits: int, lower_case: bool = True) -> np.ndarray:
    """How often each of 2**bits hash values occurs among the byte n-grams of one text."""
    counts = np.zeros(1 << bits, dtype=np.float32)
    longest = max(orders)
    for at in range(0, len(data), PIECE_BYTES):
        piece = data[max(0, at - longest + 1) : at + PIECE_BYTES]
        if lower_case:
            piece = _LOWER[piece]
        piece = piece.astype(np.uint32)
        for order in orders:
            if len(piece) < order:
                continue
            codes = piece[order - 1 :].copy()
            for back in range(1, order):
                codes += piece[order - 1 - back : len(piece) - back] << np.uint32(8 * back)
            codes = (codes * np.uint32(2654435761) + np.uint32(order * 0x9E3779B1 % 2**32)) >> np.uint32(32 - bits)
            skip = 0 if at == 0 else longest - order  # n-grams that end before this piece were counted with the last
            counts += np.bincount(codes[skip:], minlength=1 << bits)
    return counts


def hash_share(column: str, seed: int) -> Column:
    """A number from 0 to 1 that depends on the value alone; rows below a share are a sample of that share."""
    return F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)


def id_remainder(divisor: int) -> Column:
    """crc32 of doc_id as text, modulo ``divisor``: the folds that keep documents out of a fit."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor
