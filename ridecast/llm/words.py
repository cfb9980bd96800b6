"""Words and word shingles of Arrow text columns as 64-bit codes.

A word is a run of characters other than space and the controls 0x09 to 0x0D;
the letters A to Z count as lower case. Everything here works on the UTF-8
bytes of a whole batch of texts at once, so no Python object is made per word.
Equal words get equal codes in every process. Two different words share a code
with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread each 64-bit code over all bits (a one-to-one mapping)."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    byte = np.arange(256)
    space = (byte == 32) | ((byte >= 9) & (byte <= 13))
    lower = np.where((byte >= 65) & (byte <= 90), byte + 32, byte).astype(np.uint64)
    return space, np.where(space, np.uint64(0), mix((lower + np.uint64(1)) * np.uint64(_ODD)))


IS_SPACE, _VALUE = _byte_values()


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_cached = {"up": _powers(_BASE, 1 << 21), "down": _powers(_INVERSE, 1 << 21)}


def _scale(size: int) -> tuple[np.ndarray, np.ndarray]:
    if size > len(_cached["up"]):  # one word longer than any piece
        return _powers(_BASE, size), _powers(_INVERSE, size)
    return _cached["up"][:size], _cached["down"][:size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (and the last one ends). Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _word_end(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """The first place from ``at`` on where no word goes on."""
    limit, step = int(offsets[np.searchsorted(offsets, at)]), 1024
    while at < limit:
        found = np.flatnonzero(IS_SPACE[data[at:min(at + step, limit)]])
        if len(found):
            return at + int(found[0])
        at, step = min(at + step, limit), step * 2
    return limit


def word_pieces(data: np.ndarray, offsets: np.ndarray, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces of whole words, of about ``limit`` bytes: (first byte, bytes, where words start in them)."""
    begin = 0
    while begin < len(data):
        end = _word_end(data, offsets, min(begin + limit, len(data)))
        piece = data[begin:end]
        inside = ~IS_SPACE[piece]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        heads = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        starts[heads] |= inside[heads]
        yield begin, piece, np.flatnonzero(starts)
        begin = end


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code of every word of every text, and where each text's words begin (and the last one's end)."""
    data, offsets = text_bytes(texts)
    codes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for begin, piece, starts in word_pieces(data, offsets):
        if len(starts):
            up, down = _scale(len(piece))
            codes.append(mix(np.add.reduceat(_VALUE[piece] * up, starts) * down[starts]))
            places.append(starts + begin)
    return np.concatenate(codes), np.searchsorted(np.concatenate(places), offsets)


def shingle_codes(codes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The code of every run of ``width`` words inside a text, repeats included, with each text's bounds.

    A text with fewer words gives its whole word sequence as one shingle, and
    one without words gives none.
    """
    sizes = np.diff(offsets)
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(offsets[:-1], counts) + np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)
    length = np.repeat(np.minimum(sizes, width), counts)
    out = np.zeros(len(first), np.uint64)
    factor = 1
    for k in range(width):
        factor = factor * _BASE % (1 << 64)
        has = length > k
        out[has] += codes[first[has] + k] * np.uint64(factor)
    return mix(out + length.astype(np.uint64)), bounds


def as_long(codes: np.ndarray) -> np.ndarray:
    """Codes as signed 64-bit numbers, the form that Spark's bigint holds."""
    return codes.view(np.int64)
