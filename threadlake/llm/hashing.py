"""Vectorised hashes of words and byte strings, over many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base, and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 1 << 20)
        factors = np.full((2, size), _BASE, np.uint64)
        factors[1] = _INVERSE
        factors[:, 0] = 1
        _powers, _inverses = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers[:n], _inverses[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a byte array, one value more than bytes."""
    power, _ = powers(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte string [start, end), the same wherever the string stands."""
    _, inverse = powers(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


def text_slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of a column, about ``size`` at a time and never less than one text.

    Yields the number of the first text, the offsets of the texts and their bytes. Null texts are empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def word_hashes(offsets: np.ndarray, data: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, number of words before each text and in all).

    Words stand between ASCII white space; A-Z count as lower case unless ``fold_case`` is off.
    """
    inside = np.ones(len(data) + 2, bool)
    inside[1:-1] = _SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    word = ~inside[1:-1]
    starts = np.flatnonzero(word & (inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(word & (inside[2:] | cut[1:])) + 1
    hashes = span_hashes(prefix_hashes(_LOWER[data] if fold_case else data), starts, ends)
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: runs of ``n_words`` words.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    salts = mix(np.arange(1, n_words + 1, dtype=np.uint64)) | np.uint64(1)
    for _, offsets, data in text_slices(texts):
        words, first = word_hashes(offsets, data)
        runs = np.zeros(max(len(words) - n_words + 1, 0), np.uint64)
        for k in range(n_words):
            runs += words[k : k + len(runs)] * salts[k]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= n_words:
                yield np.unique(runs[a : b - n_words + 1])
            elif b > a:
                yield mix(np.array([(words[a:b] * salts[: b - a]).sum()], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
