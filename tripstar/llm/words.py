"""Hashes of words and word shingles for many texts at once, with numpy."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

#: Words of a shingle.
SHINGLE = 5

_RANDOM = np.random.default_rng(7)
_BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _RANDOM.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_SPACE = np.uint8(32)
#: Thai, Lao, Myanmar, Khmer, kana and Chinese characters, and the UTF-8 bytes that only such and rarer characters begin with.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_UNSPACED_BYTES = bytes([0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (the splitmix64 finaliser)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base."""
    return np.cumprod(np.append(np.uint64(1), np.full(max(n - 1, 0), _BASE)), dtype=np.uint64)[:n]


def spaced(text: str) -> bytes:
    """UTF-8 bytes of ``text``, with a space around each character of scripts that write no spaces, and one at the end."""
    data = text.encode("utf-8", "surrogatepass")
    if len(data.translate(None, _UNSPACED_BYTES)) < len(data):
        data = _UNSPACED.sub(r" \g<0> ", text).encode("utf-8", "surrogatepass")
    return data + b" "


def word_hashes(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and how many each text has.

    Words are runs of bytes above the space; in scripts without spaces between words, such as Chinese,
    Japanese and Thai, every character is one.
    """
    data = [spaced(t) for t in texts]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    codes = np.frombuffer(b" " + b"".join(data), np.uint8)
    inside = codes > _SPACE
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(data), np.int64)
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    lengths = ends - starts
    held = codes[inside]
    first = np.append(0, np.cumsum(lengths)[:-1])
    place = np.arange(len(held)) - np.repeat(first, lengths)
    sums = np.add.reduceat(_BYTES[held] * _powers(int(lengths.max()))[place], first)
    text_ends = np.cumsum(sizes) + 1
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return mixed(sums + lengths.astype(np.uint64)), counts


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of five words, in order, and how many each text has.

    A text of one to four words has one shingle of them all; one without words has none.
    """
    words, counts = word_hashes(texts)
    sums = np.zeros(len(words), np.uint64)
    text = np.repeat(np.arange(len(counts)), counts)
    for k in range(SHINGLE):
        same = text[k:] == text[: len(text) - k]
        sums[: len(words) - k][same] += words[k:][same] * _PLACES[k]
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    number = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    return mixed(sums[place < np.repeat(number, counts)]), number


def counted(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes of each text: index of the text, hash, how often it occurs there."""
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)]
    at = np.flatnonzero(new)
    return text[at], hashes[at], np.diff(np.append(at, len(text)))
