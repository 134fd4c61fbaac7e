"""Search terms of many texts at once: runs of letters, digits and non-ASCII characters.

A-Z is lower-cased, everything else stays.  Terms are told apart by a 64-bit hash; the
first eight bytes of each come along, for jobs that look at word beginnings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tripstar.llm.words import mixed

#: Bytes of text looked at together; a longer text is cut between two terms.
BLOCK_BYTES = 1 << 20
#: Terms longer than this are hashed one by one.
LONG_TERM = 256

_STEP = np.uint64(0x9E3779B97F4A7C15)
_TABLE = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
#: Masks for the first 0 to 8 bytes of a little-endian 64-bit number.
HEADS = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


@dataclass
class Terms:
    """Terms in text order: index of the text, hash, first eight bytes, length and place in bytes."""

    text: np.ndarray
    hash: np.ndarray
    head: np.ndarray
    length: np.ndarray
    start: np.ndarray


def _hashes(data: bytes, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes and first eight bytes of the terms at ``start``; ``data`` ends with eight spare bytes."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))  # the eight bytes from every place on
    head = eight[start] & HEADS[np.minimum(length, 8)]
    found = mixed(head + length.astype(np.uint64) * _STEP)
    at, done = np.flatnonzero((length > 8) & (length <= LONG_TERM)), 8
    while len(at):
        part = eight[start[at] + done] & HEADS[np.minimum(length[at] - done, 8)]
        found[at] = mixed(found[at] * _STEP + part)
        done += 8
        at = at[length[at] > done]
    for i in np.flatnonzero(length > LONG_TERM).tolist():
        term = data[start[i] : start[i] + length[i]]
        found[i] = int.from_bytes(hashlib.blake2b(term, digest_size=8).digest(), "little")
    return found, head


def term_blocks(texts: list[str], block: int = BLOCK_BYTES) -> Iterator[Terms]:
    """The terms of ``texts`` in blocks of about ``block`` bytes; ``start`` counts from the text's first byte."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    begins = np.append(0, np.cumsum(np.fromiter((len(e) + 1 for e in encoded), np.int64, len(encoded))))
    data = b" ".join([*encoded, b" " * 8]).translate(_TABLE)
    begin, end = 0, len(data) - 8
    while begin < end:
        stop = data.find(b" ", min(begin + block, end)) + 1
        codes = np.frombuffer(data, np.uint8, stop - begin, begin) != 32
        edges = np.flatnonzero(codes[1:] != codes[:-1]) + 1
        if codes[0]:
            edges = np.append(0, edges)
        start, length = edges[::2] + begin, edges[1::2] - edges[::2]
        hashes, head = _hashes(data, start, length)
        text = np.searchsorted(begins, start, "right") - 1
        yield Terms(text, hashes, head, length, start - begins[text])
        begin = stop


def term_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index of the text and hash of every term."""
    blocks = [(t.text, t.hash) for t in term_blocks(texts)]
    if not blocks:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate([b[0] for b in blocks]), np.concatenate([b[1] for b in blocks])
