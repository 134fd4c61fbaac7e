"""Encode texts word by word with a cache of already encoded words.

Byte-level BPE never merges across the matches of its split pattern, and a match
always begins at a space that stands between two characters other than white
space.  So a text can be cut before each such space and every distinct word encoded
once.  Texts with other white space next to a space are cut by the pattern itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import pyarrow as pa
import regex

from tripstar.llm.tables import slices

#: The split pattern of the byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(SPLIT_PATTERN)

#: All white space of the pattern and of Python; no such character lies above U+3000.
WHITE = frozenset(c for c in map(chr, range(0x3001)) if c.isspace() or regex.match(r"\s", c))

#: Bytes of encoded words after which a Python worker forgets those not seen for as long.
CACHED_BYTES = 64_000_000
#: About what a remembered word takes beside its characters and ids.
WORD_BYTES = 200


def split(string: str) -> list[str]:
    """The pattern's matches in ``string``, without the pattern for plain words."""
    if string[1:].isalpha() and (string[0] == " " or string[0].isalpha()):
        return [string]
    if string[-1] in ",." and string[1:-1].isalpha() and string[0] == " ":
        return [string[:-1], string[-1]]
    return SPLIT.findall(string)


class PieceEncoder:
    """Turns texts into packed token ids (little-endian unsigned 32-bit integers).

    ``encode`` gives the packed ids of a list of distinct pattern matches.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._encode = encode
        #: Ids of a word with the space before it; None where the cut would be wrong.
        self._inner: dict[str, bytes | None] = {"": None}
        #: Ids of the first word of a text.
        self._first: dict[str, bytes | None] = {"": b""}
        #: Words that were known before; one that is seen again moves back.
        self._old_inner: dict[str, bytes | None] = {}
        self._old_first: dict[str, bytes | None] = {}
        self._held = 0

    def _age(self) -> None:
        """Make the known words old ones, and forget those that were old already."""
        self._old_inner, self._old_first = self._inner, self._first
        self._inner, self._first, self._held = {"": None}, {"": b""}, 0

    def _keep(self, known: dict[str, bytes | None], words: Iterable[str], ids: Iterable[bytes | None]) -> None:
        for word, packed in zip(words, ids):
            known[word] = packed
            self._held += len(word) + len(packed or b"") + WORD_BYTES

    def _recall(self, words: set[str], known: dict[str, bytes | None], old: dict[str, bytes | None]) -> None:
        """Take the words that are known, or were, out of ``words``."""
        words.difference_update(known)
        seen = words & old.keys()
        self._keep(known, seen, [old[w] for w in seen])
        words.difference_update(seen)

    def _encode_all(self, strings: list[str]) -> list[bytes]:
        cut = [split(s) for s in strings]
        ids: dict[str, bytes] = {}
        fresh = []
        for match in set(chain.from_iterable(cut)):
            known = self._inner.get(match[1:]) if match[0] == " " else None
            if known is None:
                fresh.append(match)
            else:
                ids[match] = known
        ids.update(zip(fresh, self._encode(fresh), strict=True))
        spaced = [m for m in fresh if m[0] == " " and m[1:].isalpha()]
        self._keep(self._inner, [m[1:] for m in spaced], [ids[m] for m in spaced])
        return [ids[ms[0]] if len(ms) == 1 else b"".join([ids[m] for m in ms]) for ms in cut]

    def _learn(self, texts: list[str]) -> None:
        """Encode the words of ``texts`` that are not known yet, all in one call."""
        inner: set[str] = set()
        first: set[str] = set()
        for text in texts:
            head, *words = text.split(" ")
            first.add(head)
            inner.update(words)
        self._recall(inner, self._inner, self._old_inner)
        self._recall(first, self._first, self._old_first)
        self._inner.update((w, None) for w in inner if w[0] in WHITE or w[-1] in WHITE)
        self._first.update((w, None) for w in first if w[-1] in WHITE)
        inner_words = [w for w in inner if w not in self._inner]
        first_words = [w for w in first if w not in self._first]
        ids = self._encode_all([" " + w for w in inner_words] + first_words)
        self._keep(self._inner, inner_words, ids)
        self._keep(self._first, first_words, ids[len(inner_words) :])

    def _encode_part(self, texts: list[str]) -> list[bytes]:
        if self._held > CACHED_BYTES:
            self._age()
        self._learn(texts)
        known, out = self._inner, []
        odd: dict[int, str] = {}
        for text in texts:
            head, *words = text.split(" ")
            try:
                out.append(self._first[head] + b"".join([known[w] for w in words]))
            except TypeError:  # a None: white space beside a space
                odd[len(out)] = text
                out.append(b"")
        if odd:
            for i, ids in zip(odd, self._encode_all(list(odd.values())), strict=True):
                out[i] = ids
        return out

    def encode_column(self, texts: pa.Array) -> list[bytes]:
        """Packed ids of every text; null counts as empty."""
        return [ids for part in slices(texts) for ids in self._encode_part(part)]
