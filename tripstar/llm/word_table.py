"""Encode texts from a table of distinct words, all words of a batch at once.

White space after another character always begins a match of the byte-level split
pattern, and so does a punctuation mark after a letter.  Texts are cut before spaces,
line breaks and marks that stand so.  Arrow looks the distinct words up among those
encoded before and puts the ids of the texts together; only new words go to the
tokenizer.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripstar.llm.pieces import CACHED_BYTES, WHITE

_EDGE = "[^" + "".join(f"\\x{{{ord(c):x}}}" for c in sorted(WHITE)) + "]"
#: A word behind one space or line break, with no other in it and no white space at its ends.
PLAIN_WORD = f"^[ \\n]{_EDGE}(?:[^ \\n]*{_EDGE})?$"

#: White space as single bytes, and as numbers made of the two or three bytes of its UTF-8 form.
_SHORT = np.array([b < 128 and chr(b) in WHITE for b in range(256)])
_LONG = np.array([int.from_bytes(c.encode(), "big") for c in WHITE if ord(c) > 127])

_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARK = np.array([chr(b) in string.punctuation for b in range(256)])


def _follows_white(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space stands before each place ``at`` of the UTF-8 text ``data``."""
    last = data[at - 1]
    white = _SHORT[last]
    long = np.flatnonzero(last > 127)
    code = sum(data[at[long] - k].astype(np.int64) << 8 * (k - 1) for k in (1, 2, 3))
    white[long] = np.isin(code, _LONG) | np.isin(code & 0xFFFF, _LONG)
    return white


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts (null read as empty) cut into words, and at which word each text begins and the last one ends.

    A word keeps the white space before it.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    spaces = np.flatnonzero((data[1:] == 0x20) | (data[1:] == 0x0A)) + 1
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = _LETTER[data[:-1]] & _MARK[data[1:]]
    begins[spaces[~_follows_white(data, spaces)]] = True
    begins[ends] = True
    cuts = np.flatnonzero(begins)
    words = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    return words, np.searchsorted(cuts, ends)


class WordTable:
    """Turns texts into token ids and remembers the words.

    ``encode`` gives the ids (large lists of int32) of an array of distinct words.
    When words and ids take more than ``size`` bytes, words that did not come again
    are forgotten.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array], size: int = CACHED_BYTES):
        self._encode = encode
        self._size = size
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))
        self._again = np.zeros(0, bool)

    def _forget(self) -> None:
        kept = pa.array(self._again)
        self._words, self._ids = self._words.filter(kept), self._ids.filter(kept)
        self._again = np.zeros(len(self._words), bool)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the distinct ``words`` stand in the table, which takes in the new ones."""
        if self._words.nbytes + self._ids.nbytes > self._size:
            self._forget()
        found = pc.index_in(words, self._words)
        places = found.fill_null(-1).to_numpy().astype(np.int64)
        new = places < 0
        self._again[places[~new]] = True
        places[new] = np.arange(len(self._words), len(self._words) + new.sum())
        fresh = words.filter(found.is_null())
        self._ids = pa.concat_arrays([self._ids, self._encode(fresh)])
        self._words = pa.concat_arrays([self._words, fresh])
        self._again = np.append(self._again, np.zeros(len(fresh), bool))
        return places

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin and the last ones end."""
        words, ends = cut_words(texts)
        distinct = words.dictionary_encode()
        places = self._places(distinct.dictionary)[distinct.indices.to_numpy()]
        ids = self._ids.take(pa.array(places))
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[ends]
