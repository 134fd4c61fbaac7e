"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

All distinct words of a batch are merged together.  Their bytes form one linked
list; the positions where a pair can merge lie in one bucket per merge rank, and a
bitmap of three levels over the buckets gives the lowest rank in use by
find-first-set.  A bucket's stale entries (their pair has changed since) are skipped
when it is taken.  The work grows with the number of merges, not with the square of
a word's length, so one pre-token of a million characters is no problem.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripstar.llm.pieces import PieceEncoder
from tripstar.llm.tables import add_columns, read_corpus, slices

#: Rank of a pair that never merges; also stands for the token before or after a word.
NEVER = 1 << 30


class RankQueue:
    """Buckets of positions per rank; ``pop`` takes the bucket of the lowest rank."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = []
        size = ranks
        while size > 1:
            size = (size + 63) >> 6
            self.levels.append([0] * size)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """File each position under its rank."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist()]
        for start, end, rank in zip(starts, [*starts[1:], len(ranks)], ranks[starts].tolist()):
            held = self.buckets.get(rank)
            if held is not None:
                held.append(positions[start:end])
                continue
            self.buckets[rank] = [positions[start:end]]
            for level in self.levels:
                word, bit = rank >> 6, rank & 63
                level[word] |= 1 << bit
                rank = word

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank and its positions in ascending order, or None when empty."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            if not word:
                return None
            rank = rank << 6 | ((word & -word).bit_length() - 1)
        held, at = self.buckets.pop(rank), rank
        for level in self.levels:
            at, bit = at >> 6, at & 63
            level[at] &= ~(1 << bit)
            if level[at]:
                break
        return rank, held[0] if len(held) == 1 else np.unique(np.concatenate(held))


class Vocabulary:
    """Token bytes and merge ranks read from a rank file (one ``base64 rank`` line per token)."""

    def __init__(self, lines: list[bytes]):
        self.ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}
        self.size = max(self.ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        left, right, merged = [], [], []
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                a, b = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a)
                    right.append(b)
                    merged.append(rank)
        a, b, r = (np.array(x, np.int64) for x in (left, right, merged))
        self._store_pairs(a << 32 | b, r)
        # Tokens that can take part in a merge of lower rank than their own.
        lowest = np.full(self.size, NEVER, np.int64)
        np.minimum.at(lowest, a, r)
        np.minimum.at(lowest, b, r)
        self.waits = lowest < np.arange(self.size)

    def _store_pairs(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Hash tables for ``ranks_of``: a pair stands in the first one with a free place for it."""
        self.tables = []
        self.shift = np.uint64(64 - max(4, (4 * len(keys)).bit_length()))
        while len(keys):
            at = self._slots(keys)
            table = np.full(1 << 64 - int(self.shift), -1)
            value = np.full(len(table), NEVER)
            table[at], value[at] = keys, ranks
            stored = table[at] == keys
            self.tables.append((table, value))
            keys, ranks = keys[~stored], ranks[~stored]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of tokens, NEVER where they do not merge."""
        keys = left << 32 | right
        at = self._slots(keys)
        out = np.full(len(keys), NEVER)
        for table, value in self.tables:
            np.copyto(out, value[at], where=table[at] == keys)
        return out

    def _until_lower(self, lowest, at, token, before, after, word) -> tuple[np.ndarray, np.ndarray]:
        """Split the places into those that merge now and those that wait.

        Places of a word merge from the left until one makes a pair of lower rank,
        which has to merge before the places that follow.
        """
        merged = np.full(len(at), lowest)
        left, right = before[at], after[after[at]]
        beside = np.append(False, after[after[at[:-1]]] == at[1:])
        lower = self.ranks_of(merged, token[right]) < lowest
        lower |= self.ranks_of(np.where(beside, lowest, token[left]), merged) < lowest
        if not lower.any():
            return at, at[:0]
        seen = np.cumsum(lower) - lower
        first = np.append(True, word[at[1:]] != word[at[:-1]])
        base = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
        waits = seen > seen[base]
        return at[~waits], at[waits]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each word."""
        data = np.frombuffer(b"".join(words), np.uint8)
        n = len(data)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        token = np.append(self.byte_ids[data], NEVER)  # position n stands for "no token"
        after = np.arange(1, n + 2)
        before = np.arange(-1, n)
        filled = np.diff(ends, prepend=0) > 0
        after[ends[filled] - 1] = n
        before[np.append(0, ends[:-1])[filled]] = n
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        live = np.ones(n, bool)
        rank = np.full(n + 1, NEVER, np.int64)
        rank[:n] = self.ranks_of(token[:n], token[after[:n]])
        queue = RankQueue(self.size)
        at = np.flatnonzero(rank < NEVER)
        if len(at):
            queue.push(rank[at], at)
        while popped := queue.pop():
            lowest, at = popped
            at = at[rank[at] == lowest]  # the others are stale
            if len(at) > 1:
                # Of places that overlap, every second one from the left.
                joined = np.append(False, at[1:] == after[at[:-1]])
                if joined.any():
                    index = np.arange(len(at))
                    start = np.maximum.accumulate(np.where(joined, 0, index))
                    at = at[(index - start) & 1 == 0]
                if self.waits[lowest]:
                    at, rest = self._until_lower(lowest, at, token, before, after, word)
                    if len(rest):
                        queue.push(rank[rest], rest)
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            token[at] = lowest
            after[at] = following
            before[following] = at
            live[gone] = False
            rank[gone] = NEVER
            changed = np.concatenate([at, before[at]])
            changed = changed[changed < n]
            rank[changed] = new = self.ranks_of(token[changed], token[after[changed]])
            can = new < NEVER
            if can.any():
                queue.push(new[can], changed[can])
        packed = token[:n][live].astype("<u4").tobytes()
        counts = np.append(0, np.cumsum(live))[ends] * 4
        return [packed[a:b] for a, b in zip([0, *counts[:-1].tolist()], counts.tolist())]

    def encode(self, matches: list[str]) -> list[bytes]:
        """Packed ids of pattern matches; a match that is a token itself gets that token."""
        data = [m.encode() for m in matches]
        whole = [self.ranks.get(d) for d in data]
        merged = iter(self.merge([d for d, r in zip(data, whole) if r is None]))
        return [next(merged) if r is None else r.to_bytes(4, "little") for r in whole]

    def decode(self, packed: bytes) -> bytes:
        """The bytes that the packed ids stand for."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(packed, "<u4").tolist()])


@functools.lru_cache(maxsize=2)
def _encoder(path: str, changed: float) -> tuple[Vocabulary, PieceEncoder]:
    with open(path, "rb") as lines:
        vocabulary = Vocabulary(lines.readlines())
    return vocabulary, PieceEncoder(vocabulary.encode)


def _load(path: str) -> tuple[Vocabulary, PieceEncoder]:
    """The vocabulary at ``path``; a Python worker reads it once."""
    return _encoder(path, os.path.getmtime(path))


def encode(
    df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", keep: list[str] | None = None
) -> DataFrame:
    """Add the column ``ids``: the token ids of ``text`` as packed little-endian unsigned 32-bit integers.

    ``ranks_path`` names a rank file that every executor can open.  Null and empty
    texts give no ids (an empty binary).  Each match of the split pattern is encoded
    on its own; special tokens are ordinary text.  An input column called like
    ``ids`` is replaced; all others stay, or those that ``keep`` names.  Texts that follow each other
    in several copies are encoded once.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        distinct = texts.dictionary_encode(null_encoding="encode")
        packed = pa.array(_load(ranks_path)[1].encode_column(distinct.dictionary), pa.binary())
        return [packed.take(distinct.indices)]

    return add_columns(df, text, compute, [T.StructField(ids, T.BinaryType())], keep)


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the column ``out``: the bytes of the packed ``ids`` (null: no bytes)."""

    def compute(packed: pa.Array) -> list[pa.Array]:
        vocabulary = _load(ranks_path)[0]
        return [pa.array((vocabulary.decode(x.as_py() or b"") for x in packed), pa.binary())]

    return add_columns(df, ids, compute, [T.StructField(out, T.BinaryType())])


def default_ranks() -> str:
    """The 50k rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoding_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give the length and digests of both.

    One row per row of ``documents``: doc_id, n_tokens, ids_sha256 (of the packed
    ids), decoded_sha256 (of the decoded bytes, which are the text's UTF-8).
    """
    path = ranks_path or default_ranks()

    def digests(texts: pa.Array) -> list[pa.Array]:
        vocabulary, encoder = _load(path)
        rows = []
        for part in slices(texts):  # ids and decoded bytes of one slice at a time
            for ids in encoder.encode_column(pa.array(part, pa.string())):
                decoded = vocabulary.decode(ids)
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        counts, of_ids, of_bytes = zip(*rows) if rows else ((), (), ())
        return [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())]

    added = [T.StructField("n_tokens", T.LongType()), *(T.StructField(n, T.StringType()) for n in ("ids_sha256", "decoded_sha256"))]
    return add_columns(read_corpus(spark, data_dir, "documents"), "text", digests, added, keep=["doc_id"])
