"""The prefix trie against one built from whole conversations in plain Python."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripstar.llm import conversation_trie
from tripstar.llm.conversation_trie import prefix_trie, turn_key

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(sequences):
    """The expected rows; ``sequences`` maps each conversation to its (role, text) turns."""
    members = defaultdict(list)
    for c in sorted(sequences):
        for depth in range(len(sequences[c]) + 1):
            members[tuple(sequences[c][:depth])].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, held in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(held) - 1) * len(node[-1][1]) if node else 0
    rows = []
    for node, held in members.items():
        ends = ",".join(str(c) for c in held if len(sequences[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((held[0], len(node), parent, len(held), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(trie):
    return sorted((tuple(r) for r in trie.select(*COLUMNS).collect()), key=str)


@pytest.mark.parametrize("conversations, turns", [(4_096, 200_000), (5, 200_000), (4_096, 7)])
def test_equals_a_plain_trie(spark, monkeypatch, conversations, turns):
    """Made-up conversations, a third of them equal, one very long, some without turns."""
    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", conversations)
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", turns)
    rng = random.Random(8)
    sequences = {c: [(rng.choice("ab"), rng.choice(["x", "yy", "", "ü€"])) for _ in range(rng.randint(0, 5))] for c in range(0, 300, 3)}
    sequences |= {c: [("a", "x"), ("b", "yy"), ("a", "x")] for c in range(1, 300, 3)}
    sequences |= {1_000: [("a", "x")] * 700, 1_001: [("a", "x")] * 700, 2_000: []}
    rows = [(c, i, r, t, len(t)) for c, s in sequences.items() for i, (r, t) in enumerate(s)]
    rows += [(c, None, None, None, None) for c, s in sequences.items() if not s] + [(None, 0, "a", "x", 1)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, place long, role string, text string, chars int")
    turns = turns.withColumn("key", F.when(F.col("chars").isNotNull(), turn_key(F.col("role"), F.col("text"))))
    assert rows_of(prefix_trie(turns)) == plain_trie(sequences)
    assert prefix_trie(turns.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_conversations_begin_like_their_family(spark, request, folder):
    folder = request.getfixturevalue(folder)
    own = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/conversations.parquet").collect():
        own[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    turns = {c: [(role, text) for *_, role, text in sorted(rows)] for c, rows in own.items()}
    sequences = {}
    for c in turns:
        shared = zlib.crc32(str(c).encode()) % 6
        sequences[c] = turns.get(c - c % 100, [])[:shared] + turns[c][shared:]
    assert rows_of(conversation_trie.conversation_prefixes(spark, folder)) == plain_trie(sequences)
