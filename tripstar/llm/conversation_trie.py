"""Prefix trie of conversations from vertical bitmaps.

A node of the trie is a sequence of first turns that some conversations share.  The
conversations are dealt by id into shards.  A shard has one bit for each of its
conversations and, for every (position, turn), the bitset of those with that turn there.
Going down from the root, a node's bitset is intersected with the bitsets of the next
position: each result that is not empty is a child, its bit count the conversations in it,
and the conversations that have no further turn are the node's ends.

Nodes of different shards with the same turns are then put together.  Each node belongs to
the shard that holds its smallest conversation.  That shard also holds every node above it, so
sums over whole subtrees are sums over the shards in which each counts only its own nodes.
No step goes level by level, and no task holds more than one shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.tables import read_corpus, ship_package
from tripstar.llm.words import mixed
from tripstar.session import materialize

#: Most conversations in a shard, and turns after which a shard takes no further one.
SHARD_CONVERSATIONS, SHARD_TURNS = 4_096, 200_000
#: Conversations that share their beginning in the job over the table ``conversations``.
FAMILY = 100

_STEP = np.uint64(0x9E3779B97F4A7C15)

NODE_SCHEMA = (
    "shard long, node int, parent int, size int, key_a long, key_b long, "
    "depth long, chars long, first long, n long, ends string"
)


def turn_key(role: Column, text: Column) -> Column:
    """A digest that tells turns apart by role and text; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))


def _walk(turn: np.ndarray, counts: np.ndarray) -> tuple[list[int], list[int], list[int], list[int], list[int], list[int]]:
    """The trie of one shard in preorder: parent, depth, first conversation, bit count and ends of each node, and subtree sizes.

    ``turn`` numbers the turns of all conversations, one after the other, ``counts`` of them each.
    """
    begins = (np.cumsum(counts) - counts).tolist()
    lengths, turns = counts.tolist(), turn.tolist()
    postings: dict[tuple[int, int], int] = {}
    ended: dict[int, int] = {}
    for c, (begin, length) in enumerate(zip(begins, lengths)):
        bit = 1 << c
        for position in range(length):
            at = position, turns[begin + position]
            postings[at] = postings.get(at, 0) | bit
        ended[length] = ended.get(length, 0) | bit
    parents, depths, firsts, sizes, ends, subtree = [], [], [], [], [], []
    below = [(-1, 0, (1 << len(lengths)) - 1)]
    while below:
        parent, depth, members = below.pop()
        node, lowest = len(parents), (members & -members).bit_length() - 1
        own = members & ended.get(depth, 0)
        for column, value in zip((parents, depths, firsts, sizes, ends), (parent, depth, lowest, members.bit_count(), own)):
            column.append(value)
        rest = members & ~own
        while rest:
            c = (rest & -rest).bit_length() - 1
            child = rest & postings[depth, turns[begins[c] + depth]]
            below.append((node, depth + 1, child))
            rest &= ~child
    subtree = [1] * len(parents)
    for node in range(len(parents) - 1, 0, -1):
        subtree[parents[node]] += subtree[node]
    return parents, depths, firsts, sizes, ends, subtree


def _names(bits: int, ids: list[int]) -> str | None:
    """The ids whose bits are set, in order and joined by commas."""
    if not bits:
        return None
    if bits & (bits - 1) == 0:
        return str(ids[bits.bit_length() - 1])
    packed = np.frombuffer(bits.to_bytes((len(ids) + 7) // 8, "little"), np.uint8)
    return ",".join([str(ids[i]) for i in np.flatnonzero(np.unpackbits(packed, bitorder="little")).tolist()])


def _shard(conversation: np.ndarray, turn: np.ndarray, chars: np.ndarray) -> pa.RecordBatch:
    """The nodes of one shard.  ``turn`` has two 64-bit halves of each turn's key; both are 0 where there is no turn."""
    begins = np.flatnonzero(np.append(True, conversation[1:] != conversation[:-1]))
    ids = conversation[begins]
    real = chars >= 0
    counts = np.add.reduceat(real.astype(np.int64), begins)
    halves, chars = turn[real], chars[real]
    owner = np.repeat(np.arange(len(ids)), counts)
    starts = np.cumsum(counts) - counts
    place = np.arange(len(halves)) - starts[owner]
    # A node's key is the sum of its turns' keys, each mixed with its position.
    mixes = mixed(halves + (place + 1).astype(np.uint64)[:, None] * _STEP)
    sums = np.vstack([np.zeros((1, 2), np.uint64), np.cumsum(mixes, axis=0, dtype=np.uint64)])
    number = np.unique(mixes[:, 0], return_inverse=True)[1]
    parents, depths, firsts, sizes, ends, subtree = _walk(number, counts)
    depth, first = np.array(depths), np.array(firsts)
    keys = sums[starts[first] + depth] - sums[starts[first]]
    last = np.append(chars, 0)[np.where(depth > 0, starts[first] + depth - 1, -1)]
    names = ids.tolist()
    columns = (
        (np.full(len(depth), ids[0]), pa.int64()), (np.arange(len(depth)), pa.int32()), (parents, pa.int32()), (subtree, pa.int32()),
        (keys[:, 0].view(np.int64), pa.int64()), (np.ascontiguousarray(keys[:, 1]).view(np.int64), pa.int64()),
        (depth, pa.int64()), (last, pa.int64()), (ids[first], pa.int64()), (sizes, pa.int64()), ([_names(e, names) for e in ends], pa.string()),
    )
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns], names=[c.split()[0] for c in NODE_SCHEMA.split(", ")])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows (conv_id, key, chars), ordered by conversation and turn, into shards of whole conversations."""
    held: list[tuple[np.ndarray, ...]] = []

    def cut(rows: list[tuple[np.ndarray, ...]], whole: bool) -> tuple[list[pa.RecordBatch], list[tuple[np.ndarray, ...]]]:
        ids, turn, chars = (np.concatenate(x) for x in zip(*rows))
        begins = np.append(np.flatnonzero(np.append(True, ids[1:] != ids[:-1])), len(ids))
        made, at = [], 0
        while at < len(begins) - 1:
            to = min(at + SHARD_CONVERSATIONS, max(at + 1, int(np.searchsorted(begins, begins[at] + SHARD_TURNS))))
            if to >= len(begins) - 1:
                if not whole:  # the last conversation may go on in the next batch
                    break
                to = len(begins) - 1
            span = slice(begins[at], begins[to])
            made.append(_shard(ids[span], turn[span], chars[span]))
            at = to
        rest = slice(begins[at], None)
        return made, [(ids[rest], turn[rest], chars[rest])] if at < len(begins) - 1 else []

    waiting = 0
    for batch in batches:
        key = np.frombuffer(b"".join(batch.column(1).fill_null(bytes(16)).to_pylist()), np.uint64).reshape(-1, 2)
        held.append((batch.column(0).to_numpy(), key, batch.column(2).fill_null(-1).to_numpy()))
        waiting += batch.num_rows
        if waiting >= SHARD_TURNS:
            made, held = cut(held, False)
            waiting = sum(len(h[0]) for h in held) // 2  # wait for more before trying again
            yield from made
    if held and sum(len(h[0]) for h in held):
        yield from cut(held, True)[0]


def _subtree_sums(nodes: pa.Table) -> pa.Table:
    """A shard's share of each node's children, leaves and saved characters, and parents of the nodes it owns."""
    nodes = nodes.sort_by("node")
    node, parent, size, depth, chars, first, n, smallest = (
        nodes[c].to_numpy() for c in ("node", "parent", "size", "depth", "chars", "first", "n", "smallest")
    )
    own, inner = first == smallest, nodes["inner"].to_numpy(zero_copy_only=False)

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[node + size] - sums[node]

    children = np.bincount(parent[1:][own[1:]], minlength=len(node))
    above = smallest[np.maximum(parent, 0)]
    return pa.table(
        {
            "key_a": nodes["key_a"],
            "key_b": nodes["key_b"],
            "depth": depth,
            "smallest": smallest,
            "parent": pa.array(above, pa.int64(), mask=~own | (parent < 0)),
            "n": n,
            "children": pa.array(children, pa.int64()),
            "leaves": pa.array(below((own & ~inner).astype(np.int64)), pa.int64()),
            "saved": pa.array(below(chars * (n - own)), pa.int64()),
        }
    )


def _ends_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ends, whose parts follow each other in order of the shards."""
    last, digest = None, hashlib.sha256()

    def row(keys: list[tuple[int, int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*keys)], names=["key_a", "key_b", "ends_sha256"])

    for batch in batches:
        done = []
        for a, b, names in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
            if (a, b) == last:
                digest.update(b",")
            else:
                if last is not None:
                    done.append((*last, digest.hexdigest()))
                last, digest = (a, b), hashlib.sha256()
            digest.update(names.encode())
        if done:
            yield row(done)
    if last is not None:
        yield row([(*last, digest.hexdigest())])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """All nodes of the prefix trie of conversations.

    ``turns`` has a row for each turn: ``conv_id``, ``place`` (order within the conversation),
    ``key`` (see :func:`turn_key`) and ``chars`` (length of the text).  A row with null ``chars``
    is no turn and only says that the conversation exists, so that one without turns is known.
    Rows without ``conv_id`` belong to no conversation and are left out.  Places that tie are
    ordered by key.  Other columns are ignored.  A conversation has to fit in a task's memory, in about 100 bytes a turn.

    Result, one row a node, the root (depth 0) included unless there is no conversation:
    ``conv_id`` (smallest conversation of the node), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree), ``saved_tokens``
    (characters that need no second storing or computing: over the subtree, each node's text times its further
    conversations) and ``ends_sha256`` (digest of the ascending ids of conversations that end there).
    """
    ship_package(turns.sparkSession)
    rows = turns.where("conv_id is not null").select("conv_id", "place", "key", F.col("chars").cast("long").alias("chars"))
    ordered = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "place", "key")
    local = materialize(ordered.select("conv_id", "key", "chars").mapInArrow(_shards, NODE_SCHEMA), "trie_shards")

    whole = local.groupBy("key_a", "key_b").agg(F.min("first").alias("smallest"), F.max(F.col("size") > 1).alias("inner"))
    sums = (
        local.drop("ends")
        .join(whole, ["key_a", "key_b"])
        .groupBy("shard")
        .applyInArrow(
            _subtree_sums,
            "key_a long, key_b long, depth long, smallest long, parent long, n long, children long, leaves long, saved long",
        )
    )
    nodes = sums.groupBy("key_a", "key_b").agg(
        F.min("smallest").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.max("parent").alias("parent_conv_id"),
        F.sum("n").alias("n_convs"),
        F.sum("children").alias("n_children"),
        F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    ends = local.where("ends is not null").select("key_a", "key_b", "shard", "ends")
    digests = (
        ends.repartition("key_a", "key_b")
        .sortWithinPartitions("key_a", "key_b", "shard")
        .mapInArrow(_ends_digests, "key_a long, key_b long, ends_sha256 string")
    )
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (
        nodes.join(digests, ["key_a", "key_b"], "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
        .drop("key_a", "key_b")
    )


def with_family_beginnings(turns: DataFrame) -> DataFrame:
    """Let each conversation begin with the first turns of its family's first conversation.

    Families are blocks of 100 ids.  A conversation's own first turns, 0 to 5 of them by a
    checksum of its id, give way to as many of the family's first conversation (fewer where that
    is shorter or missing).  ``turns`` has ``conv_id``, ``place`` (from 1), ``key`` and ``chars``; the result
    is ready for :func:`prefix_trie`.
    """
    family = F.col("conv_id") - F.col("conv_id") % FAMILY
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6
    turn = F.struct("place", "key", "chars")
    own = turns.where((F.col("place") > shared) | (F.col("place") == 1)).select(
        "conv_id", "place", "key", F.when(F.col("place") > shared, F.col("chars")).alias("chars")
    )
    # At most five turns of each family, and one row for each conversation.
    heads = turns.where((F.col("conv_id") == family) & (F.col("place") <= 5)).groupBy("conv_id").agg(F.collect_list(turn).alias("head"))
    members = turns.where((F.col("place") == 1) & (shared > 0)).select("conv_id", family.alias("family"), shared.alias("shared"))
    taken = members.join(heads.withColumnRenamed("conv_id", "family"), "family").select("conv_id", "shared", F.explode("head").alias("t"))
    taken = taken.where(F.col("t.place") <= F.col("shared")).select("conv_id", (F.col("t.place") - 5).alias("place"), "t.key", "t.chars")
    return own.union(taken)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of ``conversations``, each begun like the first of its family.

    Turns are ordered by ``turn``, null first; equal ones by role, then by the beginning of the text and its digest.
    """
    rows = read_corpus(spark, data_dir, "conversations").where("conv_id is not null")
    keyed = rows.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.substring(F.coalesce("text", F.lit("")), 1, 32).alias("beginning"),
        turn_key(F.col("role"), F.col("text")).alias("key"),
        F.length(F.coalesce("text", F.lit(""))).alias("chars"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "beginning", "key")
    placed = materialize(keyed.select("conv_id", F.row_number().over(order).cast("long").alias("place"), "key", "chars"), "turns")
    return prefix_trie(with_family_beginnings(placed))
