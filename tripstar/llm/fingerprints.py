"""Document fingerprints by SimHash.

Every shingle of five words votes, as often as it occurs, for or against each bit of a
64-bit fingerprint, so similar texts get fingerprints that differ in few bits.  To find
all fingerprints within a radius, each is cut into blocks; two that differ in at most
RADIUS bits agree in at least BLOCKS - RADIUS whole blocks, so a table for every choice
of that many blocks, keyed by their bits, brings them together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.bands import across, band_members, candidate_pairs, unsettled
from tripstar.llm.groups import connected
from tripstar.llm.tables import read_corpus, ship_package
from tripstar.llm.words import shingle_hashes
from tripstar.session import materialize

RADIUS = 3
BLOCKS = 5
BITS = 64

#: Characters of text that are fingerprinted together.
PART = 1_000_000


def fingerprints(texts: list[str]) -> np.ndarray:
    """The 64-bit fingerprint of each text; a text without words has fingerprint 0."""
    out, start = [np.empty(0, np.uint64)], 0
    while start < len(texts):
        end, held = start, 0
        while end < len(texts) and held < PART:
            held += len(texts[end])
            end += 1
        hashes, counts = shingle_hashes(texts[start:end])
        found = np.zeros(end - start, np.uint64)
        if len(hashes):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
            some = counts > 0
            votes = np.add.reduceat(bits, (np.cumsum(counts) - counts)[some], axis=0, dtype=np.int32)
            won = 2 * votes > counts[some, None]
            found[some] = np.packbits(won, axis=1).view(np.uint64).ravel()
        out.append(found)
        start = end
    return np.concatenate(out)


def likeness(a: Column, b: Column) -> Column:
    """The cosine that two fingerprints' distance stands for: 1 for equal ones, 0 from half of all bits on."""
    apart = F.bit_count(a.bitwiseXOR(b))
    return F.greatest(F.lit(0.0), F.cos(F.lit(np.pi / BITS) * apart)).cast("double")


def block_tables(value: Column, radius: int, blocks: int) -> Column:
    """The keys of a fingerprint in the tables for every choice of ``blocks - radius`` blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, blocks - radius)):
        mask = sum(chosen)
        mask -= (1 << BITS) if mask >= 1 << (BITS - 1) else 0
        keys.append(F.xxhash64(F.lit(number), value.bitwiseAND(F.lit(mask).cast("long"))))
    return F.array(*keys)


def fingerprint_families(prints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """(item, root) of the fingerprints with another one within ``radius`` bits; the root is the family's smallest.

    ``prints`` has one column of 64-bit fingerprints; null ones are left out.  A family joins
    all that are linked by such steps.  Where very many share a table entry and stay apart,
    they are searched again in tables of more and smaller blocks, whose entries few share.
    """
    value = F.col(prints.columns[0])

    def near(a: Column, b: Column) -> Column:
        return F.bit_count(a.bitwiseXOR(b)) <= radius

    distinct = prints.where(value.isNotNull()).distinct()
    members = band_members(distinct.select(value.alias("copy"), block_tables(value, radius, blocks).alias("band")))
    roots = connected(candidate_pairs(members).where(near(F.col("a"), F.col("b"))))
    left = unsettled(members, roots)
    if left.isEmpty():
        return roots
    finer = left.withColumn("key", F.explode(block_tables(F.col("copy"), radius, blocks + radius)))
    return connected(roots.select(F.col("item").alias("a"), F.col("root").alias("b")).union(across(finer, "copy", near)))


SCHEMA = "doc_id long, n_chars long, edited_sha256 string, own long, edited long, following long"


def _compare(ids: pa.Array, texts: list[str], following: list[str], own: np.ndarray, after: np.ndarray) -> list[pa.Array]:
    """The columns of SCHEMA; ``own`` and ``after`` are the fingerprints of the texts and the following ones."""
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following)]
    digests = [hashlib.sha256(e.encode()).hexdigest() for e in edited]
    prints = (pa.array(p.view(np.int64), pa.int64()) for p in (own, fingerprints(edited), after))
    return [ids, pa.array(map(len, texts), pa.int64()), pa.array(digests, pa.string()), *prints]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited form of it, whose last half comes from the next document.

    Documents are taken by descending doc_id, equal ids by a hash of the text, and the
    first follows the last.  Null texts count as empty.  Texts are moved once, into ranges
    of ids; only the first and last text of a range leave it.
    """
    ship_package(docs.sparkSession)
    digest = F.xxhash64("text")
    ordered = docs.select("doc_id", "text").repartitionByRange(F.desc("doc_id"), digest).sortWithinPartitions(F.desc("doc_id"), digest)

    names = [part.split()[0] for part in SCHEMA.split(", ")]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[pa.Array, str] | None = None
        first = ""
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            if last is None:
                first = texts[0]
            else:
                ids, texts = pa.concat_arrays([last[0], ids]), [last[1], *texts]
            last = (ids[-1:], texts[-1])
            prints = fingerprints(texts)
            done = _compare(ids[:-1], texts[:-1], texts[1:], prints[:-1], prints[1:])
            ends = [pa.nulls(len(texts) - 1, pa.string())] * 2
            yield pa.RecordBatch.from_arrays([*done, *ends], names=[*names, "head", "tail"])
        if last is not None:
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64())
            ends = [pa.array([first]), pa.array([last[1]])]
            yield pa.RecordBatch.from_arrays([last[0], *(pa.nulls(1, k) for k in kinds), *ends], names=[*names, "head", "tail"])

    walked = materialize(
        ordered.mapInArrow(walk, f"{SCHEMA}, head string, tail string").withColumn("part", F.spark_partition_id()), "fingerprints"
    )
    ends = walked.where("tail is not null").select("part", "doc_id", "head", "tail")
    parts = sorted(r["part"] for r in ends.select("part").collect())  # one number per range
    follows = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next int")
    heads = ends.select(F.col("part").alias("next"), F.col("head").alias("following"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, after = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            columns = _compare(batch.column(0), texts, after, fingerprints(texts), fingerprints(after))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    closed = ends.join(follows, "part").join(heads, "next").select("doc_id", "tail", "following").mapInArrow(close, SCHEMA)
    return walked.where("tail is null").drop("head", "tail", "part").unionByName(closed)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, how far half an edit moves them, and which lie close together.

    One row per row of ``documents``: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (both hexadecimal), near_edited and near_next (likeness to the
    edited text and to the next document), family (the smallest fingerprint linked to
    this one by steps of at most RADIUS bits).
    """
    compared = compare_with_next(read_corpus(spark, data_dir, "documents"))
    families = fingerprint_families(compared.select("own"))

    def shown(fingerprint: Column) -> Column:
        return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))

    return compared.join(families, compared["own"] == families["item"], "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        shown(F.col("own")).alias("fingerprint"),
        shown(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
        shown(F.coalesce("root", "own")).alias("family"),
    )
