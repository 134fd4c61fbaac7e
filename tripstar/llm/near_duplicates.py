"""Near-duplicate documents by ProbMinHash.

Every distinct text gets a signature of its shingles of five words, weighted by how often
they occur: each shingle sends out marks at exponential times, the faster the heavier it
is, to random places of the signature, and a place keeps the first mark it gets.  Two
texts agree in a place with the probability that is their weighted similarity.  Texts
that agree in a whole band of places are compared by their shingles themselves.

That comparison looks at sets, so a text that repeats a shingle gets the bands of a second
signature too, in which every shingle weighs the same.  For all others both are equal.
Two similar sets thus meet however often each text repeats a passage.

In bands that very many texts share, each is compared with two of them only.  Texts that
stay apart there go through an exact search: of two similar shingle sets, the rarest
shingles of one and those of the other always have one in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.bands import across, band_members, candidate_pairs, unsettled
from tripstar.llm.groups import connected
from tripstar.llm.tables import add_columns, fresh_name, read_corpus, slices
from tripstar.llm.urls import in_filter
from tripstar.llm.words import counted, mixed, shingle_hashes
from tripstar.session import materialize

#: Similarity of shingle sets from which two texts are near duplicates.
SIMILARITY = 0.8
#: Bands and places in each: two sets of similarity 0.8 share a band with probability 0.9999.
BANDS, ROWS = 24, 5
#: Counters of the sketch that says how common a shingle is.
COUNTERS = 1 << 20
#: Parts of a set's outline, which says for each part whether the set has an odd number of its shingles.
PARTS = 512

_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """The ProbMinHash signature of each of ``texts`` texts, one row each; texts without words have zeros.

    ``text``, ``shingle`` and ``weight`` list the distinct shingles of all texts.

    A place holds the arrival time of its first mark (upper 32 bits) and the shingle that
    sent it (lower 32).  A shingle stops when its next mark comes later than every place
    of its text was filled.
    """
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    first = np.full(texts * size, none)
    time = np.zeros(len(text))
    source, number = shingle.copy(), np.zeros(1, np.uint64)
    while len(text):
        number = number + _STEP
        random = mixed(source + number)
        time = time - np.log(((random >> np.uint64(32)).astype(np.float64) + 0.5) / 2**32) / weight
        place = text * size + ((random & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        mark = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | source & np.uint64(0xFFFFFFFF)
        np.minimum.at(first, place, mark)
        last = (first.reshape(-1, size).max(axis=1) >> np.uint64(32)).astype(np.uint32)
        late = time.astype(np.float32).view(np.uint32) > last[text]
        if late.any():
            text, source, weight, time = (x[~late] for x in (text, source, weight, time))
    return np.where(first == none, 0, first & np.uint64(0xFFFFFFFF)).reshape(-1, size)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature; different bands never share keys on purpose."""
    rows = signature.reshape(len(signature), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP, rows.shape[:2])
    for i in range(ROWS):
        keys = mixed(keys * _STEP + rows[:, :, i])
    return keys.view(np.int64)


def _lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, kind))


def text_bands(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct band keys of all texts, in order, and how many each text has."""
    text, shingle, weight = counted(*shingle_hashes(texts))
    keys = band_keys(signatures(text, shingle, weight, len(texts)))
    repeating = np.unique(text[weight > 1])
    inside = np.isin(text, repeating)
    alike = signatures(np.searchsorted(repeating, text[inside]), shingle[inside], np.ones(inside.sum()), len(repeating))
    second = band_keys(alike)
    new = second != keys[repeating]
    owner = np.append(np.repeat(np.arange(len(texts)), BANDS), np.repeat(repeating, new.sum(axis=1)))
    order = np.argsort(owner, kind="stable")
    return np.append(keys.ravel(), second[new])[order], np.bincount(owner, minlength=len(texts))


def _bands(texts: pa.Array) -> list[pa.Array]:
    values, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for part in slices(texts):
        keys, number = text_bands(part)
        values.append(keys)
        counts.append(number)
    return [_lists(np.concatenate(values), np.concatenate(counts), pa.int64())]


def _shingle_sets(texts: pa.Array) -> list[pa.Array]:
    values, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    for part in slices(texts):
        text, shingle, _ = counted(*shingle_hashes(part))
        values.append((shingle >> np.uint64(32)).astype(np.uint32).view(np.int32))
        counts.append(np.bincount(text, minlength=len(part)))
    return [_lists(np.concatenate(values), np.concatenate(counts), pa.int32())]


def paired_sets(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """(copy, held): the shingle sets of all texts in ``pairs`` (a, b); ``texts`` has ``copy`` and ``text``.

    Only texts in a pair are cut into shingles: a Bloom filter of fixed size finds them
    without moving the others.
    """
    wanted = pairs.select(F.col("a").alias("copy")).union(pairs.select("b")).distinct()
    sets = add_columns(
        in_filter(texts, F.col("copy"), wanted), "text", _shingle_sets, [T.StructField("held", T.ArrayType(T.IntegerType()))], keep=["copy"]
    ).dropDuplicates(["copy"])
    return materialize(sets, "shingle_sets")


def similar_pairs(sets: DataFrame, pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle ``sets`` reach ``similarity`` (intersection by union)."""
    joined = pairs.join(sets.select(F.col("copy").alias("a"), F.col("held").alias("held_a")), "a").join(
        sets.select(F.col("copy").alias("b"), F.col("held").alias("held_b")), "b"
    )
    both = F.size(F.array_intersect("held_a", "held_b"))
    union = F.size("held_a") + F.size("held_b") - both
    return joined.where(both >= F.lit(similarity) * union).select("a", "b")


def rarest_shingles(sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Replace ``held`` of each set by ``key``, one row for each of its rarest shingles, and its ``outline``.

    Two sets that reach ``similarity`` share at least one of these.  Rare means a low
    counter in a sketch of fixed size; any order common to all sets keeps the result whole.
    The outline holds the set's size and its parities, packed into longs.

    ``leads`` tells that few shingles of the set come before the key.  For the first shingle that two similar
    sets share, this holds for at least one of them: whatever comes before it is not shared.  Pages of one
    template that differ a little too much never lead, so they are not paired with each other.
    """
    slot = F.col("shingle").bitwiseAND(F.lit(COUNTERS - 1))
    counts = sets.select(F.explode("held").alias("shingle")).groupBy(slot.alias("slot")).count().toArrow()
    sketch = np.zeros(COUNTERS, np.int64)
    sketch[counts["slot"].to_numpy()] = counts["count"].to_numpy()

    def rarest(held: pa.Array) -> list[pa.Array]:
        values, sizes, outlines, leading = [np.empty(0, np.int32)], [], [np.empty(0, np.int64)], []
        for shingles in held:
            shingles = shingles.values.to_numpy()
            odd = np.bincount(shingles.view(np.uint32) >> 23, minlength=PARTS) & 1
            outlines += [np.array([len(shingles)]), np.packbits(odd.astype(np.uint8)).view(np.int64)]
            order = np.lexsort((shingles, sketch[shingles & (COUNTERS - 1)]))
            # All but as many as any similar set must share, and one more.
            values.append(shingles[order[: len(order) - int(np.ceil(similarity * len(order) - 1e-9)) + 1]])
            sizes.append(len(values[-1]))
            # Of n shingles, p before the key: with p before it in both sets, they share n - p of n + p at most.
            leading.append(int(len(shingles) * (1 - similarity) / (1 + similarity) + 1e-9) + 1)
        words = np.full(len(sizes), 1 + PARTS // 64)
        keys, outline = _lists(np.concatenate(values), np.array(sizes, np.int64), pa.int32()), _lists(np.concatenate(outlines), words, pa.int64())
        return [keys, outline, pa.array(leading, pa.int32())]

    kept = [c for c in sets.columns if c != "held"]
    added = [
        T.StructField("keys", T.ArrayType(T.IntegerType())), T.StructField("outline", T.ArrayType(T.LongType())), T.StructField("leading", T.IntegerType())
    ]
    keyed = add_columns(sets, "held", rarest, added, keep=kept).select(*kept, "outline", "leading", F.posexplode("keys").alias("place", "key"))
    return keyed.withColumn("leads", F.col("place") < F.col("leading")).drop("place", "leading")


def can_be_similar(x: Column, y: Column, similarity: float = SIMILARITY) -> Column:
    """Whether the outlines leave room for ``similarity``: sets differ in a shingle at least wherever parities do."""
    apart = sum((F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(1, 1 + PARTS // 64)), F.lit(0))
    return apart <= (1 - similarity) / (1 + similarity) * (x[0] + y[0]) + 1e-6


def linked_texts(texts: DataFrame, banded: DataFrame) -> DataFrame:
    """(item, root) of all texts that are similar to another; ``banded`` has their ``band`` keys."""
    members = band_members(banded)
    pairs = materialize(candidate_pairs(members), "candidate_pairs")
    sets = paired_sets(texts, pairs)
    roots = connected(similar_pairs(sets, pairs))
    left = unsettled(members, roots)
    if left.isEmpty():
        return roots
    further = materialize(across(rarest_shingles(left.join(sets, "copy")), "outline", can_be_similar, "leads"), "further_pairs")
    links = similar_pairs(sets, further)
    return connected(roots.select(F.col("item").alias("a"), F.col("root").alias("b")).union(links))


def duplicate_classes(df: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, copy, root, class_id, class_size) of every row: exact and near copies share a class.

    ``copy`` is the digest of the text.  ``root``, one of these digests, identifies the class;
    ``class_id`` is its smallest doc_id, which other classes can have too where ids repeat or are null.
    Null texts count as empty; empty texts are copies of each other.  A class joins
    everything that is linked, directly or through others.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    texts = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.unhex(F.md5(whole)).alias("copy"), whole.alias("text"))
    banded = add_columns(
        texts.where(F.trim("text") != ""), "text", _bands, [T.StructField("band", T.ArrayType(T.LongType()))], keep=["copy"]
    ).dropDuplicates(["copy"])
    roots = linked_texts(texts.select("copy", "text"), banded)
    rows = (
        texts.select("doc_id", "copy")
        .join(roots.withColumnRenamed("item", "copy"), "copy", "left")
        .withColumn("root", F.coalesce("root", "copy"))
    )
    rows = materialize(rows, "document_roots")
    classes = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(classes, "root").select("doc_id", "copy", "root", "class_id", "class_size")


def without_duplicates(df: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One document of each class of exact and near copies, the one with the smallest doc_id."""
    classes = duplicate_classes(df, text, doc_id)
    ids, copy, again = (fresh_name(df, n) for n in ("_kept_id", "_copy", "_again"))
    kept = (
        classes.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
        .groupBy("root")
        .agg(F.first("class_id").alias(ids), F.min("copy").alias(copy), F.count("*").alias(again))
        .drop("root")
    )
    whole = F.unhex(F.md5(F.coalesce(F.col(f"`{text}`"), F.lit(""))))
    rows = df.join(kept, F.col(f"`{doc_id}`").eqNullSafe(F.col(ids)) & (whole == F.col(copy)))
    # Rows that repeat a document id and its text need one more step.
    once = rows.where(F.col(again) == 1).unionByName(rows.where(F.col(again) > 1).dropDuplicates([copy]))
    return once.select(*(F.col(f"`{c}`") for c in df.columns))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of exact and near copies of every document.

    One row per row of ``documents``: doc_id, class_id (the smallest doc_id of the class)
    and class_size.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return duplicate_classes(docs).drop("copy", "root")
