"""Ranked lexical search over an inverted index, with MaxScore and pair bounds.

The index is a table of shards.  A shard holds some documents: their ids and lengths, and
for every term the documents that hold it and how often.  A search reads the shards in
parallel; every task keeps the best documents of each query so far, and only these leave it.

Within a shard the terms of a query are taken in pairs.  Before any query is evaluated,
the documents that hold both terms of a pair are intersected, and the largest joint impact
is stored.  No document gets more from the pair than that, or than the larger of the two
terms' own maxima, which is less than both maxima together.  Pairs whose bounds together
stay below the score of the query's last place so far cannot bring in a document: only
documents found by the other pairs are scored, and each is dropped as soon as the bounds
of what is left can no longer lift it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.tables import read_corpus, ship_package, slices
from tripstar.llm.terms import term_hashes
from tripstar.session import run_dir

#: Characters of text in a shard of the index.
SHARD_CHARS = 4_000_000
#: Shards have megabytes each, so the writer looks at its buffers after every one, not after a hundred, and
#: closes row groups early; a reader holds one row group at a time.
INDEX_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.block.size.row.check.min": "1",
    "parquet.block.size.row.check.max": "1",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
#: Queries that are answered in one pass over the index.
QUERY_BLOCK = 1_000
#: Share of a document's length in its score, in percent, and the saturation of repeated terms.
LENGTH_SHARE, SATURATION = 90, 8

INDEX_SCHEMA = (
    "held long, total long, doc_ids array<long>, lengths array<long>, "
    "terms array<long>, ends array<int>, docs array<int>, counts array<int>"
)


def _shard(doc_ids: np.ndarray, texts: list[str]) -> pa.RecordBatch:
    """The index row of some documents."""
    text, term = term_hashes(texts)
    terms, number = np.unique(term.view(np.int64), return_inverse=True)
    postings, counts = np.unique(number * len(texts) + text, return_counts=True)
    lengths = np.bincount(text, minlength=len(texts))
    ends = np.searchsorted(postings, np.arange(1, len(terms) + 1) * len(texts))
    row = {
        "held": pa.array([int((lengths > 0).sum())], pa.int64()),
        "total": pa.array([len(text)], pa.int64()),
    }
    lists = (
        ("doc_ids", doc_ids, pa.int64()), ("lengths", lengths, pa.int64()), ("terms", terms, pa.int64()),
        ("ends", ends, pa.int32()), ("docs", postings % len(texts), pa.int32()), ("counts", counts, pa.int32()),
    )
    for name, values, kind in lists:
        row[name] = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
    return pa.RecordBatch.from_arrays(list(row.values()), names=list(row))


def write_index(docs: DataFrame, path: str, text: str = "text", doc_id: str = "doc_id") -> None:
    """Index the whole ``text`` of all documents and write the shards to the new folder ``path``.

    Null and empty texts have no terms.  A row without ``doc_id`` could not be named in a
    result and is left out.  Rows that share an id are documents of their own.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, start = batch.column(0).to_numpy(), 0
            for part in slices(batch.column(1), SHARD_CHARS):
                yield _shard(ids[start : start + len(part)], part)
                start += len(part)

    ship_package(docs.sparkSession)
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    rows.where("doc_id is not null").mapInArrow(index, INDEX_SCHEMA).write.options(**INDEX_OPTIONS).parquet(path)


@dataclass
class Queries:
    """A block of queries: for each its distinct terms, common ones first, as places in ``terms``."""

    ids: list[int | None]
    terms: np.ndarray
    weights: np.ndarray
    of: list[np.ndarray]
    held: int
    total: int

    def pairs(self) -> list[list[tuple[int, int]]]:
        """Each query's terms two by two; the last one of an odd number pairs with itself."""
        return [list(zip(t[::2].tolist(), [*t[1::2].tolist(), *t[-1:].tolist()][: (len(t) + 1) // 2])) for t in self.of]


def _query_terms(index: DataFrame, ids: list[int | None], texts: list[str]) -> Queries:
    """The block's terms with their weights, from the number of documents that hold each."""
    text, term = term_hashes(texts)
    terms = np.unique(term.view(np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms), np.int64)
        for batch in batches:
            for held, ends in zip(batch.column(0), batch.column(1)):
                held, sizes = held.values.to_numpy(), np.diff(ends.values.to_numpy(), prepend=0)
                at = np.searchsorted(held, terms)
                there = at < len(held)
                there[there] = held[at[there]] == terms[there]
                found[there] += sizes[at[there]]
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(found[some])], names=["term", "n"])

    totals = index.agg(F.sum("held").alias("held"), F.sum("total").alias("total")).first()
    held, total = totals["held"] or 0, totals["total"] or 0
    frequency = np.zeros(len(terms), np.int64)
    # At most one row for each term of the block.
    for row in index.select("terms", "ends").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        frequency[row["term"]] = row["n"]
    weights = np.array([math.floor(1000 * math.log((2 * held + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
    own = [np.searchsorted(terms, np.unique(term[text == i].view(np.int64))) for i in range(len(texts))]
    own = [t[(frequency[t] > 0) & (weights[t] > 0)] for t in own]
    return Queries(ids, terms, weights, [t[np.lexsort((t, weights[t]))] for t in own], held, total)


class Shard:
    """One shard's postings of the terms asked for, with their impacts and the pairs' bounds."""

    def __init__(self, queries: Queries, doc_ids, lengths, terms, ends, docs, counts):
        self.doc_ids = doc_ids
        at = np.minimum(np.searchsorted(terms, queries.terms), len(terms) - 1)
        there = np.flatnonzero(terms[at] == queries.terms)
        base = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * queries.held // max(queries.total, 1)
        self.docs: dict[int, np.ndarray] = {}
        self.impacts: dict[int, np.ndarray] = {}
        self.most: dict[int, int] = {}
        for term, place in zip(there.tolist(), at[there].tolist()):
            span = slice(ends[place - 1] if place else 0, ends[place])
            held, often = docs[span], counts[span].astype(np.int64)
            gain = queries.weights[term] * (1_000_000_000 * often // (1000 * often + SATURATION * base[held]))
            self.docs[term], self.impacts[term], self.most[term] = held, gain, int(gain.max())
        self._bounds: dict[tuple[int, int], int] = {}

    def intersect(self, pairs: set[tuple[int, int]]) -> None:
        """Store for each pair the most that it can add to a document's score."""
        dense, last = np.zeros(len(self.doc_ids), np.int64), None
        for a, b in sorted(pairs):
            most = max(self.most.get(a, 0), self.most.get(b, 0))
            if a != b and a in self.most and b in self.most:
                if last != a:
                    if last is not None:
                        dense[self.docs[last]] = 0
                    dense[self.docs[a]], last = self.impacts[a], a
                first = dense[self.docs[b]]
                most = max(most, int(np.where(first > 0, first + self.impacts[b], 0).max()))
            self._bounds[a, b] = most

    def best(self, pairs: list[tuple[int, int]], least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that may be among the query's ``k`` best, given the score ``least`` to reach."""
        pairs = sorted((p for p in pairs if self._bounds[p]), key=self._bounds.__getitem__)
        below = np.cumsum([0, *(self._bounds[p] for p in pairs)]).tolist()  # what the pairs before each can add
        score, first = np.zeros(len(self.doc_ids), np.int64), len(pairs)
        while first and below[first] >= least:
            first -= 1
            for term in {*pairs[first]} & self.docs.keys():
                score[self.docs[term]] += self.impacts[term]
        found = np.flatnonzero(score)
        score = score[found]
        for i in range(first - 1, -1, -1):
            if len(found) > k:
                least = max(least, int(np.partition(score, -k)[-k]))
            can = score + below[i + 1] >= least
            found, score = found[can], score[can]
            if not len(found):
                break
            for term in {*pairs[i]} & self.docs.keys():
                docs = self.docs[term]
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                score += np.where(docs[at] == found, self.impacts[term][at], 0)
        return self.doc_ids[found], score


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0, equal ones by ascending id."""
    if len(scores) > k:
        able = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[able], scores[able]
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return ids[order], scores[order]


def _answer(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(query, item_id, doc_id, score): every task's best documents for each query."""
    pairs = queries.pairs()
    distinct = {p for ps in pairs for p in ps}

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.int64)
        best = [(nothing, nothing) for _ in pairs]
        for batch in batches:
            for row in zip(*batch.columns):
                lists = [x.values.to_numpy() for x in row]
                if not len(lists[2]):
                    continue
                shard = Shard(queries, *lists)
                shard.intersect(distinct)
                for i, own in enumerate(pairs):
                    ids, scores = best[i]
                    more = shard.best(own, int(scores[-1]) if len(scores) == k else 1, k)
                    if len(more[0]):
                        best[i] = _top(np.append(ids, more[0]), np.append(scores, more[1]), k)
        sizes = [len(b[0]) for b in best]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(best)), sizes), pa.int64()),
                pa.array([queries.ids[i] for i, n in enumerate(sizes) for _ in range(n)], pa.int64()),
                pa.array(np.concatenate([nothing, *(b[0] for b in best)]), pa.int64()),
                pa.array(np.concatenate([nothing, *(b[1] for b in best)]), pa.int64()),
            ],
            names=["query", "item_id", "doc_id", "score"],
        )

    columns = ("doc_ids", "lengths", "terms", "ends", "docs", "counts")
    return index.select(*columns).mapInArrow(answer, "query long, item_id long, doc_id long, score long")


def search(index: DataFrame, items: DataFrame, k: int = 10, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    ``index`` is the table that :func:`write_index` wrote.  An item's score for a document sums, over
    the item's distinct terms, the term's weight (rare terms weigh more) times a saturated,
    length-normalised count; all arithmetic is on integers, so results do not depend on
    order.  Equal scores are ranked by ascending doc_id, documents with score 0 are left out.
    Items without terms have no rows; repeated rows of ``items`` count once, and items that share an
    id but not a text are ranked one by one.
    """
    rows = items.select(F.col(f"`{item_id}`").cast("long").alias("item_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    ship_package(index.sparkSession)
    waiting = rows.distinct().toLocalIterator()
    blocks = iter(lambda: list(islice(waiting, QUERY_BLOCK)), [])
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")

    def ranked(block: list[Row]) -> DataFrame:
        queries = _query_terms(index, [r["item_id"] for r in block], [r["text"] for r in block])
        found = _answer(index, queries, k).withColumn("rank", F.row_number().over(order))
        return found.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")

    return reduce(DataFrame.union, [ranked(b) for b in blocks] or [ranked([])])


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest to each item of ``benchmark``: item_id, rank, doc_id, score.

    A benchmark item that stands in a document ranks it first, so the hits show which
    documents to look at for contamination.
    """
    path = run_dir(spark, "lexical_index")
    write_index(read_corpus(spark, data_dir, "documents"), path)
    return search(spark.read.parquet(path), read_corpus(spark, data_dir, "benchmark"))
