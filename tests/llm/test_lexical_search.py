"""Ranked search against a plain scorer of all documents."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripstar.llm import lexical_search
from tripstar.llm.terms import term_hashes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, items, k):
    """All documents scored one by one."""
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    held, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    frequency = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in set(items):
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * held // max(total, 1)
            weight = {w: math.floor(1000 * math.log((2 * held + 2) / (2 * frequency[w] + 1))) for w in set(terms(text)) if c[w]}
            score = sum(v * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, v in weight.items())
            scores += [(-score, doc)] * (score > 0)
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def corpus(rng, n):
    """Made-up texts whose words follow a steep distribution, and odd rows with ties."""
    word = lambda: "w" + str(int(rng.paretovariate(0.7)) % 400)
    texts = [" ".join(word() for _ in range(rng.choice([1, 5, 40, 300]))) for _ in range(n)]
    odd = [None, "", "?!", "Straße ÉÉ 東京 Ab9", "straße éé", "a" * 1000, "a" * 1000, "w1 w2", "w1 w2", "X-Y_z@q"]
    return list(enumerate(texts + odd)) + [(None, "w1 w2 w3"), (3, "w1 w9")]


@pytest.mark.parametrize("shard_chars", [400, 4_000_000])
def test_equals_a_plain_scorer(spark, tmp_path, monkeypatch, shard_chars):
    monkeypatch.setattr(lexical_search, "SHARD_CHARS", shard_chars)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 7)
    rng = random.Random(2)
    docs = corpus(rng, 300)
    items = [(i, t) for i, (_, t) in enumerate(rng.sample(docs[:300], 15))] + [
        (50, "w1"), (51, "w1 W1 w2!"), (52, None), (53, "unknownterm"), (54, "ab9 STRASSE straße"), (None, "w3 w5"), (50, "w7"), (50, "w1"), (55, "a" * 1000),
    ]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    lexical_search.write_index(frame, str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    found = lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"), k=4)
    assert sorted(map(tuple, found.collect()), key=str) == ranked(docs, items, 4)


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    lexical_search.write_index(docs, str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(index, items).count() == 0
    assert lexical_search.search(index, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert lexical_search.search(index, items.limit(0)).count() == 0


def test_terms_do_not_depend_on_where_blocks_end():
    rng = random.Random(4)
    texts = [" ".join("é" * rng.randint(1, 9) + str(rng.randint(0, 99)) for _ in range(200)) for _ in range(5)] + ["", "b" * 3000, "x" * 300]
    words = [(i, w) for i, t in enumerate(texts) for w in terms(t)]
    of, hashes = term_hashes(texts)
    assert of.tolist() == [i for i, _ in words]
    names = {}
    assert all(names.setdefault(h, w) == w for h, (_, w) in zip(hashes.tolist(), words)) and len(names) == len({w for _, w in words})


def test_benchmark_hits(spark, sf0001):
    rows = [spark.read.parquet(f"{sf0001}/{t}.parquet").select(c, "text").collect() for t, c in (("documents", "doc_id"), ("benchmark", "item_id"))]
    docs, items = ([tuple(r) for r in table] for table in rows)
    assert sorted(map(tuple, lexical_search.benchmark_hits(spark, sf0001).collect()), key=str) == ranked(docs, items, 10)


def test_every_large_shard_may_close_a_row_group(spark, scratch, monkeypatch):
    text = " ".join(map(str, range(600_000)))  # fills a shard
    docs = spark.createDataFrame([(1,), (2,), (3,)], "doc_id long").coalesce(1).withColumn("text", F.lit(text))
    monkeypatch.setitem(lexical_search.INDEX_OPTIONS, "parquet.block.size", str(1 << 20))
    lexical_search.write_index(docs, scratch + "/index")
    files = [pq.ParquetFile(path).metadata for path in Path(scratch, "index").glob("*.parquet")]
    assert sum(f.num_rows for f in files) == sum(f.num_row_groups for f in files) == 3
