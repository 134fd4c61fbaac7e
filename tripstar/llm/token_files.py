"""Token-id files: encoded documents as sorted ORC files.

Each file holds a range of document ids in ascending order.  Ids are integer lists,
which ORC stores with run-length encoding; row indexes and a Bloom filter on
``doc_id`` let a reader skip stripes, and stripes are read in parallel.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.pieces import SPLIT
from tripstar.llm.tables import read_corpus, ship_package, small_batches
from tripstar.llm.word_table import PLAIN_WORD, WordTable
from tripstar.session import run_dir

#: Token that ends every document.
END_ID = 2

#: Words that go to the tokenizer as one string, and strings that go in one call.
ROW_WORDS = 512
CALL_ROWS = 64

#: Characters of a word above which it goes to the tokenizer match by match.
LONG_WORD = 10_000

#: Bytes of text that are encoded at one time.
PART_BYTES = 16_000_000

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> WordTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    opens = np.zeros(tokenizer.get_vocab_size(), bool)  # tokens that begin with a space or line break
    for token, number in tokenizer.get_vocab().items():
        opens[number] = token.startswith(("\u0120", "\u010a"))

    def ids_of(strings: list[str]) -> pa.Array:
        ids, ends = [np.zeros(0, np.int32)], [0]
        for i in range(0, len(strings), CALL_ROWS):
            own = [x.ids for x in tokenizer.encode_batch_fast(strings[i : i + CALL_ROWS], add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(own), np.int32))
            ends += map(len, own)
        return pa.LargeListArray.from_arrays(pa.array(np.cumsum(ends)), pa.array(np.concatenate(ids)))

    def encode(words: pa.Array) -> pa.Array:
        # Plain words are handed over in rows; the white space before them tells them apart again.
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        rowed = words.filter(plain)
        ids = ids_of(["".join(rowed.slice(i, ROW_WORDS).to_pylist()) for i in range(0, len(rowed), ROW_WORDS)]).values
        begins = np.flatnonzero(opens[ids.to_numpy()])
        first = pa.LargeListArray.from_arrays(pa.array(np.append(begins, len(ids))), ids)

        cut = [SPLIT.findall(w) if len(w) > LONG_WORD else [w] for w in words.filter(pc.invert(plain)).to_pylist()]
        parts = pa.array(chain.from_iterable(cut), pa.large_string()).dictionary_encode()
        others = ids_of(parts.dictionary.to_pylist()).take(parts.indices)
        ends = others.offsets.to_numpy()[np.cumsum([0, *map(len, cut)])]
        rest = pa.LargeListArray.from_arrays(pa.array(ends), others.values)

        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([first, rest]).take(pa.array(np.argsort(order)))

    return WordTable(encode)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write them to the new folder ``path``.

    Columns of the files: ``doc_id``, ``token_ids`` (closed by ``end_id``), ``file_no``
    (files in order of their document ids), ``file_start`` and ``file_end`` (ids of the
    same file before the document, and up to its end).  Null and empty texts give only the end id.  Rows with the
    same doc_id stand together, ordered by a hash of their text; a null doc_id comes
    first.  Further columns of ``docs`` are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in (part for whole in batches for part in small_batches(whole, 1, PART_BYTES)):
            ids, ends = _encoder(tokenizer_path).encode_column(batch.column(1))
            ids = np.insert(ids, ends[1:], end_id)
            offsets = ends + np.arange(len(ends))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                    pa.array(start + offsets[:-1], pa.int64()),
                    pa.array(start + offsets[1:], pa.int64()),
                ],
                names=["doc_id", "token_ids", "file_start", "file_end"],
            )
            start += int(offsets[-1])

    ship_package(docs.sparkSession)
    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    (
        ordered.mapInArrow(encode, "doc_id long, token_ids array<int>, file_start long, file_end long")
        .withColumn("file_no", F.spark_partition_id())
        .write.options(**ORC_OPTIONS)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token-file folder with ``start``: how many ids stand before each in all files."""
    files = spark.read.orc(path)
    # One row per file: the ids of all files before it.
    last = files.groupBy("file_no").agg(F.max("file_end").alias("ids"))
    rows = last.orderBy("file_no").collect()
    before, starts = 0, []
    for row in rows:
        starts.append((row["file_no"], before))
        before += row["ids"]
    offsets = spark.createDataFrame(starts, "file_no int, before long")
    return files.join(F.broadcast(offsets), "file_no").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "token_ids"
    )


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token-id files, read them back and give each document's place and checksum.

    One row per row of ``documents``: doc_id, start, n_tokens (with the end id) and
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = run_dir(spark, "token_files")
    write_token_files(read_corpus(spark, data_dir, "documents"), path, tokenizer_path)

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ids, ends = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return read_token_files(spark, path).mapInArrow(
        checksum, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
