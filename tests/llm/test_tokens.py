"""BPE encoding and token files against the reference tokenizer libraries."""

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tripstar.llm import bpe, token_files
from tripstar.llm.pieces import SPLIT_PATTERN, WHITE
from tripstar.llm.word_table import WordTable

ODD = [
    None, "", " ", "  a", "a  b ", "a\n b", "it's  'll 'S don't", "aaaa" * 300, "日本語 テキスト 😀😀", "x　 y",
    "12 345 ½ ² x", "\r\n a", "<|endoftext|>", "a" * 5000 + " " * 100 + "b", "same row", "same row",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe._load(bpe.default_ranks())


def test_encodes_like_the_library_and_decodes_back(vocabulary):
    words, encoder = vocabulary
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=words.ranks, special_tokens={})
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(" ab'\nthe ining1é! ") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["".join(rng.choice("etaoinshrdlu") for _ in range(300)) for _ in range(200)]
    for text, ids in zip(texts, encoder.encode_column(pa.array(texts, pa.string())), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert words.decode(ids).decode() == (text or "")


def test_encode_keeps_other_columns_and_takes_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "y")], "doc_id long, text string, TOKEN_IDS string")
    encoded = bpe.encode(docs, bpe.default_ranks())
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    assert [bytes(r.token_ids) for r in encoded.orderBy("doc_id").collect()][1] == b""
    assert bpe.decode(encoded.limit(0), bpe.default_ranks()).count() == 0


def test_word_table_gives_the_ids_of_the_library_and_encodes_a_word_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rng = random.Random(2)
    signs = [*" \n  ab'sé,1à日😀", *WHITE]
    texts = ODD + ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(4000)]
    texts += ["".join(rng.choices("ab cd.\n", k=300)) for _ in range(100)] + ["a,1 " * 9, "日本。x" * 5000]
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    seen = []

    def encode(words):
        seen.extend(words.to_pylist())
        return token_files._encoder(path)._encode(words)

    for size in (1 << 30, 1000):  # with all words remembered, and with hardly any
        table = WordTable(encode, size)
        for begin in (0, 7, 2000, 0):
            part = pa.array(texts, pa.string()).slice(begin, 2500)
            ids, ends = table.encode_column(part)
            assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == expected[begin : begin + 2500]
        assert (len(seen) == len(set(seen))) == (size > 1000)
    assert [x.tolist() for x in table.encode_column(pa.array([], pa.string()))] == [[], [0]]


def test_token_files_hold_all_documents_in_order(spark, tmp_path):
    texts = list(enumerate(ODD)) + [(None, "no id"), (3, "again 3")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    token_files.write_token_files(docs, str(tmp_path / "ids"), path)
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    expected = sorted((i if i is not None else -1, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in texts)
    assert sorted((r.doc_id if r.doc_id is not None else -1, list(r.token_ids)) for r in rows) == expected
    assert [r.doc_id for r in rows] == sorted((i for i, _ in texts), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.token_ids) for r in rows[:-1])]).tolist()


def test_digests_of_a_table_equal_the_libraries(spark, sf0001):
    docs = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    ids = [np.array([*library.encode(t, add_special_tokens=False).ids, token_files.END_ID], "<u4") for _, t in docs]
    starts = np.cumsum([0, *(len(x) for x in ids[:-1])]).tolist()
    expected = [(i, start, len(x), zlib.crc32(x.tobytes())) for (i, _), start, x in zip(docs, starts, ids)]
    assert sorted(map(tuple, token_files.token_file_digests(spark, sf0001).collect())) == expected
    expected = [(i, len(x) - 1, sha256(x[:-1].tobytes()).hexdigest(), sha256(t.encode()).hexdigest()) for (i, t), x in zip(docs, ids)]
    assert sorted(map(tuple, bpe.encoding_digests(spark, sf0001).collect())) == expected
