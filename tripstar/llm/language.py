"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams (one to three characters, words
padded by a separator) in order of frequency.  A text gets the language whose profile
has the smallest out-of-place distance to the text's own profile: the sum, over its
n-grams, of how far their ranks lie apart, an n-gram the language lacks counting as
far as possible.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.tables import add_columns, read_corpus, ship_package, slices

#: N-grams in a profile; also the distance of an n-gram that a profile lacks.
PROFILE_SIZE = 300
#: About how many labelled documents of each language the profiles are learned from.
SAMPLE_DOCUMENTS = 2_000
UNKNOWN = "und"
#: The pipeline drops texts that resemble no known language at least this much.  Of more than
#: 10,000 labelled documents the lowest scored 0.37, short ones more.  Random letters and texts
#: in languages that were not learned scored 0.14 to 0.28, and 0.34 in Dutch, a near relative.
MIN_SCORE = 0.3


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of ``text`` (three code points packed into one number) and their counts."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.int64)
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]  # one separator between words
    pairs = codes[:-1] << 21 | codes[1:]
    triples = (pairs[:-1] << 21 | codes[2:])[codes[1:-1] != 0]
    return np.unique(np.concatenate([codes[codes != 0], pairs, triples]), return_counts=True)


def top_ngrams(text: str) -> np.ndarray:
    """The n-grams of the text's profile, most frequent first; ties in order of the n-gram."""
    ngrams, counts = count_ngrams(text)
    if len(ngrams) > PROFILE_SIZE:  # only those that can be in the profile need sorting
        least = np.partition(counts, -PROFILE_SIZE)[-PROFILE_SIZE]
        ngrams, counts = ngrams[counts >= least], counts[counts >= least]
    return ngrams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


class Profiles:
    """The profiles of all languages, ready to compare texts with."""

    def __init__(self, ranked: dict[str, list[int]]):
        self.languages = sorted(ranked)
        self.ngrams = np.unique(np.array([g for gs in ranked.values() for g in gs], np.int64))
        self.ranks = np.full((len(self.ngrams) + 1, len(self.languages)), -1)
        for column, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.ngrams, ranked[language]), column] = np.arange(len(ranked[language]))

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language and how near it is: 1 for equal profiles, 0 for nothing in common."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        own = top_ngrams(text)
        at = np.searchsorted(self.ngrams, own)
        at[self.ngrams[np.minimum(at, len(self.ngrams) - 1)] != own] = len(self.ngrams)
        ranks = self.ranks[at]
        apart = np.where(ranks < 0, PROFILE_SIZE, np.abs(ranks - np.arange(len(own))[:, None]))
        distance = apart.sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (PROFILE_SIZE * len(own))


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> Profiles:
    """Learn a profile of each language in ``lang`` from a sample of its documents.

    About SAMPLE_DOCUMENTS documents of each language are taken by a hash of their id (if
    there is such a column) and text, so the sample does not depend on partitions or order,
    and copies of a text are drawn one by one.  Rows without text or language are not used.  The profiles (PROFILE_SIZE n-grams a language) come to the
    driver.
    """
    drawn = F.xxhash64(*(c for c in (doc_id, text) if c in labelled.columns))
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), drawn.alias("drawn"))
    rows = rows.where("text != '' and lang is not null")
    counts = labelled.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("lang")).count().collect()
    spread = 1 << 30
    shares = {r["lang"]: min(spread, SAMPLE_DOCUMENTS * spread // r["count"]) for r in counts}
    if not shares:
        return Profiles({})
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
    sample = rows.where(F.pmod("drawn", F.lit(spread)) < share[F.col("lang")]).drop("drawn")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, start = batch.column(1).to_pylist(), 0
            for part in slices(batch.column(0)):
                of: dict[str, list[str]] = {}
                for language, t in zip(langs[start:], part):
                    of.setdefault(language, []).append(t)
                start += len(part)
                for language, texts in of.items():
                    ngrams, number = count_ngrams("\n".join(texts))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(ngrams), pa.string()), pa.array(ngrams), pa.array(number)],
                        names=["lang", "ngram", "n"],
                    )

    ship_package(labelled.sparkSession)
    ngrams = sample.mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = ngrams.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE_SIZE)
    ranked: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        ranked.setdefault(row["lang"], []).append(row["ngram"])
    return Profiles(ranked)


def add_language(df: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for the whole of each text.

    A text that is null, empty or without letters is ``und`` with score 0.  Equal
    distances go to the language first in alphabetical order.  Input columns called
    like the new ones are replaced; all others stay.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [profiles.predict(t) for part in slices(texts) for t in part]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return add_columns(
        df, text, compute, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a quarter of all, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from profiles learned on the documents not held out.

    One row per row of ``documents``: doc_id, held_out, lang_pred, score.
    """
    docs = read_corpus(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = add_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
