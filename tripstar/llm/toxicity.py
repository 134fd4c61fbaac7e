"""Toxic spans and documents by a linear-chain conditional random field.

Every term of a text is tagged toxic or clean.  A term's own evidence comes from the term and
its beginnings, so that inflected forms count; the chain adds what its neighbours say.
Only documents are labelled, so tags to learn from are made first: in toxic documents the terms
with features that occur there far more often than in clean ones are toxic, all others
clean.  Forward-backward marginals then give each term's probability, from which come the
document's score and the places to look at.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.language import held_out
from tripstar.llm.tables import add_columns, read_corpus, slices
from tripstar.llm.terms import HEADS, Terms, term_blocks
from tripstar.llm.words import mixed

#: Documents of each label to learn from, and the longest one taken (in characters).
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 2_000, 20_000
#: Beginnings of a longer term that are features too, in bytes.
BEGINNINGS = range(3, 9)
#: Places for feature weights; features share them by hash.
FEATURES = 1 << 20
#: Log-likelihood ratio from which a feature counts as more frequent in toxic documents.
EVIDENCE = 18.0
#: Documents with at least this score are taken for toxic.
THRESHOLD = 0.3
#: Probability from which a term belongs to a toxic span.
SPAN_PROBABILITY = 0.5


def features(terms: Terms) -> np.ndarray:
    """Weight places of each term: the term itself and its beginnings (place 0, which weighs nothing, where it is too short)."""
    shift = np.uint64(64 - FEATURES.bit_length() + 1)
    places = [terms.hash >> shift]
    for size in BEGINNINGS:
        place = mixed((terms.head & HEADS[size]) ^ np.uint64(size) << np.uint64(60)) >> shift
        places.append(np.where(terms.length > size, place, 0))
    return np.stack(places, axis=1).astype(np.int32)


def _chain(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + d[t]) for all t, with x[-1] = 1.

    The steps are cut into equal rows that are followed side by side: first to learn how each row
    maps its beginning to its end, then, with every beginning known, for the values.
    """
    n = len(a)
    length = max(1, int(np.sqrt(n)))
    rows = -(-n // length)
    a, b, c, d = (
        np.append(v, np.full(rows * length - n, fill)).reshape(rows, length).T.copy()
        for v, fill in ((a, 1.0), (b, 0.0), (c, 0.0), (d, 1.0))
    )
    p, q, r, s = np.ones(rows), np.zeros(rows), np.zeros(rows), np.ones(rows)
    for i in range(length):
        p, q, r, s = a[i] * p + b[i] * r, a[i] * q + b[i] * s, c[i] * p + d[i] * r, c[i] * q + d[i] * s
        size = p + q + r + s
        p, q, r, s = p / size, q / size, r / size, s / size
    begin, x = [], 1.0
    for row in zip(p.tolist(), q.tolist(), r.tolist(), s.tolist()):
        begin.append(x)
        x = (row[0] * x + row[1]) / (row[2] * x + row[3])
    out, x = np.empty((length, rows)), np.array(begin)
    for i in range(length):
        x = (a[i] * x + b[i]) / (c[i] * x + d[i])
        out[i] = x
    return out.T.reshape(-1)[:n]


@dataclass
class Model:
    """Weights of the field and of the document score."""

    weights: np.ndarray
    bias: float
    #: Log potentials of a first toxic term, clean-toxic, toxic-clean and toxic-toxic neighbours.
    links: np.ndarray
    #: Document score: constant, toxic terms expected, their share of all terms, most toxic term.
    document: np.ndarray

    def odds(self, score: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds of each term; ``first`` marks the terms that begin a text."""
        begin, into, out, stay = np.exp(self.links)
        e = np.exp(np.clip(score, -30, 30))
        forward = _chain(
            np.where(first, 0, e * stay), np.where(first, e * begin, e * into), np.where(first, 0, out), np.ones(len(e))
        )
        later, last = np.append(e[1:], 1.0), np.append(first[1:], True)
        backward = _chain(
            *(v[::-1] for v in (np.where(last, 0, stay * later), np.where(last, 1, out), np.where(last, 0, into * later), np.ones(len(e))))
        )
        return forward, backward[::-1]

    def marginals(self, places: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability that each term is toxic, given the whole text around it."""
        if not len(places):
            return np.empty(0)
        forward, backward = self.odds(self.weights[places].sum(axis=1) + self.bias, first)
        both = forward * backward
        return both / (1 + both)

    def score(self, expected: np.ndarray, terms: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Probability that documents are toxic."""
        return 1 / (1 + np.exp(-np.clip(_summary(expected, terms, most) @ self.document, -30, 30)))


def _summary(expected: np.ndarray, terms: np.ndarray, most: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(terms)), np.log1p(expected), 100 * expected / (terms + 50), most], axis=1)


def _text_summary(text: np.ndarray, probability: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each text: expected toxic terms, number of terms, probability of the most toxic one."""
    most = np.zeros(texts)
    np.maximum.at(most, text, probability)
    return np.bincount(text, probability, texts), np.bincount(text, minlength=texts).astype(float), most


def _telling_features(text: np.ndarray, places: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Whether each feature occurs in so many more toxic than clean documents that chance can't explain it."""
    held = np.unique(text[:, None].astype(np.int64) * FEATURES + places)
    of, feature = held // FEATURES, held % FEATURES
    bad = np.bincount(feature, toxic[of], FEATURES)
    good = np.bincount(feature, 1 - toxic[of], FEATURES)
    share = toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        n = bad + good
        ratio = 2 * (np.where(bad > 0, bad * np.log(bad / (n * share)), 0) + np.where(good > 0, good * np.log(good / (n * (1 - share))), 0))
    telling = (ratio >= EVIDENCE) & (bad > 3 * share * n / (1 + 2 * share))
    telling[0] = False
    return telling


def _originals(text: np.ndarray, term: np.ndarray, texts: int) -> np.ndarray:
    """Whether each text is no near copy of an earlier one, by the smallest of eight hashes over its neighbouring terms."""
    inside = text[1:] == text[:-1]
    pair, of = (term[:-1] * np.uint64(3) + term[1:])[inside], text[:-1][inside]
    held, begins = np.unique(of, return_index=True)
    known = np.zeros(texts)
    if len(held):
        for salt in range(1, 9):
            least = np.minimum.reduceat(mixed(pair ^ np.uint64(salt)), begins)
            again = np.ones(len(held))
            again[np.unique(least, return_index=True)[1]] = 0
            known[held] += again
    return known < 4


def fit(texts: list[str], toxic: np.ndarray, importance: np.ndarray, rounds: int = 30) -> Model:
    """Learn a model from documents with labels 0 and 1; ``importance`` says how many documents each stands for.

    Near copies would make chance words look telling, so only the first of each group is used.
    """
    none = Model(np.zeros(FEATURES, np.float32), -5.0, np.zeros(4), np.zeros(4))
    if not len(texts) or toxic.min() == toxic.max():
        none.document[0] = 5.0 if len(texts) and toxic[0] else -5.0
        return none
    blocks = [(t.text, t.hash, features(t)) for t in term_blocks(texts)]
    text, term, places = (np.concatenate(x) for x in zip(*blocks))
    if not len(text):
        none.document[0] = -5.0
        return none
    original = _originals(text, term, len(texts))
    text, term, places = (x[original[text]] for x in (text, term, places))
    text, toxic, importance = (np.cumsum(original) - 1)[text], toxic[original], importance[original]
    first = np.append(True, text[1:] != text[:-1])
    telling = _telling_features(text, places, toxic)
    places[~telling[places]] = 0  # other features weigh nothing
    tag = (places.any(axis=1) & (toxic[text] == 1)).astype(float)
    # Terms with the same telling features score alike: weights are summed once for each kind.
    kinds, kind = np.unique(np.where(places.any(axis=1), term, 0), return_index=True, return_inverse=True)[1:]
    used, place = np.unique(places[kinds], return_inverse=True)
    place = place.reshape(len(kinds), -1)
    # Parameters: weights of the features in use, bias, links.
    values = np.append(np.zeros(len(used)), [-3.0, 0.0, 0.0, 0.0, 0.0])
    speed, size = np.zeros(len(values)), np.zeros(len(values))
    pairs = ~first[1:]
    before, here = tag[:-1][pairs], tag[1:][pairs]
    seen = np.array([tag[first].sum(), ((1 - before) * here).sum(), (before * (1 - here)).sum(), (before * here).sum()])
    for step in range(1, rounds + 1):
        weights, bias, links = values[: len(used)], values[len(used)], values[len(used) + 1 :]
        score = (weights[place].sum(axis=1) + bias)[kind]
        model = Model(none.weights, bias, links, none.document)
        forward, backward = model.odds(score, first)
        p = forward * backward / (1 + forward * backward)
        now = np.exp(np.clip(score[1:], -30, 30)) * backward[1:]
        _, into, out, stay = np.exp(links)
        joint = np.stack([into * now, forward[:-1] * out, forward[:-1] * stay * now])[:, pairs]
        joint /= 1 + joint.sum(axis=0)
        missing = tag - p
        of_kind = np.bincount(kind, missing, len(kinds))
        slope = np.bincount(place.ravel(), np.repeat(of_kind, place.shape[1]), len(used)) - 0.5 * weights
        slope[used == 0] = 0
        slope = np.concatenate([slope, [missing.sum()], seen - np.append(p[first].sum(), joint.sum(axis=1)) - 0.5 * links])
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        values += 0.3 * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-3)
    model = Model(none.weights, float(values[len(used)]), values[len(used) + 1 :], none.document)
    model.weights[used] = values[: len(used)]
    x = _summary(*_text_summary(text, model.marginals(places, first), len(toxic)))
    for _ in range(30):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ model.document, -30, 30)))
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + np.eye(4)
        model.document = model.document + np.linalg.solve(curve, x.T @ (importance * (toxic - p)) - model.document)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from a sample of the labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; other rows are not used).  Of each
    label SAMPLE_DOCUMENTS documents are drawn by a hash of their id; those longer than
    SAMPLE_CHARS characters are passed over.  The sample comes to the driver.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS) for t in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    rows = sample.where(F.length("text") <= SAMPLE_CHARS).select("text", "toxic").toArrow()
    toxic = rows["toxic"].to_numpy().astype(float)
    taken = np.bincount(toxic.astype(int), minlength=2)
    stands_for = np.array([counts.get(t, 0) / max(taken[t], 1) for t in (0, 1)])
    return fit(rows["text"].to_pylist(), toxic, stands_for[toxic.astype(int)])


def _spans(text: str, start: np.ndarray, end: np.ndarray) -> list[dict[str, int]]:
    """Byte ranges as code-point ranges."""
    codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    before = np.append(0, np.cumsum(codes & 0xC0 != 0x80))
    return [{"start": a, "end": b} for a, b in zip(before[start].tolist(), before[end].tolist())]


def add_toxicity(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_spans`` (code points, end exclusive) for the whole of each text.

    Neighbouring toxic terms form one span.  Texts that are null, empty or without terms have no
    spans and the score of a text with nothing toxic in it.  Input columns called like the new ones are
    replaced; all others stay.
    """
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    bound = df.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        scores, spans = [np.empty(0)], []
        for part in slices(texts):
            sums, found = [np.zeros(len(part)) for _ in range(3)], {}
            blocks = list(term_blocks(part))
            places = [features(t) for t in blocks]
            if blocks:
                of, start, length = (np.concatenate([getattr(t, n) for t in blocks]) for n in ("text", "start", "length"))
                p = bound.value.marginals(np.concatenate(places), np.append(True, of[1:] != of[:-1])[: len(of)])
                sums = _text_summary(of, p, len(part))
                at = np.flatnonzero(p >= SPAN_PROBABILITY)
                new = np.append(True, (at[1:] != at[:-1] + 1) | (of[at[1:]] != of[at[:-1]]))[: len(at)]
                begin, end = at[new], at[np.append(new[1:], True)[: len(at)]]
                cuts = np.flatnonzero(np.append(True, of[begin[1:]] != of[begin[:-1]]))[: len(begin)].tolist()
                for a, b in zip(cuts, [*cuts[1:], len(begin)]):
                    if b > a:
                        i = int(of[begin[a]])
                        found[i] = _spans(part[i], start[begin[a:b]], start[end[a:b]] + length[end[a:b]])
            scores.append(bound.value.score(*sums))
            spans += [found.get(i, []) for i in range(len(part))]
        arrow = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array(np.concatenate(scores)), pa.array(spans, arrow)]

    return add_columns(df, text, compute, [T.StructField("score", T.DoubleType()), T.StructField("toxic_spans", span)])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learned from the labelled documents that are not held out.

    One row per row of ``documents``: doc_id, held_out, score, predicted (1 from a score of 0.3) and toxic_spans.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels")
    model = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = add_toxicity(docs, model)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted, "toxic_spans")
