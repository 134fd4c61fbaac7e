"""The toxicity tagger against a plain forward-backward pass, on made-up texts and on held-out labels."""

import random

import numpy as np
import pytest

from tripstar.llm import toxicity
from tripstar.llm.terms import term_blocks


def made_up(n=120):
    """Made-up texts of random syllables; every third is marked by forms of two invented insults."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ba", "ko", "lu", "mi", "ré", "sta"]) for _ in range(rng.randint(1, 4)))
    texts, toxic = [], []
    for i in range(n):
        words = [word() for _ in range(60)]
        if i % 3 == 0:
            for _ in range(4):
                words[rng.randrange(60)] = "Zorgül" + rng.choice(["", "en", "ka"])
        texts.append(" ".join(words) + ".")
        toxic.append(float(i % 3 == 0))
    return texts, np.array(toxic)


@pytest.fixture(scope="module")
def model():
    texts, toxic = made_up()
    return toxicity.fit(texts, toxic, np.ones(len(texts)))


def test_marginals_equal_a_plain_forward_backward_pass(model):
    rng = np.random.default_rng(3)
    model = toxicity.Model(rng.normal(size=toxicity.FEATURES), 0.3, np.array([0.5, -1.0, 0.7, 1.2]), model.document)
    texts = ["a b c d e f g", "x", "one two three four"]
    (terms,) = term_blocks(texts)
    places = toxicity.features(terms)
    first = np.append(True, terms.text[1:] != terms.text[:-1])
    expected = []
    for i in range(len(texts)):
        score = model.weights[places[terms.text == i]].sum(axis=1) + model.bias
        sums = np.zeros((len(score), 2))
        for tags in np.ndindex(*[2] * len(score)):  # every way to tag the text
            weight = sum(s for s, t in zip(score, tags) if t) + model.links[0] * tags[0]
            weight += sum((0, *model.links[1:])[{(0, 0): 0, (0, 1): 1, (1, 0): 2, (1, 1): 3}[p]] for p in zip(tags, tags[1:]))
            for at, tag in enumerate(tags):
                sums[at, tag] += np.exp(weight)
        expected += (sums[:, 1] / sums.sum(axis=1)).tolist()
    assert np.allclose(model.marginals(places, first), expected)


def test_spans_cover_the_insults_and_columns_stay(spark, model):
    rows = [(1, "ba ko Zorgülka lu mi, zorgül. Zorgülen ko", 0.5, "x"), (2, None, None, "y"), (3, "", 1.0, "z"), (4, "?! ..", 0.0, "z"), (5, "ba ko lu", 0.0, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, SCORE double, other string")
    found = toxicity.add_toxicity(docs, model)
    assert found.columns == ["doc_id", "text", "other", "score", "toxic_spans"]
    by_id = {r.doc_id: r for r in found.collect()}
    assert [rows[0][1][s.start : s.end] for s in by_id[1].toxic_spans] == ["Zorgülka", "zorgül. Zorgülen"]
    assert by_id[1].score > 0.5 > toxicity.THRESHOLD > by_id[5].score
    assert all(by_id[i].score < toxicity.THRESHOLD and not by_id[i].toxic_spans for i in (2, 3, 4))
    assert toxicity.add_toxicity(docs.limit(0), model).count() == 0


def test_long_texts_and_missing_labels(spark):
    texts, toxic = made_up(60)
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "x"), (99, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(None, 1), (99, 1), (98, None)], "doc_id long, toxic int")
    learned = toxicity.learn_toxicity(docs, labels)
    long_text = spark.createDataFrame([(1, "ba ko lu mi " * 200_000 + "zorgül zorgülen zorgülka")], "doc_id long, text string")
    (span,) = toxicity.add_toxicity(long_text, learned).first().toxic_spans
    assert (span.start, span.end) == (2_400_000, 2_400_024)
    nothing = toxicity.learn_toxicity(docs, labels.where("toxic = 0"))
    assert toxicity.add_toxicity(docs, nothing).where("score > 0.1").count() == 0
    assert toxicity.add_toxicity(docs, toxicity.learn_toxicity(docs.limit(0), labels)).where("score > 0.1").count() == 0


def test_held_out_documents_are_judged_right(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored = toxicity.toxicity_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == t] for t in (1, 0))
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.01 * len(clean)
