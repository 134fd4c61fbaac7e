"""Language, quality, personal data, licenses and URLs on small made-up rows, against brute force."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripstar.llm import language, licenses, personal_data, quality, tables, urls


def docs(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def test_personal_data_equals_plain_patterns():
    rng = random.Random(3)
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(re.sub("[ -]", "", m)) <= 19 and personal_data.luhn(re.sub("[ -]", "", m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    for _ in range(20_000):
        text = "".join(rng.choice("ab1234567890.. -+@()é") for _ in range(rng.randint(0, 40)))
        expected = {(k, m.start(), m.end()) for k, (p, ok) in patterns.items() for m in re.finditer(p, text) if ok(m[0])}
        assert {tuple(s) for s in personal_data.find_spans(text) if s.kind in patterns} == expected


def test_redaction_keeps_nulls_columns_and_clean_texts(spark):
    # Made-up contact data.
    found = personal_data.redact_documents(docs(spark, [None, "", "clean text", "mail a.b@c.example now", 'token = "0123456789abcdef"']))
    assert found.columns == ["doc_id", "text", "n_words"]
    assert [r.text for r in found.orderBy("doc_id").collect()] == [None, "", "clean text", "mail <email> now", 'token = "<secret>"']


def test_secrets_are_found_behind_quoted_and_longer_names():
    # Made-up credentials.
    value = "0123456789abcdef"
    found = ['{"token": "%s"}', "AWS_SECRET_ACCESS_KEY=%s", "'secretKey' : '%s'", "db.password.value = %s", "token_secret_token: %s"]
    for form in found:
        text = form % value
        assert personal_data.redact(text, personal_data.find_spans(text)) == form % "<secret>"
    for text in ('tokenizer = "bert-base-uncased"', "Secretary: internationalisation", '"token", "0123456789abcdef"'):
        assert not [s for s in personal_data.find_spans(text) if s.kind == "secret"]


def brute_repeats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    marked = {i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(marked)


def test_text_statistics_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "a", "a b c", "x y z\nx y z\n\nq"] + [" ".join(rng.choice("ab") for _ in range(rng.randint(0, 40))) for _ in range(60)]
    found = quality.text_statistics(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_repeat_words) for r in found] == [brute_repeats(t) for t in texts]
    assert found[5].n_dup_lines == 1


def test_repeated_lines_are_compared_with_their_white_space(spark):
    texts = [" a b\n a b", "a b\r\na b\r\n", "a b\n a b", " a b\na b", "a b\na b ", "\n\na\n\na\n"]
    found = quality.text_statistics(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_dup_lines for r in found] == [1, 1, 0, 0, 0, 1]
    assert [r.n_words for r in found] == [4, 4, 4, 4, 4, 2]


def test_quality_keeps_good_texts_and_drops_junk(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(3, 7)))
    good = ["\n".join(" ".join(word() for _ in range(20)) for _ in range(4)) for _ in range(80)]
    junk = [" ".join(word() + "&&&" for _ in range(60)) for _ in range(10)] + [" ".join(["spam"] * 60)] * 10
    kept = [r.kept for r in quality.judge(docs(spark, good + junk)).orderBy("doc_id").collect()]
    assert kept == [True] * 80 + [False] * 20
    assert quality.judge(docs(spark, good).limit(0)).count() == 0


def test_language_is_learned_and_predicted(spark):
    rng = random.Random(9)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(40))
    rows = [(make("abcde"), "one") for _ in range(30)] + [(make("vwxyz"), "two") for _ in range(30)] + [(None, "one"), ("12", None)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    found = language.add_language(docs(spark, [make("abcde"), make("vwxyz"), None, "", "123 !"]), profiles)
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["one", "two", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.collect())


def test_languages_of_few_texts_with_many_copies_are_learned(spark):
    copies = spark.range(100_000).selectExpr("id doc_id", "concat('l', id % 5) lang", "repeat(char(97 + id % 5), 3) text")
    assert language.learn_profiles(copies).languages == ["l0", "l1", "l2", "l3", "l4"]


def test_texts_in_unknown_languages_are_dropped_and_short_ones_stay(spark, sf001):
    known = tables.read_corpus(spark, sf001, "documents")
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem."
    finnish = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto."
    rng = random.Random(15)
    letters = " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(40))
    texts = [polish, finnish, letters, "The house is old.", "Das ist gut."]
    rows = spark.createDataFrame([(-i, t, None, "made up", len(t)) for i, t in enumerate(texts, 1)], known.schema)
    kept = corpus_pipeline.known_languages(spark, known.union(rows), sf001)
    assert {r.doc_id: r.lang for r in kept.where("doc_id < 0").collect()} == {-4: "en", -5: "de"}
    assert kept.where("doc_id >= 0").count() == known.where("text rlike '[A-Za-z]'").count()


def test_license_statements_may_break_over_lines_but_not_scatter(spark):
    header = "Copyright\n * Redistribution and use in source and binary forms, with or without\n * modification, are permitted"
    scattered = "all " + "word " * 10 + "rights " + "word " * 10 + "reserved"
    texts = [header, "All rights\nreserved.", scattered, "word " * 50 + "all rights are reserved " + "word " * 50, None]
    found = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(docs(spark, texts)).collect()}
    assert found == {0: ("bsd", 1.0), 1: ("reserved", 1.0), 2: ("", 0.0), 3: ("reserved", 1.0), 4: ("", 0.0)}


def test_license_lines_meet_the_threshold_exactly(spark):
    texts = [None, "", "The MIT License and the MIT license", "Released under the license", "Licensed under CC BY 4.0 NC.", "mit\nlicense", "under the"]
    found = {r.doc_id: r for r in licenses.scan_licenses(docs(spark, texts)).collect()}
    assert (found[2].n_base, found[2].first_word, found[2].last_word, found[2].base_labels) == (2, 1, 5, "mit")
    assert found[5].base_labels == "mit" and found[0].n_words == 0 and found[6].labels == ""
    sets = [(label, set(re.findall(r"[0-9a-z]+", t.lower()))) for label, ts in licenses.TEMPLATES.items() for t in ts]
    for i, text in enumerate(texts):
        lines = [set(re.findall(r"[0-9a-z]+", x.lower())) for x in (text or "").split("\n")]
        near = {label for label, s in sets if any(len(s & x) >= licenses.THRESHOLD * len(s) for x in lines)}
        assert set(found[i].labels.split(",")) - {""} == near | (set(found[i].base_labels.split(",")) - {""})


def test_urls_rules_come_first_and_only_listed_pages_are_blocked(spark):
    pages = ["http://a.example.net/x/?utm_source=f", "https://www.a.example.net/x", "http://a.example.net/y", "http://A.ORG/z", "no url", None, "http://b.com/de/1"]
    table = spark.createDataFrame([(i, u, "old") for i, u in enumerate(pages)], "page_id long, url string, verdict string")
    listed = spark.createDataFrame([("https://a.example.net/x#top",), ("http://a.org/z",), (None,)], "url string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(table, listed).collect()}
    assert found == {
        0: (None, "block"), 1: (None, "block"), 2: (None, "allow"), 3: ("org/", "allow"),
        4: (None, "allow"), 5: (None, "allow"), 6: ("com/de/", "block"),
    }


@pytest.mark.parametrize("blocks", [1, 8])
def test_bloom_filter_loses_nothing(spark, blocks):
    wanted = spark.range(0, 300, 3).select(F.col("id").cast("string").alias("k"))
    passed = urls.in_filter(spark.range(300).select(F.col("id").cast("string").alias("k")), F.col("k"), wanted, blocks)
    assert wanted.join(passed, "k", "left_anti").count() == 0


def test_columns_called_like_internal_ones_stay(spark):
    names = ["_text", "_words", "_hashes", "_windows", "_lines", "_listed", "_host", "_key", "_hit"]
    row = spark.createDataFrame([(1, "a b c", "https://a.example.net/x", *names)], ["doc_id", "text", "url", *names])
    judged = quality.judge(row).first()
    checked = urls.judge_urls(row, row.select("url")).first()
    assert [judged[n] for n in names] == names == [checked[n] for n in names]
    assert judged["n_words"] == 3 and checked["verdict"] == "block"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, url string")
    assert language.add_language(docs, language.learn_profiles(docs)).count() == 0
    assert urls.judge_urls(docs, docs.select("url")).count() == 0
    assert quality.judge(docs).count() == 0
    assert personal_data.redact_documents(docs).count() == 0
