"""Near duplicates, fingerprints and mixing on small made-up corpora."""

import random

from pyspark.sql import functions as F

from tripstar.llm import fingerprints, groups, mixing, near_duplicates


def corpus():
    """Made-up texts: 20 apart from each other, edited and exact copies of two, and odd rows."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(5))
    texts = [" ".join(word() for _ in range(200)) for _ in range(20)]
    copies = []
    for _ in range(40):
        words = texts[0].split()
        words[rng.randrange(200)] = word()
        copies.append(" ".join(words))
    return texts + copies + [texts[1]] * 3 + ["", None, "one two", "one two"]


def test_classes_join_copies_and_leave_others_alone(spark):
    rows = [(i, t, "x") for i, t in enumerate(corpus())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    expected = {i: i for i in range(20)} | {i: 0 for i in range(20, 60)} | {i: 1 for i in range(60, 63)} | {63: 63, 64: 63, 65: 65, 66: 65}
    assert found == expected
    kept = near_duplicates.without_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert near_duplicates.duplicate_classes(docs.limit(0)).count() == 0


def test_different_texts_stay_when_their_ids_repeat_or_are_null(spark):
    texts = corpus()[:6]  # made up, all apart from each other
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[4]), (None, texts[4])]
    kept = near_duplicates.without_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))


def test_copies_meet_however_often_they_repeat_a_passage(spark):
    """Made-up texts that share 500 words and hold one more line, once or very many times."""
    rng = random.Random(19)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(5))
    rows = []
    for family in range(6):
        common, line = (" ".join(word() for _ in range(n)) for n in (500, 10))
        rows += [(10 * family + i, "\n".join([common, *[line] * times])) for i, times in enumerate((1, 200, 3000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert found == {i: i // 10 * 10 for i, _ in rows}


def test_connected_follows_long_chains(spark):
    links = spark.range(50).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("SELECT 100L, 101L"))
    roots = {r.item: r.root for r in groups.connected(links).collect()}
    assert roots == {i: 0 for i in range(51)} | {100: 100, 101: 100}


def families(items, near):
    """Smallest member of each item's family, by brute force over all pairs."""
    root = {i: i for i in items}
    for a in items:
        for b in items:
            if a < b and root[a] != root[b] and near(a, b):
                low, high = sorted((root[a], root[b]))
                root.update((i, low) for i, r in root.items() if r == high)
    return root


def test_fingerprint_families_lose_no_link(spark):
    rng = random.Random(13)
    flip = lambda p, n: p ^ sum(1 << i for i in rng.sample(range(63), n))
    prints = {rng.getrandbits(63) for _ in range(30)}
    prints |= {flip(p, 3) for p in prints}
    crowd = rng.getrandbits(63)  # many that share blocks, most of them more than three bits apart
    prints |= {flip(crowd, rng.randint(1, 5)) for _ in range(300)}
    found = {r.item: r.root for r in fingerprints.fingerprint_families(spark.createDataFrame([(p,) for p in prints], "p long")).collect()}
    expected = families(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert {p: found.get(p, p) for p in prints} == expected


def test_edited_copies_far_from_the_original_keep_their_links(spark):
    """Made-up copies of one text: a crowd near it, and chains of copies that lead away from it."""
    rng = random.Random(17)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(5))
    origin = [word() for _ in range(150)]

    def edited(words, n):
        words = list(words)
        for i in rng.sample(range(150), n):
            words[i] = word()
        return words

    texts = [edited(origin, rng.randint(0, 6)) for _ in range(120)]
    for _ in range(12):
        step = edited(origin, 5)
        for _ in range(3):
            step = edited(step, 3)
            texts.append(step)
    shingles = [{tuple(t[i : i + 5]) for i in range(146)} for t in texts]
    expected = families(range(len(texts)), lambda a, b: len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert found == expected


def test_each_text_is_compared_with_the_next_one(spark):
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        after = found[i - 1 if i else len(texts) - 1]
        assert found[i].following == after.own and found[i].n_chars == len(text or "")
    assert found[60].own == found[1].own


def fill(budget, children):
    """Water-filling by brute force: raise the common rate until the budget is used."""
    low, high = 0.0, 1e9
    for _ in range(200):
        rate = (low + high) / 2
        low, high = (rate, high) if sum(min(c, rate * w) for c, w in children) < budget else (low, rate)
    return [min(c, high * w) for c, w in children]


def test_budgets_fill_siblings_before_others(spark):
    leaves = [("a", "x", "1", 10), ("a", "x", "2", 100), ("a", "y", "3", 100), ("b", "x", "4", 1000), ("b", "y", "5", 50)]
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    got = {r.source: r.budget for r in mixing.leaf_budgets(table, 600, {"domain": {"a": 2.0}}, max_epochs=1).collect()}
    a, b = fill(600, [(210, 2), (1050, 1)])
    ax, ay = fill(a, [(110, 1), (100, 1)])
    bx, by = fill(b, [(1000, 1), (50, 1)])
    expected = dict(zip("12345", [*fill(ax, [(10, 1), (100, 1)]), ay, bx, by]))
    assert all(abs(got[s] - expected[s]) < 1e-3 for s in expected)


def test_mix_uses_whole_epochs_and_fits_the_budget(spark):
    rows = [(i, "word " * (10 + i % 7), "en" if i % 3 else None, f"s{i % 4}", "x") for i in range(400)] + [(400, None, "en", "s1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies string")
    tokens = mixing.estimated_tokens(F.col("text"))
    total = docs.agg(F.sum(tokens)).first()[0]
    mixed = mixing.mix(docs, mixing.document_levels(), budget=1.5 * total)
    used = mixed.agg(F.sum(tokens * F.col("copies"))).first()[0]
    assert 1.4 * total < used <= 1.5 * total
    assert mixed.agg(F.min("copies"), F.max("copies")).first()[0] >= 1
    assert mixing.mix(docs.limit(0), mixing.document_levels()).count() == 0


def test_texts_without_spaces_are_compared_by_characters(spark):
    """Made-up Chinese characters in random order: one text twice with one character changed, and another text."""
    rng = random.Random(3)
    text, other = ("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(2000)) for _ in range(2))
    docs = spark.createDataFrame([(1, text), (2, text[:999] + "\u4e00" + text[1000:]), (3, other)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 3}


def test_pages_of_one_template_are_not_all_paired(spark, monkeypatch):
    """Made-up pages with 174 words in common and 26 of their own, just too different to be copies."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6))
    common, pairs = [word() for _ in range(174)], []
    similar = near_duplicates.similar_pairs
    monkeypatch.setattr(near_duplicates, "similar_pairs", lambda sets, found: pairs.append(found.count()) or similar(sets, found))
    pages = [" ".join([*common, *(word() for _ in range(26))]) for _ in range(600)]
    copies = [f"{word()} {pages[5]}", f"{pages[5]} {word()}"]
    docs = spark.createDataFrame(list(enumerate(pages + copies)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert classes == {i: i for i in range(600)} | {600: 5, 601: 5}
    assert sum(pairs) < 20 * len(pages)


def test_mixing_by_given_token_counts(spark):
    # Made-up texts of one length; only the given counts tell the sources apart.
    rows = [(i, f"text {i:04}", "en", "ab"[i % 2], None if i < 2 else 10 if i % 2 else 30) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, counted int")
    mixed = mixing.mix(docs, mixing.document_levels(), budget=2000, tokens=F.col("counted")).collect()
    taken = {s: sum(r.counted * r.copies for r in mixed if r.source == s) for s in "ab"}
    assert 970 < taken["a"] <= 1000 and 990 <= taken["b"] <= 1000
    assert all(r.doc_id >= 2 for r in mixed)
