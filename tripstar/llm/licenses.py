"""License statements in texts: an exact set-similarity join of word windows with templates.

A window is a run of words, a little longer than the template, wherever lines break.  It
matches when it holds at least THRESHOLD of the template's distinct words.  Words are
ordered by how often the whole corpus uses them.  A matching window must share one of the
template's rarest words (prefix filter), with enough of the template's words around it
(length filter) that are no rarer than the shared one (positional filter), so only few
windows are ever compared, and no match is lost.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.quality import once
from tripstar.llm.tables import read_corpus

#: Share of a template's distinct words that a window must hold; a template's length is the same share of its windows'.
THRESHOLD = 0.8

#: Phrases that name a license wherever their words stand side by side.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Statements by which works announce their license, by label.
TEMPLATES = {
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0."],
    "reserved": ["All rights reserved."],
}

#: Characters of words: ASCII letters and digits and everything beyond ASCII.
WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: Column) -> Column:
    """The lower-cased words of ``text``."""
    return F.filter(F.split(ascii_lower(text), f"[^{WORD}]+"), lambda w: w != "")


def holds_any(text: Column, words: Sequence[str]) -> Column:
    """Whether one of the given (ASCII, lower-case) words stands in ``text``."""
    return text.rlike(f"(?i)(?<![{WORD}])(?:{'|'.join(sorted(words))})(?![{WORD}])")


def phrase_places(text: Column, phrases: Mapping[str, str] = PHRASES) -> Column:
    """(at, label) of every place where a phrase's words stand consecutively, words counted from 0."""

    def found(words: Column) -> Column:
        def at(i: Column) -> Column:
            labels = []
            for phrase, label in phrases.items():
                same = [F.coalesce(F.get(words, i + k) == w, F.lit(False)) for k, w in enumerate(phrase.split())]
                hit = same[0]
                for s in same[1:]:
                    hit = hit & s
                labels.append(F.when(hit, F.struct(i.cast("long").alias("at"), F.lit(label).alias("label"))))
            return F.filter(F.array(*labels), lambda x: x.isNotNull())

        return F.flatten(F.transform(words, lambda w, i: at(i)))

    none = F.array().cast("array<struct<at:bigint,label:string>>")
    last_words = {p.split()[-1] for p in phrases}
    return F.when(text.rlike(f"(?i){'|'.join(sorted(last_words))}"), once(words_of(text), found)).otherwise(none)


def word_ranks(texts: DataFrame, words: Sequence[str]) -> dict[str, int]:
    """Order ``words`` from the rarest to the most frequent in ``texts`` (column text); ties by the word."""
    counts = (
        texts.select(F.explode(F.split(F.lower("text"), f"[^{WORD}]+")).alias("word"))
        .where(F.col("word").isin(*words))
        .groupBy("word")
        .count()
    )
    count = {r["word"]: r["count"] for r in counts.collect()}  # at most one row per template word
    return {w: rank for rank, w in enumerate(sorted(words, key=lambda w: (count.get(w, 0), w)))}


def matching_windows(
    texts: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, threshold: float = THRESHOLD
) -> DataFrame:
    """Every (key, label, containment) of a text and a template that one of its windows holds to ``threshold``.

    ``texts`` has ``key`` and ``text``; null texts match nothing.  A text that matches a
    label several times has it once, with the largest share.
    """
    cut = [(label, "".join(c if c.isalnum() else " " for c in t.lower()).split()) for label, ts in templates.items() for t in ts]
    ranks = word_ranks(texts, sorted({w for _, words in cut for w in words}))
    index = []
    for label, words in cut:
        ordered = sorted(set(words), key=ranks.__getitem__)
        least = math.ceil(threshold * len(ordered) - 1e-9)
        width = math.ceil(len(words) / threshold - 1e-9)
        index += [(ordered[p], label, ordered[p:], len(ordered), least, width) for p in range(len(ordered) - least + 1)]
    rare = {row[0] for row in index}
    reach = max(row[-1] for row in index) - 1
    prefixes = F.broadcast(
        texts.sparkSession.createDataFrame(index, "word string, label string, rest array<string>, size int, least int, width int")
    )

    def surroundings(known: Column) -> Column:
        """Each rare word with the template words around it, as far as any window goes."""
        near = F.transform(
            known,
            lambda x, i: F.when(
                x["word"].isin(*rare),
                F.struct(
                    x["at"].alias("at"),
                    x["word"].alias("word"),
                    F.slice(known, F.greatest(i + 1 - reach, F.lit(1)), F.lit(2 * reach + 1)).alias("near"),
                ),
            ),
        )
        return F.filter(near, lambda x: x.isNotNull())

    placed = F.transform(words_of(F.col("text")), lambda w, i: F.struct(i.alias("at"), w.alias("word")))
    known = F.filter(placed, lambda x: x["word"].isin(*ranks))
    spots = texts.where(holds_any(F.col("text"), rare)).select("key", F.explode(once(known, surroundings)).alias("spot"))

    def shared(start: Column) -> Column:
        inside = F.filter("near", lambda x: (x["at"] >= start) & (x["at"] < start + F.col("width")))
        return F.size(F.array_intersect(F.transform(inside, lambda x: x["word"]), "rest"))

    starts = F.filter("near", lambda x: (x["at"] > F.col("at") - F.col("width")) & (x["at"] <= F.col("at")))
    return (
        spots.select("key", "spot.*")
        .join(prefixes, "word")
        .where(F.size(F.array_intersect("near.word", "rest")) >= F.col("least"))
        .withColumn("held", F.array_max(F.transform(starts, lambda x: shared(x["at"]))))
        .where(F.col("held") >= F.col("least"))
        .groupBy("key", "label")
        .agg(F.max(F.col("held") / F.col("size")).alias("containment"))
    )


def scan_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by what it says about licenses; all other columns stay.

    n_words; n_base, places of the phrases, with first_word and last_word, the first and
    the last of them (null without any); base_labels; labels, which also holds those of
    matching templates; score, the largest share of a template that a window holds (1 where
    a phrase stands).  Null and empty texts have no words and no labels.  Equal texts get
    equal results.  Input columns called like a new one are replaced.
    """
    new = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    kept = [c for c in df.columns if c.lower() not in new and c != text]
    whole = F.coalesce(df[f"`{text}`"], F.lit(""))
    rows = df.select(F.struct(F.lit(0), *(df[f"`{c}`"] for c in kept)).alias("row"), F.md5(whole).alias("key"), whole.alias("text"))
    matches = matching_windows(rows.select("key", "text"))
    found = matches.groupBy("key").agg(F.collect_set("label").alias("matched"), F.max("containment").alias("containment"))
    scanned = rows.select(
        "row",
        "key",
        F.regexp_count("text", F.lit(f"[{WORD}]+")).cast("long").alias("n_words"),
        phrase_places(F.col("text")).alias("places"),
    ).join(found, "key", "left")
    base = F.array_distinct(F.col("places.label"))
    none = F.array().cast("array<string>")
    return scanned.select(
        *(F.col(f"row.`{c}`") for c in kept),
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"),
        F.array_max("places.at").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, F.coalesce("matched", none))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and statements in every document.

    One row per row of ``documents``: doc_id and the columns of ``scan_licenses``.
    """
    return scan_licenses(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
