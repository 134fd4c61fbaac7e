"""Text quality by weak supervision.

Simple rules look at a document's statistics and vote good, vote bad or abstain.  How
often each rule is right gets estimated from the rules' agreement alone (expectation
maximisation), and a document is kept when its posterior probability of being good
reaches a threshold.  No document has to pass every rule.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.tables import fresh_name, read_corpus
from tripstar.session import materialize

WHITE = " \t\n\x0b\x0c\r"
#: Windows of this many words count as repeated text.
WINDOW = 5
#: Fewest words, and largest percentage of repeated words, of a document that can be kept.
LEAST_WORDS, MOST_REPEATED = 10, 20
#: Posterior probability of being good from which a document is kept.
KEEP_FROM = 0.5
EM_STEPS = 20
#: Where the estimate starts: the share of good documents, and how often a rule votes
#: bad on good and on bad ones.  The start also counts as PRIOR of all documents.
START_GOOD, START_BAD_VOTES, PRIOR = 0.8, (0.02, 0.5), 0.01

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper")


def rules() -> dict[str, tuple[Column, Column]]:
    """For each rule, when it votes bad and when it votes good; otherwise it abstains."""
    words, chars, symbols = F.col("n_words"), F.col("word_chars"), F.col("n_symbols")
    repeated, upper = F.col("n_repeat_words"), F.col("n_upper")
    lines, doubled = F.col("n_lines"), F.col("n_dup_lines")
    return {
        "symbols_per_word": (symbols > 0.1 * words, symbols < 0.01 * words),
        "symbols_per_character": (symbols > 0.03 * chars, symbols < 0.005 * chars),
        "repeated_words": (repeated > 0.2 * words, repeated < 0.1 * words),
        "upper_case": (upper > 0.3 * chars, upper < 0.1 * chars),
        "word_length": ((chars < 3 * words) | (chars > 7 * words), (chars > 4 * words) & (chars < 6.5 * words)),
        "repeated_lines": (doubled > 0.4 * lines, (doubled <= 0.2 * lines) & (lines >= 3)),
    }


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs more than once.

    Sorting (hash, place) puts equal windows side by side; their places, back in
    order, each add the words that the next place does not cover.
    """

    def places(placed: Column) -> Column:
        again = F.filter(
            placed,
            lambda x, i: F.coalesce(x["h"] == F.get(placed, i + 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(placed, i - 1)["h"], F.lit(False)),
        )
        return F.sort_array(F.transform(again, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda x, i: F.coalesce(F.least(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0),
            lambda total, words: total + words,
        )

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return once(once(placed, places), covered)


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by the statistics that the rules look at; all other columns stay.

    Words are runs of characters other than ASCII white space.  n_words; word_chars,
    the characters in them; n_symbols of ``#*$%&|<>``; n_lines with a word and
    n_dup_lines equal to an earlier one, white space included; n_repeat_words, words inside a window of five
    words that the text holds at least twice; n_upper, letters A-Z.  Null and empty
    texts have zeros.  Input columns called like a statistic are replaced.
    """
    kept = [c for c in df.columns if c != text and c.lower() not in STATISTICS]
    white = F.lit(WHITE)
    body, words_of, hashes_of, windows_of, lines_of = (fresh_name(df, n) for n in ("_text", "_words", "_hashes", "_windows", "_lines"))
    whole = F.coalesce(df[f"`{text}`"], F.lit(""))
    words = df.select(
        *(df[f"`{c}`"] for c in kept),
        whole.alias(body),
        F.filter(F.split(F.btrim(whole, white), r"[ \t-\r]+"), lambda w: w != "").alias(words_of),
    )
    hashed = words.withColumn(hashes_of, F.transform(words_of, lambda w: F.xxhash64(w)))
    hashes = F.col(hashes_of)
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))),
    )
    cut = hashed.select(
        *(F.col(f"`{c}`") for c in kept),
        body,
        words_of,
        windows.alias(windows_of),
        F.filter(F.split(body, "\n"), lambda x: F.btrim(x, white) != "").alias(lines_of),
    )
    counts = {
        "n_words": F.size(words_of),
        "word_chars": F.length(F.array_join(words_of, "")),
        "n_symbols": F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]+", "")),
        "n_lines": F.size(lines_of),
        "n_dup_lines": F.size(lines_of) - F.size(F.array_distinct(lines_of)),
        "n_repeat_words": F.when(
            F.size(F.array_distinct(windows_of)) < F.size(windows_of), repeated_words(F.col(windows_of))
        ).otherwise(0),
        "n_upper": F.length(body) - F.length(F.regexp_replace(body, "[A-Z]+", "")),
    }
    return cut.select(*(F.col(f"`{c}`") for c in kept), *(n.cast("long").alias(name) for name, n in counts.items()))


def votes() -> list[Column]:
    """The vote of each rule: -1 bad, 1 good, 0 none."""
    return [F.when(bad, -1).when(good, 1).otherwise(0).alias(name) for name, (bad, good) in rules().items()]


def good_probability(good: float, bad_votes: dict[str, tuple[float, float]]) -> Column:
    """Posterior probability that a document with the given votes is good.

    ``good`` is the share of good documents, ``bad_votes`` how often each rule, when it
    votes, votes bad on good and on bad documents.
    """
    odds = [F.lit(math.log(good / (1 - good)))] + [
        F.when(F.col(name) == -1, math.log(on_good / on_bad))
        .when(F.col(name) == 1, math.log((1 - on_good) / (1 - on_bad)))
        .otherwise(0.0)
        for name, (on_good, on_bad) in bad_votes.items()
    ]
    return 1 / (1 + F.exp(-reduce(add, odds)))


def estimate_rules(voted: DataFrame) -> tuple[float, dict[str, tuple[float, float]]]:
    """Expectation maximisation over the votes of all documents.

    Works on the distinct vote patterns with their counts, at most three to the power
    of the number of rules; each step brings one row of sums to the driver.
    """
    names = list(rules())
    patterns = materialize(voted.groupBy(*names).agg(F.count("*").alias("n")), "vote_patterns")
    good, bad_votes = START_GOOD, dict.fromkeys(names, START_BAD_VOTES)
    for _ in range(EM_STEPS):
        weighted = patterns.withColumn("g", F.col("n") * good_probability(good, bad_votes)).withColumn("b", F.col("n") - F.col("g"))
        sums = [F.sum("n").alias("n"), F.sum("g").alias("g")]
        for name in names:
            for side in "gb":
                sums.append(F.sum(F.when(F.col(name) != 0, F.col(side)).otherwise(0)).alias(f"{name}_{side}"))
                sums.append(F.sum(F.when(F.col(name) == -1, F.col(side)).otherwise(0)).alias(f"{name}_{side}_bad"))
        row = weighted.agg(*sums).first()
        if not row["n"]:
            break
        prior = PRIOR * row["n"]
        good = (row["g"] + prior * START_GOOD) / (row["n"] + prior)
        bad_votes = {
            name: tuple(
                (row[f"{name}_{side}_bad"] + prior * start) / (row[f"{name}_{side}"] + prior)
                for side, start in zip("gb", START_BAD_VOTES)
            )
            for name in names
        }
    return good, bad_votes


def judge(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its statistics, ``base_failed``, ``p_good`` and ``kept``.

    A document fails the base test with fewer than ten words or more than a fifth of
    its words repeated, and is then never kept; null and empty texts fail it.  Equal
    statistics get equal results.  Input columns called like a new one are replaced.
    """
    new = {*STATISTICS, *rules(), "base_failed", "p_good", "kept"}
    kept = [c for c in df.columns if c.lower() not in new or c == text]
    statistics = materialize(text_statistics(df.select(*(f"`{c}`" for c in kept)), text), "text_statistics")
    good, bad_votes = estimate_rules(statistics.select(*votes()))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        statistics.select("*", *votes())
        .withColumn("p_good", good_probability(good, bad_votes))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= KEEP_FROM))
        .drop(*rules())
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the quality of every document.

    One row per row of ``documents``: doc_id, the statistics, base_failed, kept and p_good.
    """
    return judge(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )
