"""Mixing sources to target weights by hierarchical budgeting.

Documents form a tree: domain, language, source.  A token budget flows down the tree by
weight.  A node that cannot use its share, because its documents would have to repeat
more than MAX_EPOCHS times, leaves the rest to its siblings; only what a whole family
cannot use goes to its parent's siblings.  Each leaf then takes whole epochs of its
documents and, from one more epoch in seeded random order, the documents that fit into
what is left of its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.tables import fresh_name, read_corpus
from tripstar.session import materialize

LEVELS = ("domain", "lang", "source")
#: How often a document may be repeated.
MAX_EPOCHS = 4
SEED = 20_240_601
#: Target weights by level and value; values not named weigh 1.
WEIGHTS = {
    "domain": {"short": 1.0, "medium": 2.0, "long": 1.0},
    "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0},
}


def domain_of(text: Column) -> Column:
    """The form of a text by its length: short notes, medium articles or long works."""
    size = F.length(text)
    return F.when(size < 1_000, "short").when(size < 10_000, "medium").otherwise("long")


def estimated_tokens(text: Column) -> Column:
    """About how many tokens a text has: a quarter of its UTF-8 bytes, rounded up."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    chosen = F.lit(1.0)
    for value, weight in weights.get(level, {}).items():
        chosen = F.when(F.col(level) == value, float(weight)).otherwise(chosen)
    return chosen


def leaf_budgets(
    leaves: DataFrame,
    budget: float | None = None,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    levels: Sequence[str] = LEVELS,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Give every leaf its ``budget`` in tokens.

    ``leaves`` has one row per leaf: the levels and ``tokens``.  ``budget`` defaults to
    all tokens there are.  Siblings are filled in order of capacity by weight: those
    whose capacity is under their share are full, the others divide the rest by weight.
    """
    nodes = leaves.withColumn("capacity", F.col("tokens") * float(max_epochs))
    total = nodes.agg(F.sum("tokens").alias("t"), F.sum("capacity").alias("c")).first()
    given = min(float(total["t"] if budget is None else budget), float(total["c"] or 0)) if total["t"] else 0.0
    parents = None
    for depth, level in enumerate(levels):
        family, own = list(levels[:depth]), list(levels[: depth + 1])
        children = nodes.groupBy(*own).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(level, weights))
        if parents is None:
            children = children.withColumn("given", F.lit(given))
        else:
            children = children.join(parents, family)
        by_need = Window.partitionBy(*family).orderBy(F.col("capacity") / F.col("weight"), level)
        before = F.coalesce(F.sum("capacity").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        share = children.withColumn("rate", (F.col("given") - before) / left)
        full = F.col("capacity") <= F.col("rate") * F.col("weight")
        # The first child that is not full sets the rate of all that follow.
        rate = F.min_by(F.when(~full, F.col("rate")), F.when(~full, F.col("capacity") / F.col("weight")))
        parents = share.withColumn("common", rate.over(Window.partitionBy(*family))).select(
            *own, F.when(full, F.col("capacity")).otherwise(F.col("common") * F.col("weight")).alias("given")
        )
    return leaves.join(parents.withColumnRenamed("given", "budget"), list(levels))


def mix(
    df: DataFrame,
    levels: Mapping[str, Column],
    budget: float | None = None,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    text: str = "text",
    doc_id: str = "doc_id",
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    tokens: Column | None = None,
) -> DataFrame:
    """The chosen documents with ``copies``: in how many epochs each is used (at least 1).

    ``levels`` names the levels of the tree, from the root, with the expression of each;
    a null value counts as ``unknown``.  ``tokens`` counts a document's tokens, null as
    none; without it they are estimated from the text.  Documents without tokens are never
    chosen.
    Equal rows are chosen together.  An input column ``copies`` is replaced; all others
    stay.
    """
    names = list(levels)
    size = estimated_tokens(F.col(f"`{text}`")) if tokens is None else F.coalesce(tokens, F.lit(0)).cast("long")
    mark = F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`"))
    keys = [F.coalesce(value, F.lit("unknown")).alias(name) for name, value in levels.items()]
    items = materialize(df.select(*keys, size.alias("tokens"), mark.alias("mark")).where("tokens > 0"), "mix_items")

    leaves = items.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents"))
    budgets = leaf_budgets(materialize(leaves, "mix_leaves"), budget, weights, names, max_epochs)
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    plan = materialize(
        budgets.select(
            *names,
            epochs.alias("epochs"),
            (F.col("budget") - epochs * F.col("tokens")).alias("rest"),
            F.ceil(F.sqrt("documents")).alias("buckets"),
        ),
        "mix_plan",
    )

    # Where the last epoch stops: sums over ranges of the random order find the range,
    # and only the documents of that range are put in order.
    place = F.xxhash64(F.lit(seed), F.col("epochs"), F.col("mark"))
    bucket = F.floor((place / float(1 << 64) + 0.5) * F.col("buckets"))
    placed = items.join(plan, names).withColumn("place", place).withColumn("bucket", bucket)
    sums = placed.groupBy(*names, "bucket", "rest").agg(F.sum("tokens").alias("held"))
    running = F.sum("held").over(Window.partitionBy(*names).orderBy("bucket"))
    edge = (
        sums.withColumn("upto", running)
        .where(F.col("upto") > F.col("rest"))
        .groupBy(*names)
        .agg(F.min(F.struct("bucket", (F.col("upto") - F.col("held")).alias("before"))).alias("edge"))
    )
    inside = placed.join(edge, names).where(F.col("bucket") == F.col("edge.bucket"))
    used = F.col("edge.before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("place"))
    stops = (
        inside.withColumn("over", used > F.col("rest")).where("over").groupBy(*names).agg(F.min("place").alias("stop"))
    )
    cuts = materialize(plan.join(edge.select(*names, "edge"), names, "left").join(stops, names, "left"), "mix_cuts")

    hidden = {n: fresh_name(df, f"_{n}") for n in (*names, "mark", "cut")}
    kept = [c for c in df.columns if c.lower() != "copies"]
    rows = df.where(size > 0).select(
        *(F.col(f"`{c}`") for c in kept),
        *(F.coalesce(value, F.lit("unknown")).alias(hidden[name]) for name, value in levels.items()),
        mark.alias(hidden["mark"]),
    )
    cut = cuts.select(
        *(F.col(n).alias(hidden[n]) for n in names), F.struct("epochs", "buckets", "edge", "stop").alias(hidden["cut"])
    )
    at = F.col(hidden["cut"])
    order = F.xxhash64(F.lit(seed), at["epochs"], F.col(hidden["mark"]))
    range_no = F.floor((order / float(1 << 64) + 0.5) * at["buckets"])
    first = F.coalesce(
        (range_no < at["edge"]["bucket"])
        | ((range_no == at["edge"]["bucket"]) & F.coalesce(order < at["stop"], F.lit(True))),
        F.lit(False),
    )
    return (
        rows.join(cut, [hidden[n] for n in names])
        .withColumn("copies", (at["epochs"] + first.cast("long")).cast("long"))
        .where("copies > 0")
        .select(*(F.col(f"`{c}`") for c in kept), "copies")
    )


def document_levels() -> dict[str, Column]:
    """The tree of the corpus documents: form of the text, language, source."""
    return {"domain": domain_of(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to the target weights.

    One row per chosen row of ``documents``: doc_id, domain, lang, source, n_tokens
    (estimated) and copies.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return mix(docs, document_levels()).select(
        "doc_id", domain_of(F.col("text")).alias("domain"), "lang", "source", estimated_tokens(F.col("text")).alias("n_tokens"), "copies"
    )
