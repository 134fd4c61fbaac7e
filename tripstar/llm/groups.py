"""Groups of linked items: connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """(item, root) for every item in ``links`` (columns a, b); the root is the group's smallest item.

    Every round hooks each root to the smallest root beside it and then follows the
    hooks one step further, so the rounds grow with the logarithm of the longest path.
    Links within a group leave the table as soon as it is known.
    """
    edges = materialize(links.where("a is not null and b is not null and a != b").select("a", "b").distinct(), "links")
    roots = materialize(edges.select(F.col("a").alias("item")).union(edges.select("b")).distinct().withColumn("root", F.col("item")), "roots")
    open_links = edges
    while True:
        both = open_links.union(open_links.select("b", "a"))
        hooks = both.groupBy("a").agg(F.min("b").alias("b")).where("b < a")
        # One more step: where the hook leads to a root that is itself hooked.
        further = hooks.select(F.col("a").alias("b"), F.col("b").alias("c"))
        hooks = materialize(hooks.join(further, "b", "left").select("a", F.coalesce("c", "b").alias("b")), "hooks")
        moved = hooks.select(F.col("a").alias("root"), F.col("b").alias("to"))
        roots = materialize(roots.join(moved, "root", "left").select("item", F.coalesce("to", "root").alias("root")), "roots")
        a = hooks.select("a", F.col("b").alias("ra"))
        b = hooks.select(F.col("a").alias("b"), F.col("b").alias("rb"))
        open_links = materialize(
            open_links.join(a, "a", "left")
            .join(b, "b", "left")
            .select(F.coalesce("ra", "a").alias("a"), F.coalesce("rb", "b").alias("b"))
            .where("a != b")
            .distinct(),
            "links",
        )
        if open_links.isEmpty():
            return roots
