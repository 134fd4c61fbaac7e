"""Pairs of items that share a band, without pairing large bands all with all.

Linking works in two steps.  First every item of a large band is compared with two hubs
of the band, which joins nearly every family.  Where a large band still holds several
groups afterwards, its items outside the largest one are searched again, exactly, for
links to items of other groups.  Links inside a group would change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.session import materialize

#: In bands shared by more items than this, each item is first compared with the band's hubs.
SMALL_BAND = 16


def band_members(banded: DataFrame) -> DataFrame:
    """(band, copy, n) of all bands with two items or more; ``banded`` has ``copy`` and the array ``band``."""
    entries = banded.select("copy", F.explode("band").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    return materialize(entries.join(shared, "band"), "band_members")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of the first step.

    A band shared by few items gives all their pairs.  In a larger one every item is
    paired with two hubs of the band, chosen by how many others they meet in all bands: in
    a family of edited copies these are the original and those nearest to it.
    """
    small = members.where(F.col("n") <= SMALL_BAND).select("band", "copy")
    pairs = small.withColumnRenamed("copy", "a").join(small.withColumnRenamed("copy", "b"), "band").where("a < b").select("a", "b")
    met = members.groupBy("copy").agg(F.sum("n").alias("met"))
    large = members.where(F.col("n") > SMALL_BAND).join(met, "copy")
    luck = 1 + F.pmod(F.xxhash64("band", "copy"), F.lit(1000)) / 1000  # another hub in each band
    hubs = large.groupBy("band").agg(
        F.max(F.struct("met", "copy"))["copy"].alias("hub"),
        F.max(F.struct((F.col("met") * luck).alias("met"), "copy"))["copy"].alias("other"),
    )
    starred = large.select("band", F.col("copy").alias("a")).join(
        hubs.select("band", F.explode(F.array_distinct(F.array("hub", "other"))).alias("b")), "band"
    )
    starred = starred.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return pairs.union(starred).distinct()


def unsettled(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(copy, root, outside) of the items in large bands that hold several groups.

    ``roots`` (item, root) are the groups found so far; an item without one is a group of
    its own.  ``outside`` tells that the item is outside the largest group of some band.
    Every pair of items from different groups in such a band has one that is outside.
    """
    large = (
        members.where(F.col("n") > SMALL_BAND)
        .join(roots.withColumnRenamed("item", "copy"), "copy", "left")
        .select("band", "copy", F.coalesce("root", "copy").alias("root"))
    )
    sizes = large.groupBy("band", "root").agg(F.count("*").alias("n"))
    split = sizes.groupBy("band").agg(F.max(F.struct("n", "root"))["root"].alias("largest"), F.count("*").alias("groups"))
    rows = large.join(split.where("groups > 1"), "band")
    found = rows.groupBy("copy").agg(F.first("root").alias("root"), F.max(F.col("root") != F.col("largest")).alias("outside"))
    return materialize(found, "unsettled")


def across(keyed: DataFrame, outline: str, near: Callable[[Column, Column], Column], lead: str | None = None) -> DataFrame:
    """Pairs (a, b), a < b, of items from different groups that share a key; one of them is outside.

    ``keyed`` has ``copy``, ``root``, ``outside``, ``key`` and the column ``outline``, from
    which ``near`` tells whether two items can be linked at all.  With ``lead``, a column that says for each row
    whether it may lead a pair, only pairs with a leading row are made.
    """
    def named(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(*(F.col(c).alias(f"{c}_{side}") for c in ("key", "copy", "root")), F.col(outline).alias(side))

    def paired(outside: DataFrame, others: DataFrame) -> DataFrame:
        x, y = named(outside, "x"), named(others, "y")
        pairs = x.join(y, (F.col("key_x") == F.col("key_y")) & (F.col("root_x") != F.col("root_y")) & near(F.col("x"), F.col("y")))
        return pairs.select(F.least("copy_x", "copy_y").alias("a"), F.greatest("copy_x", "copy_y").alias("b"))

    outside = keyed.where("outside")
    if lead is None:
        return paired(outside, keyed).distinct()
    return paired(outside.where(lead), keyed).union(paired(outside, keyed.where(lead))).distinct()
