"""URL filtering: path rules first, then a list of blocked pages.

The list may be of any length.  A blocked Bloom filter of its canonical URLs, whose size
is a parameter, goes to every executor and passes all listed URLs and a few others; an
exact join with the list then removes the false positives, so only possible hits are
ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.tables import fresh_name

#: Blocks of the Bloom filter, of 256 bits each (2 MiB): under 0.1 % false hits up to a
#: million listed URLs; longer lists only send more rows to the exact join.
FILTER_BLOCKS = 1 << 16
#: 64-bit words of a block; a URL sets one bit in each.
LANES = 4

#: Query parameters that do not change the page.
TRACKING = r"utm_[a-z]+|ref|fbclid|gclid"


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, from a path on."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _after_scheme(url: Column) -> Column:
    """The URL from its first ``://`` on, without it; null where there is none."""
    return F.when(F.contains(url, F.lit("://")), F.substring(url, F.position(F.lit("://"), url) + 3, F.length(url)))


def host_of(url: Column) -> Column:
    """The host in lower case (A-Z only); empty for null and for text without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to the query or fragment; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.``, path without a closing slash, query without tracking parameters."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, rf"(?<=^|&)(?:{TRACKING})=[^&]*(?:&|$)", ""), "&$", "")
    return F.concat(
        F.regexp_replace(host_of(url), r"^www\.", ""),
        F.regexp_replace(path_of(url), "/+$", ""),
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""),
    )


def _block(canonical: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(canonical), F.lit(blocks))


def _bits(canonical: Column) -> list[Column]:
    """One set bit for each word of the block, from a second hash."""
    spread = F.xxhash64(F.lit("bits"), canonical)
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, F.shiftrightunsigned(spread, 6 * i).bitwiseAND(63).cast("int")) for i in range(LANES)]


def bloom_filter(canonical: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """The blocks in use of a Bloom filter over the one column of ``canonical``: at most ``blocks`` rows."""
    url = F.col(canonical.columns[0])
    lanes = [bit.alias(f"lane{i}") for i, bit in enumerate(_bits(url))]
    return (
        canonical.where(url.isNotNull())
        .select(_block(url, blocks).alias("block"), *lanes)
        .groupBy("block")
        .agg(*(F.bit_or(f"lane{i}").alias(f"lane{i}") for i in range(LANES)))
    )


def in_filter(df: DataFrame, key: Column, wanted: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be among ``wanted`` (one column): all that are, and few others."""
    bloom = bloom_filter(wanted, blocks)
    within = _block(key, blocks) == bloom["block"]
    for i, bit in enumerate(_bits(key)):
        within = within & (bloom[f"lane{i}"].bitwiseAND(bit) == bit)
    return df.join(F.broadcast(bloom), within, "left_semi")


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as (rule, verdict), null where none fits."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in ordered
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    The longest rule that fits decides.  Without one, a page is blocked when its
    canonical URL is that of a URL in ``listed`` (one column; nulls and repeats do no
    harm).  Null URLs and text without ``://`` have an empty host and path and are
    allowed.  Input columns called like a new one are replaced; all others stay.
    """
    new = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c.lower() not in new]
    link = F.col(listed.columns[0])
    host, path, rule, key, hit, known = (fresh_name(pages, n) for n in ("_host", "_path", "_rule", "_key", "_hit", "_listed"))
    blocked = listed.where(F.contains(link, F.lit("://"))).select(canonical_url(link).alias(known)).distinct()
    parsed = (
        pages.select(*(pages[f"`{c}`"] for c in kept), host_of(pages[f"`{url}`"]).alias(host), path_of(pages[f"`{url}`"]).alias(path))
        .withColumn(rule, rule_for(F.col(host), F.col(path), rules))
        .withColumn(key, F.when(F.col(rule).isNull() & (F.col(host) != ""), canonical_url(F.col(f"`{url}`"))))
    )
    bloom = F.broadcast(bloom_filter(blocked))
    held = [bloom[f"lane{i}"].bitwiseAND(bit) == bit for i, bit in enumerate(_bits(F.col(key)))]
    within = _block(F.col(key), FILTER_BLOCKS) == bloom["block"]
    for lane in held:
        within = within & lane
    possible = parsed.join(bloom, within, "left_semi")
    others = parsed.join(bloom, within, "left_anti")
    confirmed = possible.join(blocked.withColumn(hit, F.lit(True)), F.col(key) == F.col(known), "left").drop(known)
    return confirmed.unionByName(others.withColumn(hit, F.lit(None).cast("boolean"))).select(
        *(F.col(f"`{c}`") for c in kept),
        F.col(host).alias("host"),
        F.col(path).alias("path"),
        F.col(rule)["rule"].alias("rule"),
        F.coalesce(F.col(rule)["verdict"], F.when(F.col(hit), "block"), F.lit("allow")).alias("verdict"),
    )
