"""URL filters: rules for hosts and paths, then a list of single URLs.

URLs are compared in a canonical form. A blocked Bloom filter of the listed ones is a small table with
a row of bits for every block; a page's URL looks at one row. What the filter lets pass is then joined
with the list itself, so that its false positives have no effect. Most pages never reach that join.
"""

from __future__ import annotations

import string
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callpulse.llm.stored import stored

#: A block is a row of eight 64-bit words; a URL sets one bit in each.
WORDS, BITS = 8, 64
URLS_PER_BLOCK = 32
#: The filter never has more blocks than this (about 20 MB). A longer list lets more false hits pass.
MOST_BLOCKS = 1 << 18
#: Parts into which the pages of one URL are dealt for the exact join.
PARTS = 16
#: Parameters that tell where a visitor came from, not which page it is.
TRACKING = r"^(?:utm_[^=]*|gclid|fbclid|ref)(?:=|$)"


class Rule(NamedTuple):
    """``verdict`` (``allow`` or ``block``) for a host with its subdomains, where the path begins with
    ``path``. ``Rule("block", "example.com", "/de/")`` is shown as ``example.com/de/``."""
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column | str) -> Column:
    """What follows the first ``://``, up to the path, query or fragment; A to Z become small."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column | str) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: str) -> Column:
    """One form for the URLs of a page, null for what is no URL.

    Scheme, fragment, standard ports, a final dot of the host and tracking parameters go; the other
    parameters are sorted; an empty path is ``/``.
    """
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda part: (part != "") & ~part.rlike(TRACKING)))
    where = F.regexp_replace(host(url), r"\.?(?::(?:80|443)?)?$", "")
    return F.when(F.col(url).contains("://") & (where != ""), F.concat(
        where, F.when(path(url) == "", F.lit("/")).otherwise(path(url)),
        F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")))


def matching_rule(rules: list[Rule], host: str = "host", path: str = "path") -> Column:
    """``name`` and ``verdict`` of the longest rule that fits, the first of equally long ones, or null."""
    fits = lambda rule: (((F.col(host) == rule.host) | F.col(host).endswith("." + rule.host))
                         & F.col(path).startswith(rule.path))
    given = [F.when(fits(rule), F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")))
             for rule in sorted(rules, key=lambda rule: -len(rule.name))]
    return F.coalesce(*given, F.lit(None).cast("struct<name:string,verdict:string>"))


def _block(url: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), url), F.lit(blocks))


def _bit(url: str, word: int) -> Column:
    """The bit that a URL sets in a word of its block, as a number with that bit alone."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit("bits"), url), 6 * word).bitwiseAND(F.lit(BITS - 1))
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def bloom_filter(listed: DataFrame, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """The filter of the distinct strings ``listed_url``: ``block`` and its words, for blocks with some."""
    blocks = min(most_blocks, listed.count() // URLS_PER_BLOCK + 1)
    words = [F.bit_or(_bit("listed_url", k)).alias(f"word_{k}") for k in range(WORDS)]
    return (listed.groupBy(_block("listed_url", blocks).alias("block")).agg(*words)
            .withColumn("blocks", F.lit(blocks)))


def possible_hits(urls: DataFrame, bits: DataFrame) -> DataFrame:
    """Set ``key`` to null where the filter tells that it isn't listed."""
    first = bits.select("blocks").first()
    if first is None:
        return urls.withColumn("key", F.lit(None).cast("string"))
    there = reduce(lambda a, b: a & b, [F.col(f"word_{k}").bitwiseAND(_bit("key", k)) != 0 for k in range(WORDS)])
    return (urls.withColumn("block", _block("key", first["blocks"])).join(F.broadcast(bits), "block", "left")
            .withColumn("key", F.when(there, F.col("key"))).select(*urls.columns))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule] = (), most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Judge the column ``url`` of every row of ``pages``, which also has ``page_id``.

    The longest fitting rule decides. Where none fits, a URL is blocked if it is among the ``url`` of
    ``listed``. Returns ``page_id``, ``host``, ``path``, the ``rule`` that fitted and the ``verdict``
    (``allow`` or ``block``). Null URLs and texts without ``://`` have an empty host and path and are
    allowed. Repeated rows are judged alike.
    """
    known = stored(listed.select(canonical("url").alias("listed_url")).filter("listed_url is not null").distinct(), "listed-urls")
    judged = (pages.select("page_id", host("url").alias("host"), path("url").alias("path"), canonical("url").alias("key"))
              .withColumn("found", matching_rule(list(rules)))
              .withColumn("key", F.when(F.col("found").isNull(), F.col("key"))))
    judged = stored(possible_hits(judged, bloom_filter(known, most_blocks)), "possible-hits")
    hits = judged.filter("key is not null").withColumn("part", F.monotonically_increasing_id() % PARTS)
    confirmed = (hits.select("key").distinct().join(known, F.col("key") == F.col("listed_url"))
                 .select("listed_url", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("listed_part")))
    decided = hits.join(confirmed, (F.col("key") == F.col("listed_url")) & (F.col("part") == F.col("listed_part")), "left")
    result = lambda rows, is_listed: rows.select(
        "page_id", "host", "path", F.col("found.name").alias("rule"),
        F.coalesce("found.verdict", F.when(is_listed, F.lit("block")).otherwise("allow")).alias("verdict"))
    return (result(judged.filter("key is null"), F.lit(False))
            .unionByName(result(decided, F.col("listed_url").isNotNull())))
