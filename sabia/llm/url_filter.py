"""Judge page addresses by short path rules and by a long list of blocked addresses.

The list may be far larger than memory. A blocked Bloom filter of it, small
enough to broadcast, clears most pages where they are read; only possible hits
are shuffled to the exact join with the list, which removes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sabia.llm.common import ascii_lower, saved

# (host, path prefix, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Words in host names of trades whose pages are not wanted in a corpus.
UNWANTED_TRADES = ("casino", "bets", "pills")

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LANES = 4  # a block of the filter is 4 numbers of 64 bits; a key sets one bit in each


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/ ? #``, A-Z lower-cased; empty if there is none."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """One spelling for addresses of the same page: no ``www.`` or ``m.``, no final ``/`` or
    ``.html``. Null without a host."""
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^(www|m)\.", ""),
                                       F.regexp_replace(path, r"(/|\.html)$", "")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``, or null.

    A rule fits its host and all its subdomains if the path starts with the
    rule's. Rules are few and written by hand, so they are part of the
    expression.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(rule_host + prefix).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _bits(key: Column) -> list[Column]:
    draw = F.xxhash64(key, F.lit(1))
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftright(draw, 6 * lane).bitwiseAND(63).cast("int"))
            for lane in range(_LANES)]


def bloom_blocks(keys: DataFrame, key: str, bits_per_key: int = 16,
                 max_blocks: int = 1 << 18) -> tuple[DataFrame, int]:
    """A blocked Bloom filter as rows ``block, lane0..lane3``, and its number of blocks.

    It has at most ``max_blocks`` rows of 40 bytes (10 MB), however long the
    list. A list over that only lets more false positives through to the exact join.
    """
    blocks = max(1, min(max_blocks, keys.count() * bits_per_key // (64 * _LANES) + 1))
    lanes = [bit.alias(f"lane{i}") for i, bit in enumerate(_bits(F.col(key)))]
    rows = keys.select(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"), *lanes)
    return rows.groupBy("block").agg(*[F.bit_or(f"lane{i}").alias(f"lane{i}")
                                       for i in range(_LANES)]), blocks


def judge_urls(pages: DataFrame, listed: DataFrame,
               rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, listed`` for every row of ``pages``.

    ``listed`` has a column ``canonical`` of blocked addresses (see
    ``canonical_url``); repeats and nulls in it do no harm. The longest rule
    that fits decides; without one, a listed page is blocked and any other is
    allowed. A null ``url``, or one without ``://``, has an empty host and path,
    fits no rule and is never listed. Repeated rows are judged each. Only
    ``page_id`` and ``url`` are read.
    """
    keys = saved(listed.select("canonical").where(F.col("canonical").isNotNull()).distinct())
    bloom, blocks = bloom_blocks(keys, "canonical")
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path")) \
        .withColumn("canonical", canonical_url(F.col("host"), F.col("path"))) \
        .withColumn("block", F.pmod(F.xxhash64("canonical"), F.lit(blocks)))
    possible = F.col("canonical").isNotNull()
    for i, bit in enumerate(_bits(F.col("canonical"))):
        possible = possible & (F.col(f"lane{i}").bitwiseAND(bit) == bit)
    seen = parts.join(F.broadcast(bloom), "block", "left") \
        .withColumn("possible", F.coalesce(possible, F.lit(False)))
    hits = seen.where("possible").join(keys.withColumn("listed", F.lit(True)), "canonical", "left")
    columns = ["page_id", "host", "path"]
    both = hits.select(*columns, F.coalesce("listed", F.lit(False)).alias("listed")) \
        .unionAll(seen.where("NOT possible").select(*columns, F.lit(False).alias("listed")))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return both.withColumn("match", rule).select(
        *columns, F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
        .alias("verdict"), "listed")


def addresses_of_trades(pages: DataFrame, words: Sequence[str] = UNWANTED_TRADES) -> DataFrame:
    """A block list to start from: canonical addresses of the crawl's own pages whose host
    name has one of ``words`` in it."""
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    return pages.where(host.rlike("|".join(words))).select(
        canonical_url(host, path).alias("canonical"))
