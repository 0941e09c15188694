"""Allow or block web addresses by host rules and by a list of known addresses.

Listed addresses are brought to one canonical form and set a few bits each in a blocked
Bloom filter: one row of four words for each block. The filter has a fixed largest size, so it
can be sent to every executor; addresses that it lets through may be listed, and a join
with the list itself decides. All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 4
#: 32 bytes a block: at most 2 MB are sent to an executor, however long the list is.
MOST_BLOCKS = 65_536
KEYS_PER_BLOCK = 16

ALLOW, BLOCK = "allow", "block"
_LEFT_OUT = r"(?i)(^|&)(utm_[^&=]*|gclid|fbclid|ref)(=[^&]*)?(?=&|$)"


def host(url: Column) -> Column:
    """What lies between the first :// and the next /, ?, # or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host, up to ?, # or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """Host without www., path without a last slash, and the query without tracking fields.
    The scheme, default port and fragment don't count. NULL without ://."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, _LEFT_OUT, ""), "^&+|&+$", "")
    short = F.regexp_replace(F.regexp_replace(host(url), r"^www\.", ""), r":(80|443)$", "")
    address = F.concat(short, F.regexp_replace(path(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(url.contains("://"), address)


def matching_rule(host_: Column, path_: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest fitting rule, NULL if none fits.

    Rules are (verdict, "host/path"): they hold for the host and all its subdomains where the path starts alike.
    """
    rule = verdict = F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):  # the last one written is asked first
        name, _, start = text.partition("/")
        fits = ((host_ == name) | host_.endswith("." + name)) & path_.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _masks(key: Column) -> list[Column]:
    """One bit for each word of the key's block."""
    bits = F.xxhash64(key, F.lit("bits"))
    return [_bit(F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(WORDS)]


def _bit(at: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), at)


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """(block, w0, ..., w3) of a table with column `address`; blocks without an address have no row."""
    masks = _masks(F.col("address"))
    return listed.groupBy(_block(F.col("address"), blocks).alias("block")).agg(
        *[F.bit_or(m).alias(f"w{i}") for i, m in enumerate(masks)])


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of `pages` (page_id, url).

    A rule's verdict comes first; else addresses in `listed` (column url) are blocked and all
    others allowed. NULL and malformed addresses are in no list. Repeated rows are judged alike.
    """
    known = listed.select(canonical(F.col("url")).alias("address")).filter(F.col("address").isNotNull()).distinct()
    blocks = min(MOST_BLOCKS, max(1, -(-known.count() // KEYS_PER_BLOCK)))
    filter_ = F.broadcast(bloom_filter(known, blocks))  # at most MOST_BLOCKS rows
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = (
        pages.select("page_id", "url").withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
        .select("page_id", "host", "path", rule.alias("rule"), verdict.alias("by_rule"),
                canonical(F.col("url")).alias("address"))
        .withColumn("block", _block(F.col("address"), blocks))
        .join(filter_, "block", "left")
    )
    passes = F.lit(True)
    for i, mask in enumerate(_masks(F.col("address"))):
        passes = passes & (F.col(f"w{i}").bitwiseAND(mask) != 0)
    # Only addresses that pass keep their join key; the others match nothing.
    asked = judged.withColumn("asked", F.when(F.coalesce(passes, F.lit(False)) & F.col("by_rule").isNull(), F.col("address")))
    known = known.withColumnRenamed("address", "found")
    possible = asked.filter(F.col("asked").isNotNull()).join(known, F.col("asked") == F.col("found"), "left")
    method = F.when(F.col("found").isNotNull(), BLOCK).otherwise(ALLOW)
    columns = ["page_id", "host", "path", "rule"]
    rest = asked.filter(F.col("asked").isNull()).select(*columns, F.coalesce("by_rule", F.lit(ALLOW)).alias("verdict"))
    return rest.union(possible.select(*columns, method.alias("verdict")))
