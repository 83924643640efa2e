"""Allow and block lists of URLs, looked up through a blocked Bloom filter and an exact join."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit blocks of the filter. It is broadcast, and never has more rows than this.
BLOCKS = 1 << 18
BITS_PER_KEY = 4


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    found = lambda group: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(found(1), ascii_uppercase, ascii_lowercase), found(2)


def _block(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS))


def _bits(key: str) -> Column:
    """The bits that a key sets in its block: six bits of a hash name each."""
    drawn, one = F.xxhash64(F.lit(1), key), F.lit(1).cast("long")
    places = (F.shiftright(drawn, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(BITS_PER_KEY))
    return reduce(Column.bitwiseOR, (F.call_function("shiftleft", one, place) for place in places))


def bloom_filter(keys: DataFrame) -> DataFrame:
    """``block`` and ``bits`` of a blocked Bloom filter over the column ``key``: at most ``BLOCKS`` rows."""
    return keys.select(_block("key").alias("block"), _bits("key").alias("_set")).groupBy("block").agg(F.bit_or("_set").alias("bits"))


def possible_hits(keys: DataFrame, bloom: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose ``key`` may be in the filter. None that is in it is lost."""
    probes = keys.withColumn("_wanted", _bits("key")).withColumn("block", _block("key"))
    passed = probes.join(F.broadcast(bloom), "block").where(F.col("bits").bitwiseAND(F.col("_wanted")) == F.col("_wanted"))
    return passed.select(*keys.columns)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], listed: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` are hand-written triples of host, path and verdict. A rule fits
    its host and all subdomains where the URL's path starts with the rule's.
    The longest fitting rule decides (of two as long, the later by code point).
    Without a rule, a page is blocked if its canonical URL, host and path, is
    in ``listed`` (column ``url``, of any size), else allowed.

    Each distinct URL is looked up once under every name that an entry could
    have. The Bloom filter drops nearly all names before the exact join.

    A null URL, or one without ``://``, has an empty host and path and is
    allowed. Repeated rows are judged each; an empty table gives no rows.
    """
    host, path = url_parts("url")
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    entries = pages.sparkSession.createDataFrame([(h + p, len(h + p), v) for h, p, v in rules], "key string, rank int, verdict string")
    if listed is not None:
        exact = listed.select(F.concat(F.lit("="), "url").alias("key"), F.lit(0).alias("rank"), F.lit("block").alias("verdict"))
        entries = entries.unionByName(exact.where("key is not null").distinct())

    # A rule can't fit more of a host than the longest rule has labels.
    most = max((h.count(".") + 1 for h, _, _ in rules), default=1)
    dots = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit("")))
    levels = F.sequence(F.lit(1), F.least(dots + 1, F.lit(most)))
    domains = F.transform(levels, lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    lengths = sorted({len(p) for _, p, _ in rules})
    starts = F.array_compact(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]))
    names = F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))
    canonical = F.array(F.concat(F.lit("="), "host", "path"))
    keys = urls.select("host", "path").distinct().select("host", "path", F.explode(F.concat(names, canonical)).alias("key"))

    hits = possible_hits(keys, bloom_filter(entries)).join(entries, "key")
    best = hits.groupBy("host", "path").agg(F.max(F.struct("rank", "key", "verdict")).alias("best"))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best.rank") > 0, F.col("best.key")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )
