"""Block and allow urls by host and path rules, with a sort-merge range join.

Turning ``www.example.net`` into the key ``net.example.www.`` makes a rule for a host
and all its subdomains an interval of keys: those that start with the rule's own.
Urls are dealt into ranges of keys, and each rule goes to every range that its
interval reaches. Within a range, rules and urls are read in key order while a
stack keeps the rules whose intervals are open; they are always nested. The
longest open rule whose path begins the url's path decides.

A range boundary can repeat: a host with a large share of all urls then spreads over
several ranges.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Ranges for each shuffle partition, and sampled keys that place the boundary of each.
RANGES, SAMPLED = 4, 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LAST = "\U0010ffff"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """``(page_id, host, path, rule, verdict)``, one row per row of ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block). The rule
    with the longest text, host and path together, wins; then the one with the
    longer host, then a block. ``rule`` is that text, or null where no rule fits; the
    verdict is then ``otherwise``. Null urls and urls without ``://`` have an empty
    host and path. Rules without a host fit nothing.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    urls = urls.withColumn("key", _key(F.col("host")))
    ranges = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted(r["key"] for r in urls.select("key").orderBy(F.rand(11)).limit(ranges * SAMPLED).collect())
    bounds = sample[SAMPLED - 1 : -1 : SAMPLED]

    @F.pandas_udf("int")
    def url_range(keys: pd.Series, salt: pd.Series) -> pd.Series:
        first = [bisect_left(bounds, k) for k in keys]
        return pd.Series([i + s % (bisect_right(bounds, k, i) - i + 1) for k, i, s in zip(keys, first, salt)], dtype="int32")

    @F.pandas_udf("array<int>")
    def rule_ranges(keys: pd.Series) -> pd.Series:
        return pd.Series([list(range(bisect_left(bounds, k), bisect_right(bounds, k + _LAST) + 1)) for k in keys])

    salt = F.pmod(F.xxhash64("page_id", "path"), F.lit(1 << 30))
    dealt_urls = urls.select(url_range("key", salt).alias("range"), "key", F.lit(True).alias("is_url"), "page_id", "host", "path", F.lit("").alias("verdict"))
    clean = rules.where("host != ''").select(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict").distinct()
    dealt_rules = clean.withColumn("key", _key(F.col("host"))).select(
        F.explode(rule_ranges("key")).alias("range"), "key", F.lit(False).alias("is_url"), F.lit(None).cast(urls.schema["page_id"].dataType).alias("page_id"), "host", "path", "verdict"
    )

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # For each open host: its key, the text it adds to a rule, and the verdicts by path.
        open_rules: list[tuple[str, str, dict[str, str]]] = []
        at = None
        for batch in batches:
            found = []
            for where, key, is_url, host, path, verdict in zip(*(batch[c] for c in ("range", "key", "is_url", "host", "path", "verdict"))):
                if where != at:
                    open_rules.clear()
                    at = where
                while open_rules and not key.startswith(open_rules[-1][0]):
                    open_rules.pop()
                if is_url:
                    found.append(_longest(open_rules, path))
                    continue
                if not open_rules or open_rules[-1][0] != key:
                    open_rules.append((key, host, {}))
                paths = open_rules[-1][2]
                paths[path] = BLOCK if BLOCK in (verdict, paths.get(path)) else verdict
            pages = batch[batch["is_url"]]
            rule, verdict = zip(*found) if found else ((), ())
            yield pages[["page_id", "host", "path"]].assign(rule=list(rule), verdict=[v or otherwise for v in verdict])

    kind = urls.schema["page_id"].dataType.simpleString()
    return (
        dealt_urls.union(dealt_rules)
        .repartition("range")
        .sortWithinPartitions("range", "key", "is_url")
        .mapInPandas(sweep, f"page_id {kind}, host string, path string, rule string, verdict string")
    )


def _longest(open_rules: list[tuple[str, str, dict[str, str]]], path: str) -> tuple[str | None, str | None]:
    """The text and verdict of the longest rule that fits ``path``; hosts are ordered from short to long."""
    best: tuple[str | None, str | None] = (None, None)
    for _, host, paths in open_rules:
        for size in sorted({len(p) for p in paths if len(p) <= len(path)}, reverse=True) if len(paths) > 1 else map(len, paths):
            if path[:size] in paths:
                if best[0] is None or len(host) + size >= len(best[0]):
                    best = host + path[:size], paths[path[:size]]
                break
    return best
