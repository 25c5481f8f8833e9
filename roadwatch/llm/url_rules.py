"""Allowing and blocking URLs by host and path rules, as a sort-merge range join.

A host's labels are reversed (``a.example.net`` becomes ``net.example.a.``), so all
subdomains of a rule's host form one interval of sorted keys.  URLs and rules are
dealt out by key ranges and sorted; one sweep per range keeps a stack of the rules
whose interval is open, and only those are compared with a URL's path.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.columns import text_function
from roadwatch.llm.ranges import range_count, split_points

ALLOW, BLOCK = "allow", "block"
# Sorts after every character that a host can hold.
_LAST = "\U0010ffff"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(_lower_ascii(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def judge_urls(pages: DataFrame, id_col: str, url_col: str, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """The rule that decides about each URL, and its verdict.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains where the URL's path starts with the rule's path; the longest host and
    path together win, then the longer host, then ``block``.  Returns one row per
    input row: the id, ``host``, ``path``, ``rule`` (host and path, null if none fits) and
    ``verdict`` (``default`` if none fits).  Null URLs and URLs without ``://`` have an empty
    host and path.  Rules with a null host or path are ignored.

    Ranges are cut by host and path, so pages of one popular host spread over many tasks,
    and rows of one repeated URL over all ranges that it fills.  A rule goes to every
    range that its interval touches.
    """
    url = F.col(url_col).cast("string")
    urls = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host"))).withColumn("place", F.concat("key", "path"))
    bounds = split_points(urls, "place", range_count(pages))

    def url_range():
        def each(place: str, draw: int) -> list[int]:
            low, high = bisect_left(bounds, place), bisect_right(bounds, place)
            return [low + draw % (high - low + 1)]

        return each

    def rule_ranges():
        return lambda key: [*range(bisect_left(bounds, key), bisect_right(bounds, key + _LAST) + 1)]

    ranges = "array<int>", pa.list_(pa.int32())
    key = host_key(_lower_ascii(F.col("host")))
    sides = [
        urls.select(text_function(url_range, *ranges)(F.col("place"), F.pmod(F.xxhash64("id", "place"), F.lit(1 << 30))).alias("ranges"),
                    "key", F.lit(1).alias("is_url"), "id", "host", "path", F.lit(None).cast("string").alias("verdict")),
        rules.where("host is not null and path is not null").select(
            text_function(rule_ranges, *ranges)(key).alias("ranges"), key.alias("key"), F.lit(0).alias("is_url"),
            F.lit(None).cast(pages.schema[id_col].dataType).alias("id"), _lower_ascii(F.col("host")).alias("host"), "path", "verdict"),
    ]
    kind = pages.schema[id_col].dataType.simpleString()
    return (
        sides[0].unionByName(sides[1])
        .select(F.explode("ranges").alias("range"), "key", "is_url", "id", "host", "path", "verdict")
        .repartitionById(len(bounds) + 1, F.col("range"))
        .sortWithinPartitions("key", "is_url")
        .select("key", "is_url", "id", "host", "path", "verdict")
        .mapInArrow(lambda batches: _sweep(batches, default), f"id {kind}, host string, path string, rule string, verdict string")
        .withColumnRenamed("id", id_col)
    )


class _OpenHost:
    """The rules of one host whose interval is open, by path."""

    def __init__(self, key: str):
        self.key, self.paths = key, {}

    def add(self, host: str, path: str, verdict: str) -> None:
        if self.paths.get(path, ("", ""))[1] != BLOCK:
            self.paths[path] = host + path, verdict

    def best(self, path: str) -> tuple[str, str] | None:
        if len(self.paths) <= len(path):
            return max((found for start, found in self.paths.items() if path.startswith(start)), key=lambda f: len(f[0]), default=None)
        return next((self.paths[path[:n]] for n in range(len(path), -1, -1) if path[:n] in self.paths), None)


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key, rules before URLs of the same key; yields the judged URLs."""
    open_hosts: list[_OpenHost] = []
    for batch in batches:
        rules, verdicts, urls = [], [], []
        keys, is_url, _, hosts, paths, given = (c.to_pylist() if i != 2 else None for i, c in enumerate(batch.columns))
        for row, key in enumerate(keys):
            while open_hosts and not key.startswith(open_hosts[-1].key):
                open_hosts.pop()
            if not is_url[row]:
                if not open_hosts or open_hosts[-1].key != key:
                    open_hosts.append(_OpenHost(key))
                open_hosts[-1].add(hosts[row], paths[row], given[row])
                continue
            fitting = [found for rule in reversed(open_hosts) if (found := rule.best(paths[row]))]
            rule, verdict = max(fitting, key=lambda f: len(f[0]), default=(None, default))
            urls.append(row)
            rules.append(rule)
            verdicts.append(verdict)
        judged = batch.take(pa.array(urls, pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [judged.column(2), judged.column(3), judged.column(4), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
            ["id", "host", "path", "rule", "verdict"])
