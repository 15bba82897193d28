"""Judge page addresses by rules for hosts and paths, as a sort-merge range join.

With its labels reversed (``www.example.org`` becomes ``org example www``), a host
and all its subdomains are one interval of the sorted order. Pages and rules are
dealt by that key to ranges of it, a rule to every range that its interval meets,
and sorted there. One sweep then keeps a stack of the rules whose intervals are
open, nested in each other, and looks at these alone for each page. A host with
very many pages takes up several ranges and is dealt over them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.tables import sampled
from rentlake.sources.tables import table_path

LAST = "\U0010ffff"
SAMPLE_PER_RANGE = 30


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


#: Which parts of the collection to crawl on.
RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def host_key(host: str) -> str:
    """Labels from the last to the first, each closed by a character that sorts first."""
    return "".join(f"{label}\x00" for label in reversed(host.split(".")))


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def judge(rows: Iterator[tuple], stack: list[tuple[str, list[Rule]]]) -> Iterator[Rule | None]:
    """For rows (key, path, rules that open here or None) in sorted order, the longest rule that fits."""
    for key, path, opened in rows:
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        if opened:
            stack.append((key, opened))
            yield None
        else:
            yield max((r for _, rules in stack for r in rules if path.startswith(r.path)),
                      key=lambda r: (len(r.host) + len(r.path), r), default=None)


def url_verdicts(pages: DataFrame, rules: list[Rule] | None = None, otherwise: str = "allow") -> DataFrame:
    """For each row of ``pages(page_id, url)``: page_id, host, path, rule, verdict.

    A rule fits its host and all subdomains where the path starts with the rule's;
    the longest rule wins, of equal ones the last by name. ``rule`` is null, and
    the verdict is ``otherwise``, where none fits, as for a null or empty address.
    Repeated rows get equal verdicts; other columns are ignored.
    """
    spark = pages.sparkSession
    host, path = address_parts(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    by_host: dict[str, list[Rule]] = {}
    for rule in rules if rules is not None else RULES:
        by_host.setdefault(host_key(rule.host), []).append(rule)

    # Bounds of the ranges come from a sample; they affect balance, not results.
    some = sampled(pages, SAMPLE_PER_RANGE * ranges, "page_id", "url").select(host.alias("host")).collect()
    keys = sorted(host_key(r.host) for r in some)
    bounds = [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []
    copies = [(bucket, key) for key in by_host
              for bucket in range(bisect_left(bounds, key), bisect_right(bounds, key + LAST) + 1)]

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            keys = [host_key(h) for h in rows["host"]]
            first = [bisect_left(bounds, k) for k in keys]
            width = [bisect_right(bounds, k) - a + 1 for k, a in zip(keys, first)]
            yield rows.assign(key=keys, bucket=[a + s % w for a, s, w in zip(first, rows["spread"], width)],
                              opens=False)[["bucket", "key", "opens", "page_id", "host", "path"]]

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack, bucket = [], None
        for rows in batches:
            found = []
            for b, part in rows.groupby("bucket", sort=False):
                if b != bucket:
                    stack, bucket = [], b
                opened = (by_host[k] if o else None for k, o in zip(part["key"], part["opens"]))
                found += judge(zip(part["key"], part["path"], opened), stack)
            rows = rows.assign(rule=[r and r.host + r.path for r in found],
                               verdict=[r.verdict if r else otherwise for r in found])
            yield rows.loc[~rows["opens"], ["page_id", "host", "path", "rule", "verdict"]]

    columns = "bucket int, key string, opens boolean, page_id long, host string, path string"
    addresses = (parts.select(F.col("page_id").cast("long"), "host", "path",
                              F.pmod(F.xxhash64("page_id", "path"), F.lit(1 << 20)).alias("spread"))
                 .mapInPandas(dealt, columns))
    openings = spark.createDataFrame([(b, k, True, None, "", "") for b, k in copies], columns)
    return (addresses.union(openings).repartition(ranges, "bucket")
            .sortWithinPartitions("bucket", "key", F.col("opens").desc())
            .mapInPandas(sweep, "page_id long, host string, path string, rule string, verdict string"))


def url_verdicts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Which of ``pages`` to crawl on, by RULES."""
    return url_verdicts(spark.read.parquet(table_path(folder, "pages")))
