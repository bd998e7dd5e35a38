"""Allow and block rules for web addresses, looked up in a trie.

The trie's first levels are a rule's host labels from the last to the first, the
next ones its path segments. One walk down the trie meets every rule that fits an
address, and the longest one decides. Rules are configuration, so the trie is
small and sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.columns import with_results

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """A trie of ``(verdict, rule)`` pairs, where a rule is a host followed by the start of a path.

    Of two verdicts on one rule, ``block`` holds.
    """
    trie: dict = {}
    for verdict, rule in sorted(rules):
        host, _, path = rule.partition("/")
        # The last segment may be the start of a longer one, so it is kept beside the segments.
        *whole, start = ("/" + path).split("/")
        node = trie
        for label in reversed(host.lower().split(".")):
            node = node.setdefault("labels", {}).setdefault(label, {})
        for segment in whole:
            node = node.setdefault("segments", {}).setdefault(segment, {})
        node.setdefault("rules", {})[start] = (len(rule), rule, verdict)
    return trie


def longest_rule(trie: Mapping, host: str, path: str) -> tuple[str | None, str | None]:
    """The longest rule that fits, and its verdict."""
    segments, best = path.split("/"), (0, None, None)
    for label in reversed(host.split(".")):
        trie = trie.get("labels", {}).get(label)
        if trie is None:
            break
        node = trie
        for i, segment in enumerate(segments[:-1]):
            node = node.get("segments", {}).get(segment)
            if node is None:
                break
            for start, found in node.get("rules", {}).items():
                if found[0] > best[0] and segments[i + 1].startswith(start):
                    best = found
    return best[1], best[2]


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict`` (then ``default``) to every row.

    A rule such as ``example.com/en/`` fits its host and all subdomains, if the
    path starts with the rule's. A NULL or malformed address has an empty host and
    path, and no rule fits it. Columns of ``pages`` named like the new ones are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(rule_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [longest_rule(trie.value, host, path) for host, path in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    rows = pages.select(F.struct("*").alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    rows = rows.withColumn("found", judged("host", "path"))
    return with_results(rows, "row", host=F.col("host"), path=F.col("path"), rule=F.col("found.rule"),
                        verdict=F.coalesce("found.verdict", F.lit(default)))
