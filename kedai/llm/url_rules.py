"""Allow and block lists for page urls, matched longest entry first.

The rules form a trie: first the host's labels from the right (``com``, ``example``), then the
path's segments. The trie is built once per task from a rule list that is part of the plan, so
its size is the size of the list the caller wrote, not of the data.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """One entry: applies to ``host`` and its subdomains where the url's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    paths: dict[str, UrlRule] = field(default_factory=dict)


class RuleTrie:
    """Longest match: the entry with most host labels wins, then the one with the longest path.

    Of two entries with equal host and path, a block entry wins over an allow entry.
    """

    def __init__(self, rules: Iterable[UrlRule]):
        self.hosts = _Node()
        for rule in rules:
            node = self.hosts
            for label in reversed(rule.host.lower().split(".")):
                node = node.children.setdefault(label, _Node())
            node = node.children.setdefault("/", _Node())
            *whole, last = rule.path.split("/")
            for segment in whole:
                node = node.children.setdefault(segment, _Node())
            if node.paths.get(last, rule).verdict == "allow" or rule.verdict == "block":
                node.paths[last] = rule

    def match(self, host: str, path: str) -> UrlRule | None:
        node, ends = self.hosts, []
        for label in reversed(host.split(".")):
            node = node.children.get(label)
            if node is None:
                break
            if "/" in node.children:
                ends.append(node.children["/"])
        segments = path.split("/")
        for end in reversed(ends):
            found = self._longest_path(end, segments)
            if found:
                return found
        return None

    @staticmethod
    def _longest_path(node: _Node, segments: list[str]) -> UrlRule | None:
        found = None
        for segment in segments:
            starts = [p for p in node.paths if segment.startswith(p)]
            if starts:
                found = node.paths[max(starts, key=len)]
            node = node.children.get(segment)
            if node is None:
                break
        return found


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: id, ``host``, ``path``, the deciding ``rule`` (NULL if none) and ``verdict``.

    A NULL url, or one without ``://``, has an empty host and path, which only an entry for the
    empty host could match, so it gets ``default``. Repeated rows are judged alike; other columns
    of ``pages`` are not carried.
    """

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        trie = RuleTrie(rules)
        for hosts, paths in batches:
            found = [trie.match(h, p) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame({"rule": [r.text if r else None for r in found],
                                "verdict": [r.verdict if r else default for r in found]})

    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = parts.withColumn("judged", judge("host", "path"))
    return judged.select(id_col, "host", "path", "judged.rule", "judged.verdict")
