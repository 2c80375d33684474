"""URL filtering with a trie over reversed host labels and path segments.

Allow and block rules share one trie.  A URL walks its host labels from the top
domain down, and from every host node that carries rules it walks its path
segments.  The longest rule that fits decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.staging import ascii_lower

MAX_RULES = 2_000_000


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for ``host``, its subdomains, and every path that starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass
class _PathNode:
    segments: dict[str, _PathNode] = field(default_factory=dict)
    tails: list[tuple[str, UrlRule]] = field(default_factory=list)


@dataclass
class _HostNode:
    labels: dict[str, _HostNode] = field(default_factory=dict)
    paths: _PathNode | None = None


def _segments(path: str) -> list[str]:
    """``/en/a`` becomes ``/``, ``en/``, ``a``: whole segments keep their slash."""
    return re.findall(r"[^/]*/|[^/]+", path)


class RuleTrie:
    """All rules, found by reversed host labels and then by path segments."""

    def __init__(self, rules: Iterable[UrlRule]):
        self.root = _HostNode()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.labels.setdefault(label, _HostNode())
            node.paths = place = node.paths or _PathNode()
            segments = _segments(rule.path)
            tail = segments.pop() if segments and not segments[-1].endswith("/") else ""
            for segment in segments:
                place = place.segments.setdefault(segment, _PathNode())
            place.tails.append((tail, rule))

    def longest(self, host: str, path: str) -> UrlRule | None:
        """The fitting rule with the longest host and path together; of equals, the longer host, then a block."""
        best, node = None, self.root
        segments = _segments(path)
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            place, depth = node.paths, 0
            while place is not None:
                following = segments[depth] if depth < len(segments) else ""
                for tail, rule in place.tails:
                    if following.startswith(tail) and (best is None or _rank(rule) > _rank(best)):
                        best = rule
                place, depth = place.segments.get(following), depth + 1
        return best


def _rank(rule: UrlRule) -> tuple[int, int, bool]:
    return len(rule.text), len(rule.host), rule.verdict == "block"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(df: DataFrame, rules: Iterable[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``, replacing columns of those names.

    A URL that no rule fits, a null one and one without ``://`` get a null
    ``rule`` and the ``default`` verdict.  The rules are the caller's own list;
    the broadcast trie holds at most ``MAX_RULES`` of them.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; a broadcast trie takes {MAX_RULES}. Judge the URLs once per part.")
    trie = df.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [trie.value.longest(h, p) for h, p in zip(host, path)]
        return pd.DataFrame({
            "rule": pd.Series([r.text if r else None for r in found], dtype=object),
            "verdict": pd.Series([r.verdict if r else default for r in found], dtype=object),
        })

    source = df[url]
    parts = df.withColumns({"host": url_host(source), "path": url_path(source)})
    return parts.withColumn("verdict", judged("host", "path")).withColumns(
        {"rule": F.col("verdict.rule"), "verdict": F.col("verdict.verdict")})
