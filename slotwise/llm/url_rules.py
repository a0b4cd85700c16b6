"""Allow and block rules for URLs, looked up in a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules in one trie, which bounds what every task holds.  More rules make more tries, looked up one after another.
TRIE_RULES = 500_000

#: Host and path: what follows the first ``://``, up to the path, and up to a query or fragment.
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """``allow`` or block the URLs of a host and its subdomains whose path starts with ``path`` (``/`` for any)."""

    allow: bool
    host: str
    path: str


class RuleTrie:
    """Finds the rule with the longest host, and among those the longest path."""

    def __init__(self, rules: Sequence[Rule]):
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.setdefault(("host", label), {})
            *segments, start = rule.path.split("/")
            for segment in segments:
                node = node.setdefault(("path", segment), {})
            node.setdefault("starts", {})[start] = rule

    def find(self, host: str, path: str) -> Rule | None:
        node, best = self.root, None
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            best = self._longest_path(node, path) or best
        return best

    @staticmethod
    def _longest_path(node: dict, path: str) -> Rule | None:
        best = None
        for segment in path.split("/"):
            starts = node.get("starts")
            if starts:  # rules may end inside this segment
                best = next((starts[segment[:n]] for n in range(len(segment), -1, -1) if segment[:n] in starts), best)
            node = node.get(("path", segment))
            if node is None:
                break
        return best


def _found(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    @F.pandas_udf("allow boolean, host string, path string")
    def of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        trie = RuleTrie(rules)
        for hosts, paths in batches:
            found = [trie.find(h, p) or (None, None, None) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(found, columns=["allow", "host", "path"], dtype=object)

    return of.asNondeterministic()(host, path)


def with_url_verdict(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", allow_others: bool = True) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the rule that decides) and ``verdict``.

    The verdict is ``allow`` or ``block``.  A URL that no rule fits has a null rule and is allowed unless
    ``allow_others`` is off; so is a null URL or one without ``://``, whose host and path are empty.  Only A-Z are
    lower-cased in hosts.  Repeated rows are judged alike, an empty table stays empty, and input columns named like
    the new ones are replaced.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (F.coalesce(F.regexp_extract(url_col, _PARTS, n), F.lit("")) for n in (1, 2))
    out = pages.withColumns({"_host": F.translate(host, upper, upper.lower()), "_path": path})
    tries = [rules[n : n + TRIE_RULES] for n in range(0, len(rules), TRIE_RULES)]
    for n, some in enumerate(tries):
        out = out.withColumn(f"_rule{n}", _found(F.col("_host"), F.col("_path"), some))
    ranked = [
        F.when(
            F.col(f"_rule{n}.host").isNotNull(),
            F.struct(
                F.size(F.split(f"_rule{n}.host", r"\.")).alias("labels"),
                F.length(f"_rule{n}.path").alias("size"),
                F.col(f"_rule{n}.allow").alias("allow"),
                F.concat(f"_rule{n}.host", f"_rule{n}.path").alias("rule"),
            ),
        )
        for n in range(len(tries))
    ]
    nothing = F.lit(None).cast("struct<labels: int, size: int, allow: boolean, rule: string>")
    best = F.greatest(nothing, nothing, *ranked)
    out = out.withColumn("_best", best)
    allowed = F.coalesce(F.col("_best.allow"), F.lit(allow_others))
    new = {"host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_best.rule"), "verdict": F.when(allowed, "allow").otherwise("block")}
    return out.withColumns(new).drop("_host", "_path", "_best", *(f"_rule{n}" for n in range(len(tries))))
