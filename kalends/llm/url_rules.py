"""Allow and block rules for page addresses, held in a trie over host labels and path segments.

The trie is walked from the last host label to the first, and from there along
the path's segments, so one address costs as many steps as it has parts, however
many rules there are.  Of all rules that fit, the most specific one decides:
first by its number of host labels, then by the length of its path.
"""

from __future__ import annotations

from typing import Iterable, NamedTuple, Optional

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The trie is copied to every executor, so the number of rules is checked.
MAX_RULES = 1_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``pattern`` is a host and the start of a path, such as ``example.net/en/``."""

    verdict: str
    pattern: str


def build_trie(rules: Iterable[Rule]) -> dict:
    """Nested host nodes: ``hosts`` by label, ``paths`` by complete segment, ``ends`` by last partial segment.

    When the same pattern is both allowed and blocked, it is blocked.
    """
    root: dict = {"hosts": {}}
    for rule in rules:
        host, slash, path = rule.pattern.partition("/")
        node = root
        for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".")):
            node = node["hosts"].setdefault(label, {"hosts": {}})
        *whole, partial = (slash + path).split("/")
        step = node.setdefault("path", {"next": {}, "ends": {}})
        for segment in whole:
            step = step["next"].setdefault(segment, {"next": {}, "ends": {}})
        if rule.verdict == "block" or partial not in step["ends"]:
            step["ends"][partial] = rule
    return root


def longest_match(trie: dict, host: str, path: str) -> Optional[Rule]:
    """The most specific rule whose host is ``host`` or a parent of it and whose path starts ``path``."""
    best, node, segments = None, trie, path.split("/")
    for label in reversed(host.split(".")):
        node = node["hosts"].get(label)
        if node is None:
            break
        found, step = None, node.get("path")
        for segment in segments:
            if step is None:
                break
            fits = [partial for partial in step["ends"] if segment.startswith(partial)]
            if fits:
                found = step["ends"][max(fits, key=len)]
            step = step["next"].get(segment)
        best = found or best
    return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    The host is what stands between the first ``://`` and the next ``/``, ``?``
    or ``#``, in lower case; the path runs on to ``?`` or ``#``.  An address that
    is null or has no ``://`` has an empty host and path, so no rule fits it.
    Where no rule fits, ``rule`` is null and ``verdict`` is ``default``.  Input
    columns of the four names are replaced.  More than ``MAX_RULES`` rules are
    refused, since every executor holds them all.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be copied to every executor")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [longest_match(trie.value, h, p) for h, p in zip(host, path)]
        return pd.DataFrame(
            {"rule": [r and r.pattern for r in found], "verdict": [r.verdict if r else default for r in found]},
            dtype=object,
        )

    address = F.coalesce(F.col(url), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (
        pages.withColumns(
            {
                "host": F.translate(F.regexp_extract(address, parts, 1), UPPER, LOWER),
                "path": F.regexp_extract(address, parts, 2),
            }
        )
        .withColumn("rule", judge("host", "path"))
        .withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")})
    )
