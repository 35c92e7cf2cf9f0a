"""Secrets in running text: fixed token formats, and credential values that are hard to guess.

Three formats are found wherever they stand.  Values that follow a credential
word (``password``, ``pwd``, ``passphrase`` ...) or stand in the user part of an
address are also priced: the cheapest way to guess a value is a sequence of
common words, dates, repeats, keyboard walks and brute-force spans, found by
dynamic programming.  Common are the words that people put in passwords, and
those that most documents hold.  A value whose cheapest sequence still takes many guesses
is reported as ``strong``; ``changeme`` or ``qwerty123`` are not.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache
from typing import Callable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kalends.sources.store import work_dir

KINDS = ("assign", "access", "hex", "strong")

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# A credential word and its value, or the password in user:password@host.
CONTEXT = re.compile(
    r"""(?ai:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|access|private)[_-]?key|credentials?|bearer)"""
    r"""["']?\x20*[:=]\x20*["']?([^\s"',;<>]{6,})|://[^\s/:@]+:([^\s/@]{6,})@"""
)

# Words that people put in passwords, most common first.
COMMON_WORDS = (
    "password pass admin letmein welcome login secret qwerty master changeme default test guest root user hello "
    "love dragon monkey football baseball princess sunshine shadow superman batman summer winter spring autumn "
    "monday friday january march april june july august september october november december example sample "
    "token temp demo public private server database system office home company service access manager "
    "michael jennifer jordan thomas robert daniel andrew charlie angel flower purple orange silver golden "
    "computer internet google money soccer hockey tigger ginger pepper cookie cheese banana apple"
).split()
WORD_RANK = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
LONGEST_WORD = 24
WORD = re.compile(rf"\b[^\W\d_]{{3,{LONGEST_WORD}}}\b")
# Words taken from documents at most, and those that a task counts before it passes them on.
MOST_WORDS, WORDS_A_TASK = 50_000, 200_000
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
PLAIN = str.maketrans("@4301!5$7", "aaeoiisst")
DATE = re.compile(r"(?:(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])(?:[-./]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:19|20)?\d\d)")
LONGEST_DATE = 10
JOIN_COST = 0.3  # each further part of a sequence doubles the guesses


def _symbols(char: str) -> int:
    """How many characters someone who guesses one like ``char`` has to try."""
    return 10 if char.isdigit() else 26 if char.isalpha() else 33


def _words(text: str) -> set[str]:
    """The words of ``text`` without those of its credential values, which would make a repeated secret a word."""
    values = " ".join(m[1] or m[2] for m in CONTEXT.finditer(text)) if "=" in text or ":" in text else ""
    return set(WORD.findall(text.lower())) - set(WORD.findall(values.lower()))


def word_ranks(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """The rank of each common word: first ``COMMON_WORDS``, then up to ``MOST_WORDS`` that most of ``docs`` hold.

    Documents without words add none, so an empty table gives ``COMMON_WORDS`` alone.
    """
    work_dir(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for own in batch["text"]:
                seen.update(_words(own))
                if len(seen) > WORDS_A_TASK:
                    yield pd.DataFrame(seen.items(), columns=["word", "n"])
                    seen = Counter()
        if seen:
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    texts = docs.select(F.col(text).alias("text")).filter("text IS NOT NULL")
    counted = texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = counted.withColumn("level", F.floor(8 * F.log2("n")).cast("int")).checkpoint()
    least, total = math.inf, 0
    for level, size in sorted(counted.groupBy("level").count().collect(), reverse=True):  # a few hundred rows
        total += size
        if total > MOST_WORDS:
            break
        least = level
    words = [] if least == math.inf else counted.filter(F.col("level") >= least).collect()
    ordered = [r.word for r in sorted(words, key=lambda r: (-r.n, r.word)) if r.word not in WORD_RANK]
    return WORD_RANK | {word: rank for rank, word in enumerate(ordered, len(WORD_RANK) + 1)}


def _span_cost(low: str, plain: str, start: int, end: int, ranks: dict[str, int]) -> float:
    """log10 of the guesses for ``value[start:end]`` as one word, date or keyboard walk; infinite if it is none."""
    part, cost = low[start:end], math.inf
    if end - start <= LONGEST_WORD:
        rank = ranks.get(part)
        if rank is None and plain[start:end] in ranks:
            rank = 2 * ranks[plain[start:end]]
        if rank:
            cost = math.log10(rank + 1)
    if 4 <= end - start <= LONGEST_DATE and DATE.fullmatch(part):
        cost = min(cost, math.log10(200 if end - start == 4 else 200 * 365))
    if end - start >= 3 and any(part in row or part[::-1] in row for row in KEY_ROWS):
        cost = min(cost, math.log10(40 * (end - start)))
    return cost


def guess_cost(value: str, ranks: dict[str, int] = WORD_RANK) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes; 0 for an empty one."""
    low = value.lower() if len(value.lower()) == len(value) else value
    plain, size = low.translate(PLAIN), len(value)
    best = [0.0] + [math.inf] * size
    widest = max(LONGEST_WORD, LONGEST_DATE, 26)
    same = [0] * 9  # for each length of a unit, how many characters up to here equal the one a unit before
    for end in range(1, size + 1):
        # A brute-force span grows by one character at its character class's price.
        best[end] = best[end - 1] + math.log10(_symbols(value[end - 1]))
        for start in range(max(0, end - widest), end - 2):
            cost = best[start] + _span_cost(low, plain, start, end, ranks) + JOIN_COST * (start > 0)
            best[end] = min(best[end], cost)
        # A repeat costs its unit once, and the number of times.
        for unit in range(1, 9):
            same[unit] = same[unit] + 1 if end > unit and low[end - 1] == low[end - 1 - unit] else 0
            times = same[unit] // unit + 1
            if times > 1 and times * unit >= 3:
                start = end - times * unit
                once = sum(math.log10(_symbols(c)) for c in value[end - unit : end])
                best[end] = min(best[end], best[start] + once + math.log10(times) + JOIN_COST * (start > 0))
    return best[size]


def find_spans(text: str, min_cost: float, price: Callable[[str], float] = guess_cost) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of every secret in ``text``, in order; the kind is an index into ``KINDS``.

    Every span of a fixed format is kept; spans of different kinds may overlap.
    """
    spans = [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    if "=" in text or ":" in text:
        spans += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        for m in CONTEXT.finditer(text):
            group = 1 if m[1] is not None else 2
            if price(m[group]) >= min_cost:
                spans.append((m.start(group), m.end(group), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def secret_spans(text: Column, min_cost: float = 10.0, ranks: Broadcast | None = None) -> Column:
    """Array of ``struct(kind, start, end)`` with the secrets of ``text`` in order of their start.

    Positions count characters and the end is exclusive.  Null and empty texts
    have an empty array.  ``min_cost`` is the log10 of the guesses from which a
    credential value counts as ``strong``.  ``ranks`` holds what ``word_ranks``
    returns; without it, only ``COMMON_WORDS`` count as words.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WORD_RANK if ranks is None else ranks.value
        price = lru_cache(maxsize=50_000)(lambda value: guess_cost(value, known))
        for texts in batches:
            yield pd.Series(
                [[{"kind": KINDS[k], "start": s, "end": e} for s, e, k in find_spans(t or "", min_cost, price)] for t in texts],
                dtype=object,
            )

    return spans(F.coalesce(text, F.lit("")))
