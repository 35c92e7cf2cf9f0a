"""How far the sources of a language differ in their words, exactly and for any number of sources.

Each source of a language gives every common term a smoothed share, a whole
number of billionths.  The divergence of two sources is the sum of the
differences of their shares over all common terms.

All pairs of sources are compared in a cube: sources are dealt into blocks and
terms into blocks, and one task owns a cell (source block, source block, term
block).  It holds the two slices of shares that meet there, adds up the
differences over its own terms, and the sums are then added along the term
axis.  A task's memory is bounded by the block sizes; only common terms, not
texts, are copied to the cells of their source block.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kalends.llm.words import word_blocks, word_table
from kalends.operators.attach import bounded_broadcast
from kalends.sources.store import work_dir

UNIT = 1_000_000_000  # shares are counted in billionths
SMOOTHING = 5
SOURCES_A_BLOCK, TERMS_A_BLOCK = 32, 8_192
# Distinct terms that a task holds before it passes their counts on.
TERMS_A_TASK = 300_000

_LETTERS = word_table(digits=False)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents that hold it, per language and source."""
    found, held = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in found.items():
            docs = held[lang, source]
            names = [pa.array([name] * len(counts), pa.string()) for name in (lang, source)]
            numbers = [pa.array(found, pa.int64()) for found in (counts.values(), map(docs.__getitem__, counts))]
            terms = pa.array(counts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*names, terms, *numbers], ["lang", "source", "term", "n", "docs"])
        found.clear()
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c] for c in ("lang", "source", "text"))):
            key, own = (lang.as_py(), source.as_py()), set()
            for words in word_blocks(text.as_py(), _LETTERS):
                found[key].update(words)
                own.update(words)
            if own:
                held[key].update(own)
        if sum(map(len, found.values())) > TERMS_A_TASK:
            yield from counted()
    yield from counted()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + the whole billionths of ``(n + 5) / (total + 5 * terms)``, in integers that can't overflow."""
    wide = lambda c: c.cast("decimal(27,0)")
    whole = F.call_function("div", UNIT * wide(n + SMOOTHING), F.greatest(wide(total + SMOOTHING * terms), F.lit(1)))
    return whole + 1


def _cell_sums(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The differences of all source pairs of one cell, summed over the terms of its block."""
    _, left, right, _ = key
    sources = rows[rows["term"].isna()].reset_index(drop=True)
    shares = rows[rows["term"].notna()]
    place = pd.Series(sources.index, index=sources["source"])
    terms, names = pd.factorize(shares["term"])
    table = np.repeat(sources["share"].to_numpy(np.int64)[:, None], len(names), axis=1)
    table[place[shares["source"]].to_numpy(), terms] = shares["share"].to_numpy(np.int64)
    first, second = ((sources["block"] == block).to_numpy() for block in (left, right))
    parts = []
    for at in np.flatnonzero(first):
        others = np.flatnonzero(second & (np.arange(len(sources)) > at) if left == right else second)
        parts.append(pd.DataFrame({"a": sources["source"][at], "b": sources["source"][others], "part": np.abs(table[others] - table[at]).sum(1)}))
    return pd.concat([pd.DataFrame({"a": [], "b": [], "part": []}), *parts]).assign(lang=key[0], terms=len(names))


def _pairs(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item``, ``value``: the divergence of every ordered pair of sources of a language."""
    blocks = lambda size, of: F.greatest(F.ceil(F.col(size) / of), F.lit(1)).cast("int")
    groups = groups.withColumns({"blocks": blocks("sources", SOURCES_A_BLOCK), "layers": blocks("terms", TERMS_A_BLOCK)})
    groups = groups.withColumn("block", F.pmod(F.xxhash64("source"), F.col("blocks")).cast("int"))
    # Each source stands in every layer with the share of terms that it lacks.
    absent = groups.select("lang", "source", "block", "blocks", F.lit(None).cast("string").alias("term"),
                           F.col("base").alias("share"), F.explode(F.sequence(F.lit(0), F.col("layers") - 1)).alias("layer"))
    placed = groups.select("lang", "source", "block", "blocks", "layers")
    present = cells.join(placed, ["lang", "source"]).select(
        "lang", "source", "block", "blocks", "term", "share", F.pmod(F.xxhash64("term"), F.col("layers")).cast("int").alias("layer"))
    slices = absent.unionByName(present).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    slices = slices.select("lang", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "layer", "source", "block", "term", "share")
    sums = slices.groupBy("lang", "left", "right", "layer").applyInPandas(_cell_sums, "lang string, a string, b string, part long, terms long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("part").alias("part"), F.sum("terms").alias("seen"))
    both = sums.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "part", "seen").union(sums.select("lang", "b", "a", "part", "seen"))
    base = groups.select("lang", "source", "base", "terms")
    both = both.join(base, ["lang", "source"]).join(base.select("lang", F.col("source").alias("item"), F.col("base").alias("other")), ["lang", "item"])
    # Terms that neither source of a cell holds differ by the two bases.
    return both.select("lang", "source", "item", (F.col("part") + (F.col("terms") - F.col("seen")) * F.abs(F.col("base") - F.col("other"))).alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """How each source of ``docs`` (lang, source, text) differs from the others of its language, and by which terms.

    Terms are runs of letters; a language keeps those in at least ``min_docs`` of
    its documents.  ``part`` is ``pair`` for the divergence from another source,
    named by ``item``, or ``term`` for one of the ``top_terms`` terms that the
    source uses more than its language does.  ``rank`` starts from 1 in each part.
    Null texts, languages and sources count as empty ones; other columns are not
    read, and repeated rows count each time.  Sources without terms are compared
    like any other.  An empty table gives no rows.
    """
    work_dir(docs.sparkSession)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = docs.withColumn("text", F.col("text").cast("binary"))
    counts = counts.mapInArrow(_count, "lang string, source string, term string, n long, docs long").checkpoint()
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("everywhere")).filter(F.col("docs") >= min_docs)
    kept = kept.drop("docs").checkpoint()
    cells = counts.join(bounded_broadcast(kept), ["lang", "term"]).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.first("everywhere").alias("everywhere")).checkpoint()

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    groups = groups.join(docs.select("lang", "source").distinct().groupBy("lang").agg(F.count("*").alias("sources")), "lang").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"])
    groups = groups.withColumn("base", _share(F.lit(0), F.col("total"), F.col("terms"))).checkpoint()

    cells = cells.join(groups.select("lang", "source", "total", "terms", "lang_total"), ["lang", "source"])
    cells = cells.withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    usual = _share(F.col("everywhere"), F.col("lang_total"), F.col("terms"))
    terms = cells.select("lang", "source", F.col("term").alias("item"), (F.col("share") - usual).alias("value")).filter("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(_pairs(cells, groups), "pair").union(ranked(terms, "term").filter(F.col("rank") <= top_terms))
