"""Benchmark items inside documents, found with built-in Spark functions only.

Every stretch of a document that is as long as an item and shares a run of five
words with one is a window to look at; windows without such a run can't be
similar enough.  Windows and items get 64-bit fingerprints in which similar sets
of word runs differ in few bits (SimHash).  Fingerprints are cut into one block
more than bits may differ, so any two within that radius agree in a block and
meet in a join.  Of the pairs within the radius, the exact weighted similarity
decides.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kalends.operators.attach import bounded_broadcast
from kalends.sources.store import work_dir

RUN = 5
BITS = 64
# Sets with three quarters in common differ in 11 bits on average; more than 24 happens once in 40,000 pairs.
RADIUS = 24


def word_hashes(text: Column) -> Column:
    """Hashes of all words of ``text``, in lower case and without signs."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where the optimizer moves the expression to."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def runs(words: Column) -> Column:
    """A hash for every run of five in the array ``words``; none if it is shorter."""

    def hashed(words: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(words) - RUN)
        return F.when(
            F.size(words) >= RUN, F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN)]))
        ).otherwise(F.array().cast("array<long>"))

    return let(words, hashed)


def weighted(runs: Column) -> Column:
    """The runs with their occurrence number, so that plain set sizes count repeats by their weight."""
    return let(F.array_sort(runs), lambda own: F.transform(own, lambda x, i: F.xxhash64(x, i - F.array_position(own, x))))


def fingerprint(hashes: Column) -> Column:
    """For each of 64 bits, whether most of ``hashes`` have it."""
    votes = lambda own, bit: F.aggregate(own, F.lit(0), lambda sum, x: sum + F.getbit(x, bit).cast("int") * 2 - 1)
    return let(hashes, lambda own: F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda bit: votes(own, bit) > 0))


def blocks(bits: str) -> Column:
    """The fingerprint's blocks with their numbers; two within ``RADIUS`` have one in common."""
    ends = [BITS * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(*[F.struct(F.lit(k).alias("number"), F.slice(bits, a + 1, b - a).alias("bits")) for k, (a, b) in enumerate(zip(ends, ends[1:]))])


def find_leaks(docs: DataFrame, items: DataFrame, similarity: int = 75) -> DataFrame:
    """The items of ``items`` (item_id, text) that stand in ``docs`` (doc_id, text), whole texts.

    Returns ``doc_id``, ``item_id``, the ``similarity`` of the best window as a
    share of common word runs, and ``start`` and ``n_words`` of that window in
    words.  Only windows with at least ``similarity`` percent count.  Items of
    fewer than five words are too common to tell anything and are left out; null
    texts hold nothing.  Documents that share an id count as one, as do items.
    """
    work_dir(docs.sparkSession)
    items = items.select("item_id", word_hashes(F.col("text")).alias("words")).filter(F.size("words") >= RUN)
    items = items.select("item_id", F.size("words").alias("n_words"), runs(F.col("words")).alias("runs"))
    anchors = items.select("n_words", F.posexplode("runs").alias("offset", "run")).distinct()
    found = (
        docs.select("doc_id", runs(word_hashes(F.col("text"))).alias("runs"))
        .select("doc_id", "runs", F.posexplode_outer("runs").alias("place", "run"))
        .join(bounded_broadcast(anchors), "run")
        .withColumn("start", F.greatest(F.col("place") - F.col("offset"), F.lit(0)))
    )
    length = F.col("n_words") - RUN + 1 - (F.col("start") - F.col("place") + F.col("offset"))
    windows = found.select("doc_id", "start", "n_words", F.slice("runs", F.col("start") + 1, length).alias("window")).distinct().checkpoint()

    # Copies of a passage are compared once.
    seen = windows.select("n_words", "window").distinct().withColumn("set", weighted(F.col("window"))).withColumn("bits", fingerprint(F.col("set")))
    known = items.select("item_id", "n_words", weighted(F.col("runs")).alias("item_set"))
    known = known.withColumn("item_bits", fingerprint(F.col("item_set")))
    pairs = (
        seen.withColumn("block", F.explode(blocks("bits")))
        .join(known.withColumn("block", F.explode(blocks("item_bits"))), ["n_words", "block"])
        .dropDuplicates(["n_words", "window", "item_id"])
    )
    apart = F.aggregate(F.zip_with("bits", "item_bits", lambda a, b: (a != b).cast("int")), F.lit(0), lambda sum, x: sum + x)
    common, either = F.size(F.array_intersect("set", "item_set")), F.size(F.array_union("set", "item_set"))
    matches = pairs.filter((apart <= RADIUS) & (common * 100 >= either * similarity)).select(
        "n_words", "window", "item_id", (common / either).alias("similarity")
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words"))
    return (
        windows.join(bounded_broadcast(matches), ["n_words", "window"]).groupBy("doc_id", "item_id").agg(best.alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("start"), "best.n_words")
    )
