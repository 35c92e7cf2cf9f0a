"""Groups of near-duplicate documents, by an inverted join over MinHash signatures.

Documents with equal shingle sets are one class from the start; only its
smallest id goes on.  A signature has 48 coordinates, and two documents as
similar as asked agree in at least ``MATCHES`` of them but for about one pair in
100,000.  Each document is posted under its coordinate values.  As all but
``MATCHES - 1`` values must be shared to count, the most frequent ones are
skipped: a pair that agrees often enough still meets under a rarer value.  This
keeps passages that many documents quote from bringing all of these together.

A large group isn't compared pair by pair.  Under each value all documents are
first compared with the one there whose values are the most frequent, which
is the likeliest centre of a group of copies; those that turn out linked are one
component.  Only links between different components are missing then.  Two
documents linked so have a rare shingle in common, or else each finds most of
its shingles among the frequent ones of other components; only such pairs are
compared.
A pair is linked if it agrees in enough coordinates and its full
shingle sets are similar enough.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalends.llm.batches import in_parts
from kalends.operators.attach import bounded_broadcast
from kalends.sources.store import work_dir

WORDS = 5
COORDINATES, MATCHES = 48, 23
CENTRES = 1  # rounds in which all documents under a value are compared with one of them
RARE = 16  # a shingle in at most so many documents is rare: all pairs of these are looked at

_random = np.random.default_rng(3)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _random.integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)
_WORD = _random.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
_COORDINATE = _random.integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles of a whole text, or of all its words if they are fewer."""
    raw = _LOWER[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    inside = ~_BLANK[raw]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.empty(0, np.uint64)
    begins = np.zeros(len(raw), np.int64)
    begins[starts] = starts
    place = np.arange(len(raw)) - np.maximum.accumulate(begins)
    values = _BYTE[raw] * _PLACE[place & 4095] * (2 * (place >> 12) + 1).astype(np.uint64)
    values[~inside] = 0
    words = _mix(np.add.reduceat(values, starts))
    size = min(WORDS, len(words))
    sums = sum(words[k : len(words) - size + 1 + k] * _WORD[k] for k in range(size))
    return np.unique(_mix(sums + np.uint64(size)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each coordinate, the smallest value that its hash function gives to a shingle."""
    least = np.full(COORDINATES, 2**32 - 1, np.uint64)
    for at in range(0, len(hashes), 4096):
        block = hashes[at : at + 4096]
        for k, factor in enumerate(_COORDINATE):
            least[k] = min(least[k], (block * factor).min() >> np.uint64(32))
    return least.astype(np.uint32).view(np.int32)


def _signed(texts: pa.Array) -> pa.Array:
    sizes, keys, rows = [], [], []
    for text in texts:
        found = shingles(text.as_py())
        sizes.append(len(found))
        keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
        rows.append(signature(found))
    lists = pa.ListArray.from_arrays(
        pa.array(np.arange(len(rows) + 1) * COORDINATES, pa.int32()), pa.array(np.concatenate([*rows, np.empty(0, np.int32)]), pa.int32())
    )
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists], ["size", "key", "signature"])


def _features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return in_parts(batches, _signed)


def _shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return in_parts(batches, lambda texts: pa.array([shingles(text.as_py()).view(np.int64) for text in texts], pa.list_(pa.int64())))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected to, for the edges ``a``, ``b``.

    Each round every node takes the smallest root around it and then that root's own.
    A round shuffles the edges once; the roots are broadcast while they are few.
    """
    both = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, other)").distinct().checkpoint()
    roots = both.groupBy("node").agg(F.min("other").alias("root")).checkpoint()
    nodes = roots.count()
    while True:
        around = both.join(bounded_broadcast(roots.withColumnRenamed("node", "other"), nodes), "other").groupBy("node")
        around = around.agg(F.min("root").alias("near"), F.max(F.when(F.col("node") == F.col("other"), F.col("root"))).alias("own"))
        jump = bounded_broadcast(roots.select(F.col("node").alias("near"), F.col("root").alias("far")), nodes)
        moved = around.join(jump, "near").select("node", F.col("far").alias("root"), (F.col("far") < F.col("own")).alias("moved")).checkpoint()
        roots = moved.select("node", "root")
        if moved.filter("moved").isEmpty():
            return roots


def _postings(classes: DataFrame) -> DataFrame:
    """``value``, ``doc``: each class under those of its values that can't be skipped and that others share.

    ``weight`` says how many others share the values of the class, summed over all of them.
    """
    value = F.shiftleft(F.col("place").cast("long"), 32) + F.col("least").cast("long") + 2**31
    values = classes.select("doc", F.posexplode("signature").alias("place", "least")).select("doc", value.alias("value"))
    shared = values.groupBy("value").count().filter("count > 1")
    own = values.join(shared, "value").groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("count", "value"))).alias("own"))
    own = own.filter(F.size("own") >= MATCHES)
    weight = F.aggregate("own", F.lit(0).cast("long"), lambda sum, x: sum + x["count"])
    return own.select("doc", weight.alias("weight"), F.explode(F.slice("own", 1, F.size("own") - MATCHES + 1)).alias("own")).select("own.value", "doc", "weight")


def _undecided(placed: DataFrame) -> DataFrame:
    """The rows of ``placed`` under values with several components; ``outside`` tells those outside the value's largest."""
    order = F.struct("count", -F.col("weight"), "root")
    parts = placed.groupBy("value", "root").agg(F.count("*").alias("count"), F.max("weight").alias("weight"))
    several = parts.groupBy("value").agg(F.max_by("root", order).alias("largest"), F.count("*").alias("n")).filter("n > 1")
    return placed.join(several.drop("n"), "value").withColumn("outside", F.col("root") != F.col("largest")).drop("largest")


def _with_centres(placed: DataFrame) -> DataFrame:
    """Pairs of each document and, under each of its values, the most central one outside the largest component."""
    placed = _undecided(placed)
    centre = placed.filter("outside").groupBy("value").agg(F.max(F.struct("weight", "doc", "root")).alias("centre"))
    pairs = placed.join(centre, "value").filter("root != centre.root")
    return pairs.select(F.col("doc").alias("a"), F.col("centre.doc").alias("b"))


def _between_components(placed: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """All pairs of documents of different components that can still be similar enough.

    Such a pair either has a rare shingle in common, by which it is found, or only
    frequent ones.  How many frequent shingles a document finds in other components
    then bounds the size that its partner can have, its ``room``.
    """
    placed = _undecided(placed).drop("outside").checkpoint()
    held = sets.join(placed.select("doc", "root").distinct(), "doc").select("doc", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    across = held.groupBy("shingle").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("docs"))
    held = held.join(across.filter("least != most").select("shingle", "docs"), "shingle")

    members = F.array_sort(F.collect_list(F.struct("doc", "root", "size")))
    together = held.filter(F.col("docs") <= RARE).groupBy("shingle").agg(members.alias("members")).select("members").distinct()
    near = together.select("members", F.explode("members").alias("a")).select("a", F.explode("members").alias("b"))
    near = near.filter("a.doc < b.doc AND a.root != b.root").filter(F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * similarity)

    found = held.filter(F.col("docs") > RARE).groupBy("doc", "size").count()
    room = F.floor(F.col("count") * (100 + similarity) / similarity + 1e-6) - F.col("size")
    placed = placed.join(found.select("doc", "size", room.alias("room")), "doc")
    smallest = placed.groupBy("value").agg(F.min("size").alias("smallest"))
    placed = _undecided(placed.join(smallest, "value").filter("room >= smallest").drop("smallest")).checkpoint()
    placed = placed.join(placed.groupBy("doc").agg(F.collect_list("value").alias("values")), "doc")
    left, right = (placed.select("value", *[F.col(c).alias(f"{c}_{side}") for c in ("doc", "root", "size", "room", "outside", "values")]) for side in "ab")
    fits = (F.col("size_b") <= F.col("room_a")) & (F.col("size_a") <= F.col("room_b")) & (F.col("root_a") != F.col("root_b"))
    once = (~F.col("outside_b") | (F.col("doc_a") < F.col("doc_b"))) & (left["value"] == F.array_min(F.array_intersect("values_a", "values_b")))
    pairs = left.filter("outside_a").join(right, (left["value"] == right["value"]) & fits & once)
    return near.select("a.doc", "b.doc").toDF("a", "b").union(pairs.select("doc_a", "doc_b"))


def _linked(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose signatures agree often enough and whose full sets are similar enough."""
    left, right = (sets.select(*[F.col(c).alias(f"{c}_{side}") for c in sets.columns]) for side in "ab")
    equal = F.aggregate(F.zip_with("signature_a", "signature_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda sum, x: sum + x)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    either = F.size("shingles_a") + F.size("shingles_b") - common
    return (
        pairs.join(left, F.col("a") == F.col("doc_a")).join(right, F.col("b") == F.col("doc_b"))
        .filter(equal >= MATCHES).filter(common * 100 >= either * similarity).select("a", "b")
    )


def group_documents(docs: DataFrame, similarity: int = 75) -> DataFrame:
    """The group of each row of ``docs`` (doc_id, text), linked by shingle sets that are ``similarity`` percent alike.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, the smallest id in its
    group, and ``kept``, whether it is that one.  Texts that are null or have no
    word are linked with nothing.  Rows that repeat an id count as one document.
    Rows without an id are kept, without a group.
    """
    work_dir(docs.sparkSession)
    features = F.arrow_udf(_features, "struct<size:long,key:binary,signature:array<int>>")
    hashed = F.arrow_udf(_shingles, "array<long>")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    features = texts.select("doc_id", features("text").alias("own")).select("doc_id", "own.*").checkpoint()
    filled = features.filter("size > 0 AND doc_id IS NOT NULL")
    # Documents with the same shingles have the same signature.
    firsts = filled.groupBy("key").agg(F.min("doc_id").alias("doc"), F.first("signature").alias("signature")).checkpoint()
    classes = firsts.select("doc", "signature").dropDuplicates(["doc"])
    postings = _postings(classes).checkpoint()

    posted = bounded_broadcast(postings.select(F.col("doc").alias("doc_id")).distinct())
    sets = texts.join(posted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("doc"), hashed("text").alias("shingles"))
    sets = sets.join(classes, "doc").checkpoint()

    # The root of each document that is linked with another one; all others are their own.
    # An empty range needs no Python; rows from Python would start workers besides those that read the texts.
    roots = features.sparkSession.range(0).selectExpr("id AS doc", "id AS root")
    for turn in range(CENTRES + 1):
        placed = postings.join(bounded_broadcast(roots), "doc", "left").withColumn("root", F.coalesce("root", "doc"))
        pairs = _with_centres(placed) if turn < CENTRES else _between_components(placed, sets, similarity)
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        links = _linked(pairs, sets, similarity).checkpoint()
        if not links.isEmpty():
            roots = components(links.union(roots)).withColumnRenamed("node", "doc")

    group = F.when(F.col("size") > 0, F.coalesce("root", "doc")).otherwise(F.col("doc_id"))
    return (
        features.join(firsts.select("key", "doc"), "key", "left").join(bounded_broadcast(roots), "doc", "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), group).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
