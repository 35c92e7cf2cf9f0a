"""Draws documents that resemble a target corpus, by the importance of their hashed word runs.

Every word and every pair of neighbouring words falls into a bucket by its
CRC-32.  The logarithm of how much more often a bucket occurs in the target than
in all documents is its gain; a document's weight is the mean gain of its
features.  Adding Gumbel noise to the weights and taking the highest sums draws
documents in proportion to their importance, without replacement.

Checksums are computed for many features at once: the distinct features of a
block of texts are grouped by their length into matrices of bytes, all
checksums of a matrix advance by one column at a time, and the buckets are then
scattered back to the features' places.
"""

from __future__ import annotations

import math
import zlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalends.llm.words import word_table
from kalends.operators.attach import bounded_broadcast
from kalends.sources.store import work_dir

BUCKETS = 10_000
# Texts are taken together up to this size; a longer one is a block by itself.
BLOCK_BYTES = 2 << 20
# A matrix for a few longer features would have more columns than rows.
LONGEST_COLUMN = 256

_WORDS = word_table(digits=True)
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1)


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each slice of the bytes ``data``, for slices of at least one byte."""
    result = np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else ():
        length = lengths[group[0]]
        if length > LONGEST_COLUMN:
            result[group] = [zlib.crc32(data[start : start + length]) for start in starts[group]]
            continue
        matrix = np.lib.stride_tricks.sliding_window_view(data, length)[starts[group]]
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
        result[group] = ~crc
    return result


def _distinct(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each key, equal for equal ones, and where each number comes first."""
    numbers = keys.dictionary_encode()
    of = numbers.indices.to_numpy()
    first = np.empty(len(numbers.dictionary), np.int64)
    first[of[::-1]] = np.arange(len(of))[::-1]
    return of, first


def feature_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many words each text has, and for all words and word pairs their text and their bucket."""
    plain = [b" ".join(text.translate(_WORDS).split()) for text in texts]
    counts = np.array([text.count(b" ") + 1 if text else 0 for text in plain], np.int64)
    joined = b"".join(text + b" " for text in plain if text)
    data = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    owner = np.repeat(np.arange(len(texts)), counts)
    offsets = pa.py_buffer(np.concatenate([[0], ends + 1]).astype(np.int64))
    word, word_first = _distinct(pa.Array.from_buffers(pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(joined)]))
    left = np.flatnonzero(owner[1:] == owner[:-1])
    pair, pair_first = _distinct(pa.array(word[left] * np.int64(len(word_first)) + word[left + 1]))
    pair_first = left[pair_first]
    begins = np.concatenate([starts[word_first], starts[pair_first]])
    stops = np.concatenate([ends[word_first], ends[pair_first + 1]])
    bucket = (checksums(data, begins, stops - begins) % BUCKETS).astype(np.int64)
    return counts, np.concatenate([owner, owner[left]]), np.concatenate([bucket[word], bucket[len(word_first) + pair]])


def _blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append(text.as_py())
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in _blocks(batch["text"]):
                total += np.bincount(feature_buckets(block)[2], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    raw = texts.filter("text IS NOT NULL").select(F.col("text").cast("binary").alias("text"))
    found = raw.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()  # BUCKETS rows at most
    counts = np.zeros(BUCKETS, np.int64)
    counts[[row.bucket for row in found]] = [row.n for row in found]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1,000 times the logarithm of its smoothed share in the target over that in the source, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * all_source / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def resample(docs: DataFrame, target: DataFrame, share: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draws ``share`` percent of the ``docs`` (doc_id, text) of at least ``min_words`` words, those like ``target`` (text) most likely.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each
    row; ``rank`` is 1 for the highest score and null for those not drawn.  Null
    and empty texts have no features and the weight 0.  Rows that repeat an id
    share its noise and are drawn one by one; rows without an id share theirs too.
    An empty ``target`` gives all buckets nearly equal gains, so that noise decides.
    """
    work_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target.select("text"))))

    @F.arrow_udf("struct<words:long,n_features:long,weight:long>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns = [np.empty((3, 0), np.int64)]
            for block in _blocks(texts):
                words, owner, bucket = feature_buckets(block)
                size = np.bincount(owner, minlength=len(block))
                gain = np.bincount(owner, gains.value[bucket], len(block)).astype(np.int64)
                columns.append(np.stack([words, size, gain // np.maximum(size, 1)]))
            yield pa.StructArray.from_arrays([*map(pa.array, np.concatenate(columns, axis=1))], ["words", "n_features", "weight"])

    found = docs.select("doc_id", weigh(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("own")).select("doc_id", "own.*")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.ln(-F.ln(uniform)))
    scored = found.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("words") >= min_words).alias("long")).checkpoint()
    return _ranked(scored, share)


def _ranked(scored: DataFrame, share: int) -> DataFrame:
    """``scored`` with the ranks of the rows drawn.

    Scores are whole numbers within some 100,000 of zero, so a table with one row
    for each tells how many rows stand above it; only rows of equal score are sorted.
    """
    per_score = scored.filter("long").groupBy("score").count()
    above = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")
    drawn = scored.filter("long").count() * share // 100
    levels = bounded_broadcast(per_score.select(F.col("score").alias("level"), above.alias("above")).filter(F.col("above") < drawn))
    placed = scored.join(levels, F.col("long") & (F.col("score") == F.col("level")), "left")
    rank = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    high = placed.filter("level IS NOT NULL").withColumn("rank", rank)
    columns = ["doc_id", "n_features", "weight", "score"]
    return high.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).union(
        placed.filter("level IS NULL").select(*columns, F.lit(None).cast("long"))
    )
