"""Importance resampling against plain Python, and the checksum matrices against zlib."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from kalends.llm import resampling as R

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def buckets(text):
    words = WORD.findall((text or "").translate(LOWER))
    return words, [zlib.crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def expected(docs, target, share=25, min_words=20, seed=7):
    found = [(r["doc_id"], *buckets(r["text"])) for r in docs]
    s, t = Counter(b for _, _, own in found for b in own), Counter(b for r in target for b in buckets(r["text"])[1])
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
    rows = []
    for doc_id, words, own in found:
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(able[: len(able) * share // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


def test_equals_plain_draw(spark, tiny_tables, odd_tables):
    for folder in (tiny_tables, odd_tables):
        docs, target = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
        found = R.resample(docs, target)
        assert found.dtypes == [(c, "bigint") for c in ("doc_id", "n_features", "weight", "score", "rank")]
        rows = Counter(tuple(r) for r in found.collect())
        # Copies of a row may swap their ranks, which are compared as a set.
        assert rows == expected(docs.collect(), target.collect())


def test_odd_rows(spark):
    long = "one two three " * 200_000
    rows = [Row(doc_id=1, text=None), Row(doc_id=2, text=""), Row(doc_id=3, text=long), Row(doc_id=3, text=long), Row(doc_id=None, text="a b " * 20),
            Row(doc_id=5, text="x" * 3_000_000), Row(doc_id=6, text="É1 " * 30), Row(doc_id=7, text="\x00\t...")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"score": F.lit("a"), "rank": F.lit(1), "count": F.lit(2)})
    found = R.resample(docs, docs.limit(0), share=60)
    assert Counter(tuple(r) for r in found.collect()) == expected(rows, [], share=60)
    assert R.resample(docs.limit(0), docs).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.binary(min_size=1, max_size=300), max_size=20))
def test_checksums_equal_zlib(parts):
    data = np.frombuffer(b"".join(parts), np.uint8)
    lengths = np.array([len(p) for p in parts], np.int64)
    found = R.checksums(data, np.cumsum(lengths) - lengths, lengths)
    assert found.tolist() == [zlib.crc32(p) for p in parts]
