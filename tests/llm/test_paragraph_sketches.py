"""Sketches of paragraphs against sets of the same digests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from kalends.llm import jobs
from kalends.llm import paragraph_sketches as P


def test_likeness_equals_sets_of_digests(spark, tiny_tables):
    found = {r.doc_id: r for r in jobs.document_versions(spark, tiny_tables).collect()}
    docs = sorted(spark.read.parquet(f"{tiny_tables}/documents.parquet").select("doc_id", "text").collect())
    sets = spark.createDataFrame(
        [(d.doc_id, d.text or "", e.text or "") for d, e in zip(docs, docs[1:] + docs[:1])], "doc_id long, text string, following string"
    )
    cut = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - length(text) div 2)"), F.substring("following", F.lit(1), cut))
    sets = sets.select("doc_id", edited.alias("edited"), *[P.digests(c).alias(n) for c, n in ((F.col("text"), "own"), (edited, "after"), (F.col("following"), "others"))])
    like = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    rows = sets.collect()
    assert len(found) == len(rows) == len(docs)
    for r in rows:
        got, own = found[r.doc_id], set(r.own)
        assert got.edited_sha256 == hashlib.sha256(r.edited.encode()).hexdigest()
        assert abs(got.near_edited - like(own, set(r.after))) < 1e-12 and abs(got.near_next - like(own, set(r.others))) < 1e-12
    assert {r.doc_id: r.n_chars for r in found.values()} == {d.doc_id: len(d.text or "") for d in docs}


def test_recovers_the_differing_digests(spark):
    draw = random.Random(1)
    common = [draw.getrandbits(63) for _ in range(500)]
    left, right = common + [11, 12], common + [21]
    pair = spark.createDataFrame([(left, right)], "left array<long>, right array<long>")
    zero = F.lit(0)
    found = pair.select(P.peel(P.subtract(P.sketch(F.col("left"), zero), P.sketch(F.col("right"), zero)), zero).alias("read")).first().read
    assert found.complete and sorted(found.found) == [11, 12, 21]


def test_retries_until_all_is_read(spark):
    draw = random.Random(2)
    sizes = [(0, 1), (1, 0), (40, 3), (200, 5500)]  # digests on both sides and on one
    common = [draw.getrandbits(63) for _ in range(200)]
    pairs = [(i, 2 * common[:both] + [draw.getrandbits(63) for _ in range(single)]) for i, (both, single) in enumerate(sizes)]
    found = P.count_differences(spark.createDataFrame(pairs, "pair int, keys array<long>"))
    assert {r.pair: r.differing for r in found.collect()} == {i: single for i, (_, single) in enumerate(sizes)}


def test_odd_rows(spark):
    long = " ".join(f"Sentence {n} ends." for n in range(200_000))
    rows = [Row(doc_id=1, text=None), Row(doc_id=2, text=""), Row(doc_id=3, text=long), Row(doc_id=3, text="One. Two."), Row(doc_id=None, text="One. Two."),
            Row(doc_id=5, text="One. Two."), Row(doc_id=9, text="x" * 2_000_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"edited": F.lit(1), "next_id": F.lit("a"), "row": F.lit(0)})
    after = {(r.doc_id, r.text): r.next_text for r in P.with_next_text(docs).collect()}
    assert after == {(1, ""): "", (2, ""): "One. Two.", (3, "One. Two."): long, (3, long): "One. Two.", (None, "One. Two."): "", (5, "One. Two."): "x" * 2_000_000, (9, "x" * 2_000_000): ""}
    versions = docs.select("doc_id", "text", F.concat("text", F.lit(" Three.")).alias("edited"), F.lit(None).cast("string").alias("other"))
    found = P.compare_versions(versions).collect()
    assert len(found) == len(rows)
    equal = [r for r in found if r.n_chars == 9]
    assert len(equal) == 3 and len({r.fingerprint for r in equal}) == 1 and {r.near_edited for r in equal} == {2 / 3} and {r.near_other for r in equal} == {0.0}
    assert {r.doc_id: r.near_edited for r in found if r.n_chars == 0} == {1: 1.0, 2: 0.0}  # the null edit counts as empty
    assert [r.near_edited for r in found if r.n_chars == len(long)] == [200_000 / 200_001]
    assert P.compare_versions(versions.limit(0)).count() == 0
