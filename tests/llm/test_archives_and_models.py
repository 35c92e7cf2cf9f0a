"""WARC round trips, nearest neighbours against brute force, and held-out accuracy of the quality scores."""

import gzip
import hashlib
import json
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kalends.llm import jobs, neighbours, quality, warc


def expected_records(rows):
    """(page_id, bytes, digest, type, refers to) of each page, by looking at all pages with its payload."""
    payload = {}
    for row in rows:
        payload.setdefault(row.html or "", []).append(row.page_id)
    for row in rows:
        body = (row.html or "").encode()
        first = min(payload[row.html or ""])
        again = len(body) >= 100 and row.page_id != first
        yield row.page_id, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", first if again else None


def test_archived_pages_come_back(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/pages.parquet").collect()
    assert sorted(map(tuple, jobs.page_archives(spark, small_tables).collect())) == sorted(expected_records(rows))


def test_archive_files_and_odd_pages(spark, scratch):
    long = "<p>ä</p>" * 40
    # Made-up pages: repeats, an address with a line break, clashing extra columns.
    rows = [(9, "http://a/ b\r\nX: y", long, 1), (3, None, long, 2), (12, "u", long + "x", 3), (5, "u", None, 4), (6, "u", "", 5), (7, "u", "x" * 99, 6), (8, "u", "x" * 99, 7), (10**12, "far", "\r\n\r\n" * 30, 8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    names = []
    for folder in (f"{scratch}/a", f"{scratch}/b"):
        warc.write_archives(pages.repartition(3), folder, file_bytes=300)
        manifest = [json.loads(line) for line in open(f"{folder}/manifest.jsonl")]
        assert sorted(os.listdir(folder)) == sorted([m["file"] for m in manifest] + ["manifest.jsonl"])
        for m in manifest:
            raw = open(f"{folder}/{m['file']}", "rb").read()
            assert (len(raw), hashlib.sha256(raw).hexdigest()) == (m["bytes"], m["sha256"])
            assert gzip.decompress(raw).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        names.append(manifest)
    assert names[0] == names[1]
    back = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/a", payloads=True).collect()}
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in back.values()) == sorted(expected_records(pages.collect()))
    assert back[9].refers_to == 3 and back[9].payload is None and bytes(back[3].payload).decode() == long and back[3].url is None
    assert bytes(back[10**12].payload) == b"\r\n\r\n" * 30 and "\n" not in back[9].url


def test_archives_of_no_pages_and_of_pages_without_id(spark, scratch):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(empty, f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").collect() == []
    warc.write_archives(spark.createDataFrame([(None, "u", "x")], empty.schema), f"{scratch}/null")
    assert [(r.page_id, r.payload_bytes) for r in warc.read_archives(spark, f"{scratch}/null").collect()] == [(None, 1)]


def brute_force(rows, asks, k=10):
    rows = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.all(np.isfinite(v)) and np.any(v)}
    ids, vectors = np.array(sorted(rows)), np.array([rows[i] for i in sorted(rows)])
    for query in filter(asks, rows):
        far = np.sqrt(((vectors - rows[query]) ** 2).sum(1))
        order = [at for at in np.argsort(far, kind="stable") if ids[at] != query][:k]
        yield query, list(zip(ids[order].tolist(), far[order].tolist()))


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_neighbours_reach_recall(spark, tiny_tables, folder):
    tables = os.path.join(os.path.dirname(tiny_tables), folder)
    got = {}
    for r in jobs.nearest_embeddings(spark, tables).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    want = dict(brute_force(rows, lambda i: i % 100 == 0))
    assert got.keys() == want.keys()
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 10 for q in want]) >= 0.9
    for query, found in got.items():
        assert found == sorted(found, key=lambda f: (f[1], f[0]))


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [3.0, 0.0]), (9, []), (10, [1.0]), (None, [1.0, 0.0]), (8, [3.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search(vectors, F.col("vec_id") % 2 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 8, 2.0), (2, 1, 0, 0.0), (2, 2, 1, 0.0), (2, 3, 8, 2.0), (8, 1, 0, 2.0), (8, 2, 1, 2.0), (8, 3, 2, 2.0)]
    assert neighbours.search(vectors.limit(0), F.lit(True)).collect() == []


def test_parts_are_balanced():
    rows = np.random.default_rng(1).normal(size=(800, 8))
    parts = neighbours.balanced_parts(rows, neighbours.neighbour_graph(rows, 5), 8)
    assert np.bincount(parts, minlength=8).max() <= 105


def test_quality_of_held_out_documents(spark, tiny_tables):
    tables = os.path.join(os.path.dirname(tiny_tables), "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = jobs.document_quality(spark, tables).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    judged = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    for label in (0, 1):
        assert np.mean([p == label for p, true in judged if true == label]) > 0.95


def test_quality_of_odd_texts(spark):
    texts = [None, "", " ", "x" * 100_000, "ä ö", "\n\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0), (4, 1), (None, 1), (3, None), (99, 1)], "doc_id long, quality int")
    voters = quality.learn(docs, labels, "quality", F.lit(True))
    assert sorted(voters.labels) == [0, 1]
    assert all(0 <= r[0] <= 1 for r in docs.select(quality.quality_score(docs, voters)).collect())
    assert quality.learn(docs, labels.limit(0), "quality", F.lit(True)) is None
    assert {r[0] for r in docs.select(quality.quality_score(docs, None)).collect()} == {0.5}
