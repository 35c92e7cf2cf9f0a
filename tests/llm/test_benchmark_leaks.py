"""Benchmark items in documents against sliding every item over every document."""

import re
from collections import Counter

import pytest

from kalends.llm import benchmark_leaks, jobs


def plain_runs(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return [tuple(words[k : k + 5]) for k in range(len(words) - 4)]


def plain_leaks(docs, items):
    """The best similarity of each (document, item) over all windows that share a run, if it is at least 0.75."""
    found = {}
    items = [(i, plain_runs(t)) for i, t in items if plain_runs(t)]
    where = {}
    for item, runs in items:
        for run in runs:
            where.setdefault(run, set()).add(item)
    runs_of = dict(items)
    for doc, text in docs:
        own = plain_runs(text)
        for item in {i for run in own for i in where.get(run, ())}:
            want = Counter(runs_of[item])
            for start in range(max(1, len(own) - len(runs_of[item]) + 1)):
                have = Counter(own[start : start + len(runs_of[item])])
                share = sum((want & have).values()) / sum((want | have).values())
                if share >= 0.75 and share > found.get((doc, item), 0):
                    found[doc, item] = share
    return found


def test_leaks_equal_sliding_windows(spark, small_tables):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small_tables}/benchmark.parquet").collect()]
    got = {(r.doc_id, r.item_id): r.similarity for r in jobs.benchmark_leaks_in_documents(spark, small_tables).collect()}
    want = plain_leaks(docs, items)
    assert len(want) > 5 and got.keys() == want.keys()
    assert got == pytest.approx(want)


def test_changed_and_odd_passages(spark):
    # Made-up benchmark item and documents.
    item = " ".join(f"w{k}" for k in range(40))
    one_word_changed = item.replace("w20 ", "other ")
    texts = [
        None, "", "w1 w2", item, "Before. " + item.upper().replace(" ", ", ") + "! after it", one_word_changed, item.replace("w10 ", "x ").replace("w30 ", "y "),
        "w0 " * 50_000, item + " " + item, " ".join(item.split()[:36]), " ".join(item.split()[:20]),
    ]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(3, item, 1)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, item), (8, "w1 w2"), (9, None), (10, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert got == pytest.approx({key: share for key, share in plain_leaks(list(enumerate(texts)), [(7, item), (10, item)]).items()})
    assert {doc for doc, _ in got} == {3, 4, 5, 8, 9}
    assert benchmark_leaks.find_leaks(docs.limit(0), items).collect() == benchmark_leaks.find_leaks(docs, items.limit(0)).collect() == []
