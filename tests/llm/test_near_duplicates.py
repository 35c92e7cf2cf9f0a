"""Near-duplicate groups against comparing every pair that shares a shingle."""

import re
from collections import Counter

from kalends.llm import jobs, near_duplicates


def plain_groups(rows):
    """(shingles, smallest linked id) of each document."""
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(1, len(words))))}
    where, root = {}, {doc: doc for doc in sets}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for doc in sorted(sets):
        for other, common in Counter(o for s in sets[doc] for o in where.get(s, ())).items():
            if 100 * common >= 75 * (len(sets[doc]) + len(sets[other]) - common):
                a, b = sorted((find(doc), find(other)))
                root[b] = a
        for s in sets[doc]:
            where.setdefault(s, []).append(doc)
    return {doc: (len(own), find(doc)) for doc, own in sets.items()}


def test_groups_equal_all_pairs(spark, small_tables):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()]
    got = jobs.document_groups(spark, small_tables).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(rows)
    assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_chains_large_groups_and_odd_texts(spark):
    # Made-up texts: a chain whose ends differ, a large group around one text, copies, and texts without words.
    words = [f"w{k}" for k in range(60)]
    chain = [" ".join(words[k : k + 40]) for k in range(0, 16, 2)]
    around = [" ".join(f"x{k}" if k != at else "changed" for k in range(50)) for at in range(50)]
    texts = chain + around + ["a b", "A\tb", "a b c", "", None, " \n", "a\x0bb", "long " * 30_000] + [around[3]] * 40
    rows = [(1000 - k, text) for k, text in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows + rows[:2]] + [(None, "a b", 5)], "doc_id long, text string, size int")
    got = near_duplicates.group_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id} == plain_groups(rows)
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert near_duplicates.group_documents(docs.limit(0)).collect() == []
