"""The source audit against a plain-Python count of the same definition."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import Row
from pyspark.sql import functions as F

from kalends.llm import source_divergence as D

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, min_docs, top):
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for r in rows:
        lang, source = r["lang"] or "", r["source"] or ""
        terms = TERM.findall((r["text"] or "").translate(LOWER))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}

        of = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum(abs(of[s][t] - of[o][t]) for t in kept), o) for o in sources - {s}]
            terms = [(of[s][t] - usual[t], t) for t in kept if counts[lang, s][t] and of[s][t] > usual[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return out


def test_equals_plain_count(spark, tiny_tables, monkeypatch):
    monkeypatch.setattr(D, "SOURCES_A_BLOCK", 3)
    monkeypatch.setattr(D, "TERMS_A_BLOCK", 10)
    docs = spark.read.parquet(f"{tiny_tables}/documents.parquet")
    found = D.audit_sources(docs, min_docs=5, top_terms=7)
    assert found.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == expected(docs.collect(), 5, 7)
    assert len(rows) == len(set(rows))


def test_odd_rows(spark):
    rows = [
        Row(lang="en", source="a", text="Tree tree-TREE héé house1house"), Row(lang="en", source="a", text="Tree tree-TREE héé house1house"),
        Row(lang="en", source="b", text=None), Row(lang="en", source=None, text="tree house " * 70_000), Row(lang=None, source="b", text=""),
        Row(lang=None, source="c", text="\x00 12 ..."), Row(lang="de", source="a", text="Baum"),
    ]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumns({"term": F.lit(1), "share": F.lit("x"), "n": F.lit(None)})
    found = D.audit_sources(docs, min_docs=2)
    assert {tuple(r) for r in found.collect()} == expected(rows, 2, 50)
    assert D.audit_sources(docs.limit(0)).count() == 0
