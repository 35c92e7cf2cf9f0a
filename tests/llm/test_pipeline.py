"""The corpus pipeline keeps what it should and its results are whole."""

import corpus_pipeline
from kalends.llm import jobs


def test_pipeline_stages(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    rows = {r.doc_id: r.quality for r in spark.read.parquet(f"{small_tables}/labels.parquet").collect()}
    good = corpus_pipeline.good_quality(spark, docs, small_tables)
    assert good.schema == docs.schema
    kept = {r.doc_id for r in good.select("doc_id").collect()}
    assert sum(rows[i] == 1 and i not in kept for i in rows) <= 0.01 * len(rows) and sum(rows[i] == 0 and i in kept for i in rows) <= 2
    out = corpus_pipeline.run(spark, small_tables).collect()
    assert all(r.decodes and r.n_tokens == len(r.ids) for r in out)
    ids = {r.doc_id for r in out}
    leaks = {r.doc_id for r in jobs.benchmark_leaks_in_documents(spark, small_tables).collect()}
    assert len(ids) == len(out) and ids <= kept - leaks and len(ids) > 0.6 * docs.count()


def test_odd_and_empty_documents(spark, odd_tables, scratch):
    # Made up for the test: every column null, empty texts, repeated rows and ids.
    odd = spark.read.parquet(f"{odd_tables}/documents.parquet").limit(200)
    strange = spark.createDataFrame([(None,) * 5, (-1, None, None, None, None), (-2, "", "en", "a", 0), (-2, "", "en", "a", 0), (-3, "Ordinary words.", "en", "a", 15)], odd.schema)
    for name, docs in (("odd", odd.union(strange)), ("empty", odd.limit(0))):
        folder = f"{scratch}/{name}"
        docs.write.parquet(f"{folder}/documents.parquet")
        for table in ("benchmark", "labels"):
            rows = spark.read.parquet(f"{odd_tables}/{table}.parquet")
            (rows if name == "odd" else rows.limit(0)).write.parquet(f"{folder}/{table}.parquet")
        found = corpus_pipeline.run(spark, folder)
        assert found.where("NOT decodes").count() == 0
        assert (found.count() > 0) == (name == "odd")


def test_encoding_and_decoding_share_a_worker(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    plan = corpus_pipeline.token_ids(spark, docs, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
