"""From raw documents to token ids for training, stage by stage.

Each stage takes the documents that the one before it kept and returns them with
the columns of ``documents``; the last returns token ids.  ``run`` stores what
every stage returns, so a lost executor costs one stage's work at most.

Null texts count as empty ones in every stage.  Rows that repeat an id share one
fate where documents are left out by id.  An empty table gives empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.llm import benchmark_leaks, byte_bpe, near_duplicates, quality, surrogates
from kalends.llm.jobs import held_out, read, surrogate_key
from kalends.llm.splitting import vocabulary_path
from kalends.operators.attach import bounded_broadcast
from kalends.sources.store import run_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that similar labelled ones speak against."""
    voters = quality.learn(docs, read(spark, sf_dir, "labels"), "quality", ~held_out(F.col("doc_id")))
    return docs.withColumn("__score", quality.quality_score(docs, voters)).filter("__score >= 0.5").drop("__score")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, the one with the smallest id."""
    others = near_duplicates.group_documents(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(bounded_broadcast(others), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold a benchmark item."""
    leaks = benchmark_leaks.find_leaks(docs, read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(bounded_broadcast(leaks), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by made-up data of the same kind."""
    replaced = surrogates.replace_personal_data(docs, key=surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts; ``decodes`` says whether the ids give back the text."""
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    coded = docs.select("doc_id", "text", byte_bpe.encode_and_decode(F.col("text"), path).alias("coded")).select("doc_id", "text", "coded.*")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``, storing each result in the shared work folder."""
    folder, docs = run_dir(spark, "corpus"), read(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
