"""The operators of this package applied to a folder of tables, one function of (spark, tables folder) each."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.llm import (
    benchmark_leaks, byte_bpe, credentials, near_duplicates, neighbours, paragraph_sketches, quality, resampling,
    source_divergence, surrogates, token_counts, url_rules, warc,
)
from kalends.llm.splitting import vocabulary_path
from kalends.sources.store import run_dir

# Sections of sites that a crawl takes or leaves.
SITE_RULES = (
    url_rules.Rule("block", "net/"),
    url_rules.Rule("allow", "example.net/en/"),
    url_rules.Rule("block", "example.com/de/"),
    url_rules.Rule("allow", "org/fr/"),
)
CONTEXT_TOKENS = 1024


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the rule that says so."""
    return url_rules.judge_urls(read(spark, tables_dir, "pages").select("page_id", "url"), SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document: how many of each fixed format, and where all of them stand."""
    docs = read(spark, tables_dir, "documents")
    ranks = spark.sparkContext.broadcast(credentials.word_ranks(docs))
    docs = docs.select("doc_id", credentials.secret_spans(F.col("text"), ranks=ranks).alias("found"))
    base = F.filter("found", lambda s: s.kind != "strong")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    return docs.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of each document in bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    tokens = token_counts.token_count(spark, F.col("text"), vocabulary_path("byte_bpe_50k.json"))
    return (
        read(spark, tables_dir, "documents")
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
    )


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that these decode to."""
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    return (
        read(spark, tables_dir, "documents")
        .select("doc_id", byte_bpe.encode_and_decode(F.col("text"), path).alias("coded"))
        .select("doc_id", "coded.*")
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
            F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
        )
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return neighbours.search(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def held_out(doc_id: Column) -> Column:
    """A third of the ids, by their checksum, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality, learned from the labelled documents that aren't held out."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    voters = quality.learn(docs, read(spark, tables_dir, "labels"), "quality", ~held_out(F.col("doc_id")))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(docs, voters).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to WARC files and lists what reading these back gives for each page."""
    folder = run_dir(spark, "page_archives")
    warc.write_archives(read(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    return benchmark_leaks.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one document of it to keep."""
    return near_duplicates.group_documents(read(spark, tables_dir, "documents"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret that replacements are drawn with: the session's ``kalends.surrogate.key``, or a random one for this run."""
    return spark.conf.get("kalends.surrogate.key", None) or secrets.token_hex(16)


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by made-up data of the same kind."""
    return surrogates.replace_personal_data(read(spark, tables_dir, "documents"), surrogate_key(spark))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source of documents is from the others of its language, and the terms that set it apart."""
    return source_divergence.audit_sources(read(spark, tables_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn so that they resemble the benchmark's texts."""
    return resampling.resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edit of it, whose second half comes from the next document."""
    docs = paragraph_sketches.with_next_text(read(spark, tables_dir, "documents"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    versions = docs.select("doc_id", "text", edited.alias("edited"), F.col("next_text").alias("other"))
    return paragraph_sketches.compare_versions(versions).withColumnRenamed("near_other", "near_next")
