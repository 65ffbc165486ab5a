"""Jobs that apply the operators to a folder of tables; each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    decontaminate,
    divergence,
    kd_shards,
    mixture,
    near_duplicates,
    repeated_passages,
    secrets,
    simhash,
    token_files,
    url_templates,
    whitening,
)
from marquee.session import scratch_path

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
# The crawl's policy: host with subdomains, start of the path, verdict.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
N_SHARDS = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report each document as read back from them."""
    return token_files_of(read_table(spark, folder, "documents"))


def token_files_of(docs: DataFrame) -> DataFrame:
    """Encode ``docs`` with the tokenizer in ``$TOKENIZER_DIR``, write token files, read them back."""
    spark = docs.sparkSession
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    target = scratch_path(spark, "token-files")
    token_files.write_token_files(docs, target, path, END_ID)
    return token_files.read_documents(spark, target)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances from the language's profile and the verdict for every document."""
    return divergence.judge_documents(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the patterns' spans, and all spans."""
    found = secrets.scan_secrets(read_table(spark, folder, "documents"))
    patterns = F.filter("findings", lambda f: f["kind"] < 3)
    count = lambda k: F.size(F.filter("findings", lambda f: f["kind"] == k)).cast("bigint")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(secrets.KINDS)),
        F.sha2(_joined_spans(patterns), 256).alias("base_sha256"),
        _joined_spans(F.col("findings")).alias("spans"),
    )


def _joined_spans(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    kinds = F.array(*map(F.lit, secrets.KINDS))
    return F.array_join(
        F.transform(findings, lambda f: F.concat_ws(":", F.get(kinds, f["kind"]), f["start"], f["end"])), ","
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the crawl's policy, and by learned path templates where it is silent."""
    return url_templates.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixture.mix_sources(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of near equal size in bytes."""
    placed = kd_shards.shard_documents(read_table(spark, folder, "documents"), N_SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and number of edits."""
    return decontaminate.benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 100-byte strings takes from every document, with a digest of the rest."""
    left = repeated_passages.remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the leading components, a row per component."""
    return whitening.component_rows(whitening.whiten(read_table(spark, folder, "embeddings")))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among those linked to it."""
    return simhash.fingerprint_components(read_table(spark, folder, "documents"))
