"""The corpus operators applied to whole tables, one ``(spark, tables_dir)`` entry point each."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import (
    html_text, infilling, jaccard, licenses, merkle, mixing, neighbours, packing, pii, quality, sharding, url_rules,
    warc,
)
from feedpulse.session import run_dir


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mixing.mixing_ledger(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document, with shards of near-equal bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return sharding.shard_by_size(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the verdict of the current policy for each document."""
    ledger = quality.rule_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(F.col("failed"), "v1")).alias("base_failed"),
        quality.passes(F.col("failed"), "v2").alias("kept"),
        F.col("failed").alias("failed_rules"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return jaccard.near_duplicates(docs).select("doc_id", "n_shingles", "component_id")


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    found = pii.find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in pii.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = packing.pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record that each page got in the archives, in order of capture history."""
    path = f"{run_dir(spark, 'archives')}/warc"
    warc.write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return warc.capture_histories(warc.read_index(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "range", "range_place"
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on each page's URL, by site rules and by rules mined from document labels.

    The number in a page's URL path names its document. The URLs of documents
    labelled as toxic or of low quality are the ones to block.
    """
    pages, labels = spark.read.parquet(f"{tables_dir}/pages.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet")
    document = F.regexp_extract(url_rules.path_of(F.col("url")), r"/([0-9]{1,18})(?:\D|$)", 1).try_cast("long")
    labelled = pages.select("url", document.alias("doc_id")).join(labels, "doc_id")
    rules = url_rules.mine_rules(labelled.select("url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked")))
    return url_rules.judge_urls(pages, rules)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    texts = html_text.extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def proven_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's proof in the dataset's manifest, checked after some texts were altered.

    Where 3 divides the crc32 of the doc_id, the text is lower-cased (A to Z) before it is checked:
    a document that this changes must fail.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    digest = lambda text: merkle.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    altered = F.when(chosen, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "lang", digest(F.col("text")).alias("leaf"), digest(altered).alias("checked"))
    found = merkle.prove_rows(leaves).withColumn("folded_root", merkle.folded(F.col("record.checked"), F.col("path")))
    return found.select(
        "record.doc_id", "record.leaf", "subroot", "root",
        F.sha2(merkle.proof_text(F.col("path")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as a fill-in-the-middle example, with digests of it and of the text rebuilt from it."""
    made = infilling.fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return made.select(
        "row.doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names, and where."""
    return licenses.scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
