"""The corpus operators applied to the tables of a data folder, as named queries."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (bpe, collocations, html_text, licenses, line_dedup, mixing, pii, quality,
                           shards, simhash, toxicity, vector_dedup)
from salesmart.llm.common import read_table, stored

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    """A tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements and verdict of every document."""
    ledger = quality.quality_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    bits = F.col("ledger.failed_bits")
    return ledger.select(
        "doc_id", *(F.col(f"ledger.measures.{name}") for name in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (~quality.passes(bits, quality.BASE_POLICY)).alias("base_failed"),
        quality.passes(bits).alias("kept"), bits.alias("failed_bits"))


def quality_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every policy version and rule, the documents that fail it, and those that it alone rejects."""
    docs = read_table(spark, data_dir, "documents").select("text")
    ledger = stored(quality.quality_ledger(docs).select("ledger"), "quality-ledger")
    reports = [quality.ablation(ledger, version).select(F.lit(version).alias("policy"), "*")
               for version in quality.POLICIES]
    return reduce(DataFrame.unionByName, reports)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    groups = simhash.simhash_groups(read_table(spark, data_dir, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, tokenizer_file(), keep=["doc_id"], decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document as repeats, with a digest of the text that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs).select("doc_id", "spans")
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.span_list(base), 256).alias("base_sha256"),
                        pii.span_list(F.col("spans")).alias("spans"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted by every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan_licences(docs).select(
        "doc_id", F.size("licence_sentences").cast("long").alias("n_sentences"),
        F.array_join("licence_sentences", ",").alias("sentences"),
        F.array_join("licences", ",").alias("licences"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of near copies of every embedding."""
    return vector_dedup.near_vectors(read_table(spark, data_dir, "embeddings"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a classifier chain fitted on the labelled ones.

    The labels judge quality and toxicity, so the chain predicts low quality
    first and toxicity with it.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = toxicity.fit_chain(docs, labels, ["low_quality", "toxic"])
    return toxicity.score_toxicity(docs, chain)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, in equal shards that readers prune by source, language and size."""
    docs = read_table(spark, data_dir, "documents")
    return shards.hilbert_shards(docs, ["source", "lang", "size"], balance="rows", keep=["doc_id"]).select(
        "doc.doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of two or three words in every language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
