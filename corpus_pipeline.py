"""The corpus pipeline: from raw documents to tokens, one written table for each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import bpe, line_dedup, mixing, quality, simhash
from salesmart.llm.common import read_table, stored
from salesmart.llm.queries import tokenizer_file


def keep_good(_spark: SparkSession, docs: DataFrame, _data_dir: str) -> DataFrame:
    """Drop documents that the current quality policy rejects."""
    return quality.apply_policy(docs)


def drop_lines(_spark: SparkSession, docs: DataFrame, _data_dir: str) -> DataFrame:
    """Drop lines that many documents repeat."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def drop_copies(_spark: SparkSession, docs: DataFrame, _data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=4, radius=4)


def mix(_spark: SparkSession, docs: DataFrame, _data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target sizes."""
    return mixing.mixed_documents(docs)


def tokenize(_spark: SparkSession, docs: DataFrame, _data_dir: str) -> DataFrame:
    """Encode each text as token ids, with the text that they decode to."""
    return bpe.encode(docs, tokenizer_file(), keep=["doc_id", "source"], decoded=True)


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_copies),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
