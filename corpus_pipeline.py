"""Prepares the documents table for training: each stage works on what the one before kept."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from ladderlake.llm import bpe, importance, jaccard_join, jobs, mixing, secret_scan
from ladderlake.session import new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents unlike those labelled good."""
    return importance.keep_good(docs, jobs.good_labels(spark, sf_dir))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return jaccard_join.keep_one_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces passwords, keys and tokens in the texts."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their target weights."""
    return mixing.mix(docs, jobs.MIX_WEIGHTS, Fraction(jobs.MIX_BUDGET), jobs.MIX_MOST)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return bpe.encode(docs.select("doc_id", "source", "text"), jobs.tokenizer_file()).drop("text")


STAGES = [
    ("keep_good_text", keep_good_text),
    ("keep_one_of_similar", keep_one_of_similar),
    ("redact_secrets", redact_secrets),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
