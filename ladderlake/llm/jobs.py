"""One ``(spark, tables_folder)`` function per corpus query."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.llm import (alignment, binary_index, bpe, importance, jaccard_join, link_graph, mixing, repeats,
                            secret_scan, segmentation, simhash)
from ladderlake.llm.common import WORD, read_table, row_key, uniform
from ladderlake.session import cut_lineage


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known shapes, and all spans."""
    found = secret_scan.find_spans(read_table(spark, folder, "documents"), "text", "source", "doc_id")
    known = F.filter("spans", lambda s: s["kind_no"] < secret_scan.KINDS.index("owned"))

    def count(kind: str):
        no = secret_scan.KINDS.index(kind)
        return F.size(F.filter("spans", lambda s: s["kind_no"] == no)).cast("long")

    return found.select(
        F.col("id").alias("doc_id"), count("assign").alias("n_assign"),
        count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secret_scan.spans_text(known), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"), count("owned").alias("n_owned"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


#: The mix of all documents: weights of the sources in turn, words wanted per word there is,
#: and how often a document may be taken.
MIX_WEIGHTS = [3, 1, 2]
MIX_BUDGET = Fraction(3, 2)
MIX_MOST = 2


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix to weighted source targets takes."""
    docs = read_table(spark, folder, "documents")
    ledger = cut_lineage(docs.select(
        "doc_id", "source", F.array("source").alias("pattern"),
        uniform(row_key("doc_id", "text", "source"), 17).alias("pick"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sizes = mixing.source_sizes(ledger)
    targets = mixing.source_targets(sizes, MIX_WEIGHTS, MIX_BUDGET, MIX_MOST)
    per_source = spark.createDataFrame(
        [([s], sizes[s], targets[s]) for s in targets],
        "pattern array<string>, source_size long, target double")
    plan = mixing.plan_mix(ledger, targets, MIX_MOST)
    return (mixing.with_copies(ledger, plan)
            .join(F.broadcast(per_source), "pattern")  # one row per source
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "source"))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document and digests of its token ids and their decoding."""
    coded = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"),
                       tokenizer_file(), digests=True)
    return coded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


URL_RULES = [link_graph.Rule("allow", "org", "/"), link_graph.Rule("block", "example.org", "/es/"),
             link_graph.Rule("block", "example.org", "/en/1"), link_graph.Rule("allow", "com", "/fr/"),
             link_graph.Rule("block", "com", "/de/")]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page: by url rules, else by the trust its host gets over links."""
    return link_graph.judge(read_table(spark, folder, "pages"), URL_RULES)


def good_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, good) of the labelled documents."""
    return read_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents importance resampling towards good text keeps."""
    chosen = importance.select(read_table(spark, folder, "documents"), good_labels(spark, folder))
    return chosen.select(F.col("id").alias("doc_id"), "weight", "noisy", "kept")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links of at least 75% shared five-word shingles connect."""
    classes = cut_lineage(jaccard_join.jaccard_classes(read_table(spark, folder, "documents")))
    first = (classes.where("label IS NOT NULL").groupBy("label")
             .agg(F.min("id").alias("component_id")))
    return classes.join(first, "label", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    found = binary_index.nearest(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0")
    return found.withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those outside a held-out quarter."""
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
    keys = segmentation.vocabulary_keys([vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    langs, chances = segmentation.train(docs.where("NOT held_out AND lang IS NOT NULL AND text IS NOT NULL"), keys)
    return segmentation.identify(docs.select("doc_id", "held_out", "text"), langs, chances, keys)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages that stand earlier in the corpus are removed."""
    return (repeats.remove_repeats(read_table(spark, folder, "documents"))
            .withColumnRenamed("id", "doc_id").drop("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links between fingerprints with at most four differing bits connect."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align(read_table(spark, folder, "documents"), *files).withColumnRenamed("id", "doc_id")
