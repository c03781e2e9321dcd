"""Jobs over a folder of corpus tables: each takes the session and the folder and returns one row per document or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .alignment import align_documents
from .hard_negatives import hard_negatives as mined_negatives
from .hamming_tree import near_duplicate_groups
from .language import language_model, languages
from .mixing import mix
from .packing import pack_documents
from .quality import quality, quality_model
from .quality_rules import judge_documents
from .repeats import cut_repeats
from .rows import fold_of
from .toxicity import toxicity, toxicity_model
from .vector_links import linked_vectors


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that each document adds to a mix whose sources weigh 5, 2, 1 in turn and hold 150% of all words."""
    return mix(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("bigint").alias("taken"), "source", "copies")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens, and a digest of its ids."""
    return pack_documents(read_table(spark, base_dir, "documents"), vocabulary_path()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def embedding_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return linked_vectors(read_table(spark, base_dir, "embeddings"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of each document that repeat a 50-byte string of an earlier one, and a digest of what remains."""
    return cut_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main language of each document, learned from two thirds of the documents."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    model = language_model(docs, docs.where(~held_out).select("doc_id", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), languages(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.mix")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of each document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = quality_model(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of each document and its group of near duplicates, at most 2 bits from one to the next."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = toxicity_model(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each document, and whether it is long enough, not repetitive and keeps to the rules for prose."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.size("broken") == 0)).alias("kept"), "broken")


def hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every 50th embedding; every 7th has a wrong label, as labels of real data do."""
    vectors = read_table(spark, base_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mined_negatives(vectors.select("vec_id", "embedding", label.alias("label")), F.col("vec_id") % 50 == 0)


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two tokenizers' tokens cover each document, and a digest of the groups."""
    aligned = align_documents(read_table(spark, base_dir, "documents"), vocabulary_path(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
