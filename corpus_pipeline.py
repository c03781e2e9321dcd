"""Prepare a corpus for training: good documents, no near duplicates, no repeated passages, sources mixed, packed.

Each stage takes the session, the documents that the stage before kept, and the
folder of the tables, and does its work on all of them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cadastra.llm.hamming_tree import keep_one_per_group
from cadastra.llm.mixing import mix_documents
from cadastra.llm.packing import pack_documents
from cadastra.llm.quality import good_documents, quality_model
from cadastra.llm.repeats import without_repeats
from cadastra.llm.rows import short_batches
from cadastra.session import checkpoint_dir
from cadastra.sources.tables import read_table


def good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; it learns from the labelled ones."""
    short_batches(spark)
    return good_documents(docs, quality_model(docs, read_table(spark, sf_dir, "labels")))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    short_batches(spark)
    return keep_one_per_group(docs)


def unrepeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document holds."""
    short_batches(spark)
    return without_repeats(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens: the token ids of each piece, and its place."""
    short_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality", good), ("near duplicates", distinct), ("repeated passages", unrepeated), ("mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is a Parquet table in the shared folder, read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
