"""From raw documents to packed training sequences, one written table after another.

Each stage takes what the one before it kept. The first four return the columns of `documents`; the
last returns the documents' parts in sequences of tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paysift.functions.shared import shared_folder
from paysift.llm.contamination import drop_contaminated
from paysift.llm.language import keep_known_languages
from paysift.llm.near_duplicates import keep_one_of_each
from paysift.llm.packing import pack_documents
from paysift.llm.quality import keep_good_documents
from paysift.llm.rows import table
from paysift.llm.tokens import default_ranks_file


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language."""
    return keep_known_languages(docs)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier good than bad."""
    return keep_good_documents(docs, table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, which share four fifths of their five-word shingles."""
    return keep_one_of_each(docs, shingle_words=5)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't give the benchmark away."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 2048 tokens."""
    return pack_documents(docs, default_ranks_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", language),
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Their tables go to a new folder in the shared one."""
    docs, folder = table(spark, sf_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
