"""Prepare a text corpus for training: filter, clean, de-duplicate, mix, encode.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  All but
the last keep the columns of ``docs``.  :func:`run` writes the result of each
stage as Parquet and reads it back for the next, so a lost executor or a failed
stage never repeats the ones before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.jaccard_join import one_per_group
from chronoweave.llm.line_dedup import drop_repeated_lines
from chronoweave.llm.piece_transducer import MODEL_FILE, encode_texts
from chronoweave.llm.source_mix import mix_sources
from chronoweave.llm.storage import read, written
from chronoweave.llm.toxicity import without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents predicted toxic."""
    return without_toxic(docs, read(spark, data_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that occur earlier, and documents of which nothing but such lines was there."""
    rows = drop_repeated_lines(docs)
    rows = rows.where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("lines_removed") == 0, F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that each source weighs the square root of its size."""
    return mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts with the piece model in the folder named by ``TOKENIZER_DIR``."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", remove_near_duplicates),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded corpus."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
