"""Turns the table of documents into packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written as
Parquet and read again as the next stage's documents:

1. toxicity: documents predicted to be toxic go.
2. near_duplicates: one document of each group of near copies (similarity 0.80 or more) stays.
3. decontamination: documents that hold benchmark passages go.
4. personal_data: personal data becomes linked pseudonyms.
5. packing: what is left is packed into training sequences.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.minhash import near_duplicates
from ridgeline.llm.packing import byte_tokens, packed_sequences
from ridgeline.llm.phrase_index import contamination
from ridgeline.llm.pseudonyms import pseudonymised, session_key
from ridgeline.llm.rows import without
from ridgeline.llm.toxicity import without_toxic
from ridgeline.session import scratch_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicate_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without(docs, near_duplicates(docs, percent=80).filter("not kept"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without(docs, contamination(docs, benchmark).filter("contaminated"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pseudonymised(docs, session_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packed_sequences(docs, byte_tokens(docs["text"]))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicate_texts),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; stage outputs go to a new folder under the checkpoint folder."""
    folder = scratch_path(spark, f"corpus-{uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
