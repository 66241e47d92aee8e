"""The cleaning pipeline of a training corpus, from documents to packed sequences.

Every stage takes the session, the documents that its predecessor kept and the
folder with the other tables. Its result is written and read again as the next
one's input, so a lost executor costs no more than one stage. Stages shorten the
session's Arrow batches, as whole texts fill a worker's memory quickly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import decontamination, near_duplicates, packing, secrets, toxicity
from barlytics.llm.tables import read_table, short_batches, written
from barlytics.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the classifier does not call toxic."""
    short_batches(spark)
    return toxicity.without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80 percent or more."""
    short_batches(spark)
    return near_duplicates.without_near_duplicates(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that contain no item of the benchmark."""
    short_batches(spark)
    return decontamination.without_benchmark(spark, docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with the secrets in its text replaced and its length set anew."""
    short_batches(spark)
    masked = docs.withColumn("text", secrets.redacted())
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all remaining texts into training sequences."""
    short_batches(spark)
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``; returns the packed sequences' pieces."""
    root = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), f"{root}/{name}")
    return docs
