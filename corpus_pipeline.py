"""Training-data pipeline: from raw documents to packed training sequences.

Each stage reads what the one before it wrote, so a lost machine costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.llm import decontaminate, jaccard_join, packing, substring_dedup, toxicity
from apptrail.llm.license_scan import word_list
from apptrail.session import new_work_dir
from apptrail.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half, by a model of the labelled ones."""
    return toxicity.drop_toxic(docs, toxicity.fit_on_labels(spark, sf_dir, docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return jaccard_join.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 35 words or more that stand anywhere else."""
    cut = substring_dedup.cut_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word window of a benchmark item.

    Shorter items, such as answers of one word, also stand in texts that have nothing to do with them.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    long_items = benchmark.where(F.size(word_list(F.col("text"))) >= decontaminate.WINDOW)
    return decontaminate.drop_contaminated(docs, long_items)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of several lengths: the pieces of documents in them, with their token ids."""
    return packing.pack_token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
