"""Clean a corpus for training: drop bad documents and copies, cut benchmark passages, mask secrets, mix sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import contamination, mixing, near_duplicates, quality, secrets
from eventlens.storage import input_key, new_run_id, shared_root


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines are mostly good; trained on the labelled ones among them."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.score_quality(docs, quality.train(docs, labels)).filter("score >= 0.5").drop("score")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    removed = near_duplicates.near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(removed, "doc_id", "left_anti")


def cut_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages they share with the benchmark."""
    return contamination.remove_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the values of secrets masked."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, numbered by ``copy``."""
    return mixing.mix(docs)


STAGES = [("quality classifier", keep_good), ("near duplicates", keep_one_of_each),
          ("benchmark decontamination", cut_benchmarks), ("secret scans", mask_credentials),
          ("mixing sources", mix_sources)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of ``folder``, each written to the shared folder and read again."""
    table = f"{shared_root(spark)}/corpus/{input_key(folder)}/{new_run_id()}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{table}/{number}")
        docs = spark.read.parquet(f"{table}/{number}")
    return docs
