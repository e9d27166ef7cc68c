"""From raw documents to shuffled training shards, in five stages.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame. :func:`run` writes each
stage's result as Parquet and hands it to the next one. A stage keeps working copies
until its result is written; the next stage removes them when it starts.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, mixing, quality, sharding, similarity
from ledgerlens.session import noted_work_paths, remove_work_paths, work_path

_finished: list[str] = []


def _stage(function):
    """Remove the working copies of earlier stages, unless ``docs`` still reads them."""
    @wraps(function)
    def stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if _finished and not any(f"{path.split(':')[-1]}/" in file for file in docs.inputFiles() for path in _finished):
            remove_work_paths(spark, _finished)
        with noted_work_paths() as made:
            result = function(spark, docs, sf_dir)
        _finished.extend(made)
        return result
    return stage


@_stage
def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality.good_documents(docs)


@_stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with 80 percent of their 5-word shingles in common."""
    return similarity.keep_one_per_group(docs, n=5, percent=80)


@_stage
def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no 10 words in a row with the benchmark."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@_stage
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's share asks for."""
    return mixing.mixed_documents(docs)


@_stage
def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows with their place in 16 equal shards.

    The rows come in training order, which their place in the stored files tells. They
    are shuffled within each 64th of the run only, so slots still follow the mix.
    """
    file = F.col("_metadata.file_name")
    placed = docs.select("*", F.regexp_extract(file, r"part-(\d+)", 1).cast("long").alias("_part"),
                         file.alias("_file"), F.col("_metadata.row_index").alias("_at"))
    return sharding.shard_documents(placed, shards=16, order=("_part", "_file", "_at"),
                                    stretches=64).drop("_part", "_file", "_at")


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = work_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    remove_work_paths(spark, _finished)
    return docs
