"""From raw documents to shards for training, in stages that are each written before the next one reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbwise.llm import mixing, near_duplicates, quality, sharding, tiling
from curbwise.llm.jobs import SHARD_DIMENSIONS
from curbwise.llm.tables import documents, stored


def keep_good_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return quality.keep_good(docs)


def drop_near_duplicates_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return tiling.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mixed_documents(docs)


def shard_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return sharding.hilbert_shards(docs, SHARD_DIMENSIONS, ties=["doc_id"])


STAGES = [
    ("quality rules", keep_good_stage),
    ("near duplicates", drop_near_duplicates_stage),
    ("benchmark passages", drop_contaminated_stage),
    ("source mix", mix_stage),
    ("shards", shard_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
