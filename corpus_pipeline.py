"""From raw documents to sharded training data.

Each stage works on all that the one before it kept.  :func:`run` writes every stage's
result to the session's shared folder and reads it back, so a lost executor costs the
stage at hand and not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.context import cut_lineage
from roomcast.llm.decontamination import drop_contaminated
from roomcast.llm.quality_classifier import KEEP_FROM, with_quality
from roomcast.llm.sharding import assign_shards
from roomcast.llm.simhash_dedup import drop_near_duplicates
from roomcast.llm.source_mixing import LANGUAGE_SHARES, mix


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text the quality classifier does not take for junk."""
    return with_quality(docs).where(F.col("quality") >= KEEP_FROM).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of the benchmark table below ``root``."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the wanted shares of languages call for, each of a wanted language at least once."""
    return mix(docs, docs.withColumn("domain", F.col("lang")), LANGUAGE_SHARES)


def place_in_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return assign_shards(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_clean_of_benchmarks),
    ("mixing", mix_languages),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root))
    return docs
