"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last
preserve the input schema. The first stage drops null or empty texts and the second removes duplicate rows.
Other nulls and extra columns pass through, and empty input produces no shards.
"""

from pyspark.sql import DataFrame, SparkSession

from jobtide.llm import decontamination, jobs, mixing, quality, simhash
from jobtide.llm.corpus import read_corpus
from jobtide.workspace import materialize, release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return quality.filter_by_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontamination.decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def apply_source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix. Repeated documents keep their original ID."""
    return mixing.apply_mix(docs, jobs.MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and a slot to each row of the mix."""
    return jobs.build_shard_report(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", apply_source_mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
