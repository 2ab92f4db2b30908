"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. Every stage except the last only filters rows and does not modify them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripledger.llm.decontamination import drop_leaks
from tripledger.llm.mixing import Mixture
from tripledger.llm.queries import read_corpus_table, build_toxicity_model
from tripledger.llm.sharding import with_shards
from tripledger.llm.simhash import drop_near_duplicates
from tripledger.llm.toxicity import drop_toxic
from tripledger.session import build_session
from tripledger.sources.folders import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Keep empty texts."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate group. Null and empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy or paraphrase an item from the benchmark table in `sf_dir`."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the documents to flatten their source, language and topic distributions."""
    return Mixture(docs).sample()


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns, replacing any existing columns with those names."""
    return with_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(output_dir, partitionBy="shard")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training shards."
    )
    parser.add_argument(
        "--tables", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    args = parser.parse_args()
    with build_session(args.cores) as spark:
        write_shards(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
