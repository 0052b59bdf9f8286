"""Build training shards: toxicity filtering, near-deduplication, decontamination, source mixing and sharding.

Each stage takes a Spark session, the previous stage's output and the data directory, which also contains the `labels`
and `benchmark` tables. All stages except the last preserve the input columns. See the operators for how null, empty
and very long texts and duplicate rows are handled. Empty input produces an empty DataFrame with the stage's usual
schema, and an empty `labels` or `benchmark` table filters out nothing.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from staplestat.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from staplestat.session import build_session
from staplestat.sources import files
from staplestat.sources.scratch import new_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop the documents it flags."""
    model = toxicity.fit_toxicity(
        queries.load(spark, sf_dir, "documents"), queries.training_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest ID in each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.load(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each document appears zero to three times."""
    return mixing.sample_mix(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and slot to each row."""
    return sharding.assign_shards(docs, queries.N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared scratch directory."""
    scratch_dir = new_folder(spark, "corpus")
    docs = queries.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        stage_path = files.join(scratch_dir, name)
        result.write.parquet(stage_path)
        docs = spark.read.schema(result.schema).parquet(stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output", help="new folder for the shards")
    parser.add_argument(
        "--master",
        help="Spark master, such as 'local[8]'; leave it out under spark-submit",
    )
    args = parser.parse_args()
    sharding.write_shards(run(build_session(args.master), args.data_dir), args.output)


if __name__ == "__main__":
    main()
