"""Pipeline that turns raw documents into shuffled training shards.

Each stage consumes the output of the previous one. All stages preserve the input columns, and the
last one also adds ``shard`` and ``slot``.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vinculo.llm import (
    decontamination,
    jobs,
    mixing,
    near_duplicates,
    sharding,
    toxicity,
)
from vinculo.llm.staging import publish_stages, run_stages
from vinculo.runtime.session import get_session
from vinculo.sources.outputs import Output


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.7 or higher by a toxicity model trained on the labels in ``sf_dir``.

    The score depends only on the text (null is treated as empty), so duplicate rows are kept or
    dropped together.
    """
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Duplicate ids are kept once. Rows with no words or a null id are not clustered and are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, allowing an edit distance of 10% of its length.

    The benchmark is read from ``sf_dir``. Null and empty texts are kept, as are texts that match
    only a trivial item such as "yes". Duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that each source gets its target share of words.

    A null source is treated as its own source, a null text counts as zero words, and duplicate
    rows are sampled identically.
    """
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    )


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates and nulls, a unique random (``shard``, ``slot``)."""
    return sharding.shuffle_into_shards(docs, jobs.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]
STAGE_EXTRA_TABLES = {"toxicity": ["labels"], "decontamination": ["benchmark"]}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Empty input produces empty output, and extra columns are passed through.
    """
    return run_stages(spark, STAGES, sf_dir)


def publish(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Like ``run``, but write each stage's output to ``out_dir`` and skip up-to-date stages.

    An interrupted run resumes where it stopped, and a new benchmark reruns only the last three
    stages.
    """
    return publish_stages(spark, STAGES, sf_dir, out_dir, STAGE_EXTRA_TABLES)


def main(argv: Sequence[str] | None = None) -> None:
    """Run ``publish`` from the command line and print the final stage's output path."""
    parser = argparse.ArgumentParser(
        description="From raw documents to shuffled training shards."
    )
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark"
    )
    parser.add_argument(
        "out_dir", help="folder for each stage's result; a rerun resumes from it"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit doesn't set one"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vinculo.llm").setLevel(logging.INFO)
    spark = get_session(args.master)
    publish(spark, args.data_dir, args.out_dir)
    last_stage, _ = STAGES[-1]
    print(Output(spark, f"{args.out_dir}/{last_stage}").path())


if __name__ == "__main__":
    main()
