"""Run a pipeline of stages over a corpus, each reading the previous stage's materialized output."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vinculo.llm.jobs import read_table, table_path
from vinculo.runtime.filesystem import FileSystem
from vinculo.runtime.scratch import materialize_step, scratch_scope
from vinculo.sources.outputs import Output

log = logging.getLogger(__name__)

# A stage name and a transform that takes the session, the current documents and the data directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str
) -> DataFrame:
    """Return the last stage's output. Each stage's scratch tables are dropped once it is stored."""
    docs = read_table(spark, data_dir, "documents")
    for _, transform in stages:
        docs = materialize_step(spark, partial(transform, spark, docs, data_dir))
    return docs


def publish_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    out_dir: str,
    extra_inputs: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Like ``run_stages``, but publish each output to ``out_dir/<name>`` so that runs can resume.

    ``extra_inputs`` maps a stage name to the tables it reads besides the documents. A stage is
    skipped if it has already completed on the same input files. Code changes are not detected:
    after modifying a stage, rename it or use a new ``out_dir``.
    """
    docs = read_table(spark, data_dir, "documents")
    source_path = table_path(data_dir, "documents")
    for name, transform in stages:
        input_paths = [
            source_path,
            *(table_path(data_dir, table) for table in extra_inputs.get(name, ())),
        ]
        # Fingerprint inputs first, so that one modified mid-run is not recorded as processed.
        fingerprints = [FileSystem(spark, path).stamp(path) for path in input_paths]
        output = Output(spark, f"{out_dir}/{name}")
        if output.note().get("read") == fingerprints:
            log.info("stage %s is up to date", name)
        else:
            log.info("running stage %s", name)
            with scratch_scope():
                output.write(transform(spark, docs, data_dir), {"read": fingerprints})
        docs, source_path = output.read(), output.path()
    return docs
