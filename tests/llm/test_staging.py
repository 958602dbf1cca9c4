"""Tests that a staged pipeline resumes after a failure and cleans up its intermediate tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit, raise_error

from tests.llm.corpus import make_documents_from_texts
from vinculo.llm.staging import publish_stages, run_stages
from vinculo.runtime.scratch import materialize


class RecordingPipeline:
    """Three-stage test pipeline. Each stage appends its name to the text and records its run."""

    def __init__(self, spark, data_dir: Path, texts: list[str | None]) -> None:
        self.spark, self.folder = spark, data_dir
        self.ran = []
        self.working_files = []
        self.failing = None
        self.stages = [(name, self._stage(name)) for name in "abc"]
        for table in ("documents", "benchmark"):
            make_documents_from_texts(spark, texts).write.parquet(
                f"{data_dir}/{table}.parquet"
            )

    def publish(self) -> dict:
        self.ran.clear()
        directories = (str(self.folder), f"{self.folder}/out")
        result_df = publish_stages(
            self.spark, self.stages, *directories, {"b": ["benchmark"]}
        )
        return dict(result_df.collect())

    def _stage(self, name: str):
        def stage(spark, docs_df, data_dir):
            if name == self.failing:
                return docs_df.filter(raise_error("made-up failure").isNull())
            intermediate_df = materialize(docs_df)
            self.ran.append(name)
            self.working_files += intermediate_df.inputFiles()
            return intermediate_df.withColumn("text", concat("text", lit(name)))

        return stage


def test_intermediate_tables_are_deleted_and_result_stays_readable(spark, tmp_path):
    pipeline = RecordingPipeline(spark, tmp_path, ["", None])
    assert dict(run_stages(spark, pipeline.stages, str(tmp_path)).collect()) == {
        0: "abc",
        1: None,
    }
    assert pipeline.working_files
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in pipeline.working_files
    )


def test_rerun_resumes_from_failed_stage(spark, tmp_path):
    pipeline = RecordingPipeline(spark, tmp_path, ["x"])
    pipeline.failing = "b"
    with pytest.raises(Exception, match="made-up failure"):
        pipeline.publish()
    pipeline.failing = None
    assert pipeline.publish() == {0: "xabc"} and pipeline.ran == ["b", "c"]
    assert pipeline.publish() == {0: "xabc"} and pipeline.ran == []


@pytest.mark.parametrize(
    ("table", "repeated"), [("benchmark", "bc"), ("documents", "abc")]
)
def test_changed_input_table_reruns_downstream_stages(spark, tmp_path, table, repeated):
    pipeline = RecordingPipeline(spark, tmp_path, [])
    pipeline.publish()
    os.utime(next(tmp_path.glob(f"{table}.parquet/part-*")), (1, 1))
    assert pipeline.publish() == {} and pipeline.ran == list(repeated)
