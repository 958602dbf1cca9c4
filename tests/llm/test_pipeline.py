"""Tests that each corpus pipeline stage affects only the records it targets."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.builders import make_df
from tests.llm.corpus import (
    assert_columns_preserved,
    random_words,
    mutate_words,
    with_conflicting_columns,
)
from vinculo.llm import jobs
from vinculo.llm.__main__ import main
from vinculo.runtime.scratch import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, source string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def write_corpus(spark, data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        df = with_conflicting_columns(make_df(spark, tables.get(name, []), schema))
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_stages_remove_toxic_duplicate_and_contaminated_documents(spark, tmp_path):
    rng = random.Random(16)
    benchmark_words = random_words(rng, 30)
    texts = [random_words(rng, 120, 300) for _ in range(200)]
    toxic_ids = set(range(150, 200))
    for doc_id in toxic_ids:
        texts[doc_id] += ["blockhead"] * 3
    texts[10], texts[11], texts[20] = (
        texts[1],
        mutate_words(rng, texts[1], 1),
        texts[20] + benchmark_words,
    )
    rows = [
        (doc_id, " ".join(words), "ab"[doc_id % 2])
        for doc_id, words in enumerate(texts)
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            *rows,
            rows[30],
            (None, "nameless", "a"),
            (300, None, "a"),
            (301, "", None),
        ],
        labels=[(doc_id, int(doc_id in toxic_ids)) for doc_id in range(40, 190)],
        benchmark=[(0, " ".join(benchmark_words))],
    )

    docs_df, stage_input_ids = jobs.read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        assert_columns_preserved(docs_df)
        stage_input_ids.append(Counter(row.doc_id for row in docs_df.collect()))
        docs_df = materialize(stage(spark, docs_df, data_dir))
    removed_ids = [
        set(before - after)
        for before, after in zip(stage_input_ids, stage_input_ids[1:4])
    ]
    assert removed_ids == [toxic_ids, {10, 11, 30}, {20}]

    assert_columns_preserved(docs_df, "shard", "slot")
    result = docs_df.collect()
    assert Counter(row.doc_id for row in result) == stage_input_ids[-1] and set(
        stage_input_ids[-1]
    ) <= set(stage_input_ids[-2])
    assert len({(row.shard, row.slot) for row in result}) == len(result)
    source_counts = Counter(row.source for row in result)
    assert 2.3 < source_counts["a"] / source_counts["b"] < 2.7


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()


def test_cli_reruns_only_stages_affected_by_benchmark_change(spark, tmp_path, capsys):
    rng = random.Random(17)
    rows = [(doc_id, " ".join(random_words(rng, 30)), "x") for doc_id in range(3)]
    data_dir = write_corpus(spark, tmp_path, documents=rows)
    out_dir = tmp_path / "out"

    def run_and_collect_ids() -> list[int]:
        corpus_pipeline.main([data_dir, str(out_dir)])
        shards_df = spark.read.parquet(capsys.readouterr().out.strip())
        return sorted(row.doc_id for row in shards_df.collect())

    assert run_and_collect_ids() == [0, 1, 2]
    benchmark_df = with_conflicting_columns(
        make_df(spark, [(0, rows[1][1])], TABLE_SCHEMAS["benchmark"])
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet", mode="append")
    assert run_and_collect_ids() == [0, 2]
    version_counts = [
        len(list(out_dir.glob(f"{name}/v*"))) for name, _ in corpus_pipeline.STAGES
    ]
    assert version_counts == [1, 1, 2, 2, 2]


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [("chat", 1), ("fingerprints", 2), ("loops", 2), ("prefixes", 2), ("shards", 2)],
)
def test_cli_publishes_single_job(spark, tmp_path, job, n_rows):
    tables = {
        "documents": [(1, "a", "x"), (2, None, "x")],
        "conversations": [(1, 0, "user", "a")],
    }
    main([job, write_corpus(spark, tmp_path, **tables), f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out/{job}/v000001/result").count() == n_rows
