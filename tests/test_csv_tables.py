"""Tests that parsed CSV tables are cached until their files change. All input data is synthetic."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.comparison import assert_same_rows
from tests.shuffles import traffic
from vinculo import schemas
from vinculo.jobs import ingestion
from vinculo.runtime.filesystem import FileSystem
from vinculo.runtime.scratch import scratch_scope
from vinculo.sources.csv_tables import PARSED_CACHE_SETTING
from vinculo.sources.tables import read_table


def write_input_file(data_dir: Path, name: str, *lines: str) -> Path:
    file = data_dir / "registry.csv" / name
    file.parent.mkdir(exist_ok=True)
    file.write_bytes("\n".join([",".join(schemas.REGISTRY_FIELDS), *lines]).encode())
    return file


def ids(spark: SparkSession, data_dir: Path, encoding: str = "UTF-8") -> list[str]:
    rows = read_table(spark, str(data_dir), "registry", encoding).collect()
    return [row.cnpj_receita for row in sorted(rows)]


def make_caching_session(spark: SparkSession, cache_dir: Path) -> SparkSession:
    session = spark.newSession()
    session.conf.set(PARSED_CACHE_SETTING, str(cache_dir))
    return session


def test_later_jobs_read_records_and_rejects_from_cache(as_if_large, tmp_path, caplog):
    write_input_file(tmp_path, "a", '1,2,"3\n4"', "cut,short", "5,6,7")
    with scratch_scope():
        assert ids(as_if_large, tmp_path) == ["1", "5"]
    with traffic(as_if_large) as metrics:
        rejected_df = ingestion.rejected_records(as_if_large, str(tmp_path))
        assert_same_rows(
            rejected_df.select("line_no", "raw_text").collect(), [(4, "cut,short")]
        )
        assert ids(as_if_large.newSession(), tmp_path) == ["1", "5"]
    assert metrics["written_rows"] == 0
    assert sum("1 malformed lines" in message for message in caplog.messages) == 2


def test_file_or_encoding_change_invalidates_cache(spark, tmp_path):
    mtime = write_input_file(tmp_path, "b", "1,2,3").stat().st_mtime
    original_df = read_table(spark, str(tmp_path), "registry")
    os.utime(write_input_file(tmp_path, "b", "9,2,3"), (mtime + 1, mtime + 1))
    assert ids(spark, tmp_path) == ["9"]
    write_input_file(tmp_path, "a", "é,2,3")
    assert ids(spark, tmp_path) == ["é", "9"]
    assert ids(spark, tmp_path, "latin-1") == ["Ã©", "9"]
    assert_same_rows(original_df.collect(), [(1, "1", "2", "3")])


def test_cache_entry_is_reused_only_after_commit(spark, tmp_path, monkeypatch):
    def fail_commit(*_: object) -> None:
        raise InterruptedError

    write_input_file(tmp_path, "a", "1,2,3")
    cache_dir = tmp_path / "copies"
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(FileSystem, "create_text", fail_commit)
        ids(make_caching_session(spark, cache_dir), tmp_path)
    for _ in range(2):
        assert ids(make_caching_session(spark, cache_dir), tmp_path) == ["1"]
    assert len(list(cache_dir.glob("registry-*/*"))) == 2
    assert len(list(cache_dir.rglob("_COMMITTED"))) == 1
