"""Builders for small corpora. All texts in these tests are synthetic, including names and numbers."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Output and temporary column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = """row digest score shard slot leaks leak original size taken times target bucket copies
    line cut position key group payload content kept block document pattern replacements fingerprint
    start header segment epoch salt suspect found runs page link node tokens draw a.b""".split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result_df: DataFrame, *overwritten_columns: str) -> None:
    """Assert that each conflicting column appears once and only ``overwritten_columns`` changed."""
    assert sorted(
        name for name in result_df.columns if name in CONFLICTING_COLUMNS
    ) == sorted(CONFLICTING_COLUMNS)
    row = result_df.first()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "theirs"} == set(
        overwritten_columns
    )


def random_words(rng: random.Random, length: int, vocab_size: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def mutate_words(rng: random.Random, words: list[str], n_changes: int) -> list[str]:
    mutated = list(words)
    for index in rng.sample(range(len(words)), n_changes):
        mutated[index] = f"x{rng.randrange(10**6)}"
    return mutated
