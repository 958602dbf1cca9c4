"""A merge-on-read table with one row per key, which avoids full rewrites for small upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from vinculo.operators.aggregates import union_by_name
from vinculo.runtime.sizing import is_broadcastable
from vinculo.sources.buckets import BucketSpec
from vinculo.sources.outputs import CommitMetadata, Output


class UpsertTable:
    """A versioned output that merges changes using ``combine``.

    ``combine`` reduces unioned rows to one per key, and must give the same result however the rows
    are split across calls.

    Rewriting a large table for every small batch would dominate the cost. Changes are instead
    appended as deltas and merged on read. The table is compacted once the deltas reach the size of
    the base table or their count reaches ``max_pending``.

    If ``bucket_by`` is set to the grouping keys of ``combine``, a large table is bucketed by those
    keys, so reads shuffle only the deltas.
    """

    def __init__(
        self,
        output: Output,
        combine: Callable[[DataFrame], DataFrame],
        max_pending: int = 64,
        bucket_by: Sequence[str] = (),
    ) -> None:
        self.output = output
        self._combine = combine
        self._max_pending = max_pending
        self._bucket_by = bucket_by

    def merge(
        self, changes: DataFrame, metadata: CommitMetadata | None = None
    ) -> UpsertTable:
        """Upsert ``changes`` in a single commit."""
        version_paths = self.output.live_paths()
        append = bool(version_paths) and not self._is_due(
            version_paths[0], version_paths[1:]
        )
        if version_paths and not append:
            changes = union_by_name(changes, self.output.read())
        merged = self._combine(changes)
        if self._bucket_by and not append and not is_broadcastable(changes):
            bucket_spec = BucketSpec.like_a_shuffle(self.output.spark, self._bucket_by)
            with self.output.new_table(
                merged.schema, _add_bucket_metadata(bucket_spec, metadata)
            ) as path:
                bucket_spec.write(merged, path)
        else:
            bucket_spec = self._stored_buckets() if append else None
            self.output.write(
                merged, _add_bucket_metadata(bucket_spec, metadata), append=append
            )
        return self

    def read(self) -> DataFrame:
        """Return the current table, with all pending deltas merged in."""
        df = self.output.read()
        base_path, *delta_paths = self.output.live_paths()
        if not delta_paths:
            return df
        if bucket_spec := self._stored_buckets():
            spark = self.output.spark
            deltas = spark.read.schema(df.schema).parquet(*delta_paths)
            df = union_by_name(
                bucket_spec.read(spark, base_path, df.schema), bucket_spec.align(deltas)
            )
        return self._combine(df)

    def _stored_buckets(self) -> BucketSpec | None:
        """Return the base version's bucket spec, which each delta repeats in its commit metadata."""
        spec_args = self._bucket_by and self.output.note().get("buckets")
        return BucketSpec(*spec_args) if spec_args else None

    def _is_due(self, base_path: str, delta_paths: list[str]) -> bool:
        get_size = self.output.files.size
        return len(delta_paths) >= self._max_pending or sum(
            map(get_size, delta_paths)
        ) >= get_size(base_path)


def _add_bucket_metadata(
    bucket_spec: BucketSpec | None, metadata: CommitMetadata | None
) -> CommitMetadata | None:
    return {**(metadata or {}), "buckets": bucket_spec} if bucket_spec else metadata
