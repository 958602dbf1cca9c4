"""Fault injection: crash a job after its files are written, just before or after the commit."""

from __future__ import annotations

from contextlib import AbstractContextManager
from unittest import mock

from vinculo.runtime.filesystem import FileSystem


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash_before_commit(version: str) -> AbstractContextManager:
    """Fail just before committing a version whose path contains ``version``."""
    return _crash_at_commit(version, commit=False)


def crash_after_commit(version: str) -> AbstractContextManager:
    """Fail just after committing the matching version, before a stream can checkpoint."""
    return _crash_at_commit(version, commit=True)


def _crash_at_commit(version: str, commit: bool) -> AbstractContextManager:
    original_create_text = FileSystem.create_text

    def create_text_with_crash(fs: FileSystem, path: str, text: str) -> None:
        if commit or version not in path:
            original_create_text(fs, path, text)
        if version in path:
            raise SimulatedCrash(path)

    return mock.patch.object(FileSystem, "create_text", create_text_with_crash)
