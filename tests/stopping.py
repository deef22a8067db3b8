"""Fault injection that simulates a node failure by interrupting a job at a chosen write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tidemark.sources.files import Files
from tidemark.sources.lake import Lake


@contextmanager
def stopped_before_publishing(
    lake: Lake, table_name: str, after: int = 0
) -> Iterator[None]:
    """Allow ``after`` writes to the table, fail the next one, and assert that the block raises the injected error."""
    original_publish = Files.publish
    allowed_writes = iter(range(after))

    def publish_or_fail(files: Files, staging_path: str, path: str) -> None:
        if (
            path.startswith(lake.root)
            and f"/{table_name}/" in path
            and next(allowed_writes, None) is None
        ):
            raise InterruptedError("stopped by the test")
        original_publish(files, staging_path, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Files, "publish", publish_or_fail)
        yield
