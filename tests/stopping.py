"""Fault injection helpers that fail a job just before or just after a write is published."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

import pytest

from platterwatch.sources.tables import RevisionLog


@contextmanager
def _inject_publish_failure(table_name: str, once_published: bool) -> Iterator[None]:
    original_publish = RevisionLog.publish

    def publish_or_fail(revision_log: RevisionLog, record: dict) -> None:
        should_fail = revision_log.root.path.endswith(f"/{table_name}")
        if once_published or not should_fail:
            original_publish(revision_log, record)
        if should_fail:
            raise InterruptedError("power cut")

    with patch.object(RevisionLog, "publish", publish_or_fail):
        with pytest.raises(Exception, match="power cut"):
            yield


def fail_before_publish(table_name: str) -> AbstractContextManager:
    """Inject a failure after the table's data files are written but before they are published.

    `table_name` is the table's directory name. The wrapped block must raise the injected error.
    """
    return _inject_publish_failure(table_name, once_published=False)


def fail_after_publish(table_name: str) -> AbstractContextManager:
    """Inject a failure immediately after a write to the table is published.

    `table_name` is the table's directory name. The wrapped block must raise the injected error.
    """
    return _inject_publish_failure(table_name, once_published=True)
