"""Fault injection for simulating a job failure mid-run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from airlag.sources.store import TableStore

_MESSAGE = "stopped by the test"


@contextmanager
def stop_at_commit(after: int = 0, committed: bool = False) -> Iterator[None]:
    """Allow `after` commits, then fail just before the next one (just after it if `committed`)."""
    original_commit = TableStore.commit
    commit_counter = count()

    def failing_commit(store: TableStore, **metadata) -> None:
        should_succeed = next(commit_counter) < after
        if should_succeed or committed:
            original_commit(store, **metadata)
        if not should_succeed:
            raise RuntimeError(_MESSAGE)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        monkeypatch.setattr(TableStore, "commit", failing_commit)
        yield
