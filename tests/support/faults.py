"""Fault injection helpers for testing crash recovery."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch

from claimwright.sources.lake import Lake
from claimwright.sources.tables import Table
from claimwright.storage import Folder


class Stopped(Exception):
    """Raised to simulate a job crash."""


class FaultInjectingLake(Lake):
    """A lake that simulates a crash after each write with a new idempotency token."""

    def table(self, *args, **options):
        return _inject_faults(super().table(*args, **options), "append", "replace")

    def keyed(self, *args, **options):
        return _inject_faults(super().keyed(*args, **options), "upsert")


def restart_until_done(job: Callable[[], object]) -> int:
    """Rerun `job` after each simulated crash and return the number of restarts."""
    for restarts in range(30):
        try:
            job()
        except Stopped:
            continue
        return restarts
    raise AssertionError("The job makes no progress")


def crash_before_rename(call_number: int) -> AbstractContextManager:
    """Return a context manager that simulates a crash before the given rename call (1-based)."""
    original_rename = Folder.rename_to
    call_counter = count(1)

    def rename_or_crash(folder, target):
        if next(call_counter) == call_number:
            raise Stopped(target.path)
        original_rename(folder, target)

    return patch.object(Folder, "rename_to", rename_or_crash)


def _inject_faults(table: Table, *methods: str) -> Table:
    def crash_after(write):
        def write_and_crash(df, token=None, **options):
            is_new_write = token is not None and not table.has_write(token)
            result = write(df, token, **options)
            if is_new_write:
                raise Stopped(table.folder.path)
            return result

        return write_and_crash

    for name in methods:
        setattr(table, name, crash_after(getattr(table, name)))
    return table
