"""Failure injection for restart tests: fail a step after it writes its files but before it commits them."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import suppress

from tests.support.tables import bag
from unitledger import Workspace
from unitledger.catalog import get_output_tables
from unitledger.sources import filesystem


class InjectedFailure(Exception):
    pass


def run_with_commit_failures(
    monkeypatch, store_name: str, job: Callable[[], object]
) -> int:
    """Fail each step's commit once, restart the job until it completes, and return the number of failures."""
    failed_commits = set()
    original_publish = filesystem.publish_text

    def fail_first_publish(spark, path: str, text: str) -> None:
        notes = json.loads(text)["notes"]
        commit_key = (
            notes.get("run_id"),
            *notes.get("open_run", {}).get("results", ()),
        )
        if f"/{store_name}/" in path and commit_key not in failed_commits:
            failed_commits.add(commit_key)
            raise InjectedFailure
        original_publish(spark, path, text)

    monkeypatch.setattr(filesystem, "publish_text", fail_first_publish)
    for _ in range(30):
        with suppress(InjectedFailure):
            job()
            return len(failed_commits)
    raise AssertionError("The job does not get further when it is restarted")


def snapshot_tables(ws: Workspace, *excluded: str) -> dict:
    """Return a multiset of rows for each written output table not in ``excluded``, keyed by table name."""
    written_tables = {
        name: table
        for name, table in get_output_tables().items()
        if ws.is_written(table) and name not in excluded
    }
    return {name: bag(ws.read(table)) for name, table in written_tables.items()}
