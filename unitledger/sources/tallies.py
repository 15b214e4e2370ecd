"""Run metrics collected with ``DataFrame.observe`` during writes, which avoids separate count jobs.

Metrics are committed with the step that wrote the rows, so a resumed run retains the counts of the steps it skips.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from unitledger.sources.workspace import Workspace


@contextmanager
def tally(ws: Workspace, rows: DataFrame, **counts: str) -> Iterator[DataFrame]:
    """Observe the SQL aggregates in ``counts`` over ``rows`` and add the results to the run's metrics.

    The caller must write the yielded DataFrame exactly once.
    """
    observation = Observation()
    yield rows.observe(
        observation,
        *[F.expr(agg_expr).alias(name) for name, agg_expr in counts.items()],
    )
    with ws.store.transaction() as metadata:
        metadata["open_run"].setdefault("counts", []).append(observation.get)


def get_run_counts(ws: Workspace) -> Counter:
    """Return the counts recorded so far in the current run, summed across steps."""
    totals = Counter()
    with ws.store.transaction() as metadata:
        for counts in metadata["open_run"].get("counts", []):
            totals.update(counts)
    return totals
