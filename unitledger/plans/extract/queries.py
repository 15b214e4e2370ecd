"""Queries that run the extracts against a data directory, each in its own trial workspace."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from unitledger.operators.picks import aggregate_by_key
from unitledger.plans.billing.invoices import INVOICE_ROWS
from unitledger.plans.orders.jobs import (
    assign_licenses,
    dispatch_backlog,
    hold_incomplete_batches,
    refresh_costs,
)
from unitledger.plans.orders.queries import BACKLOG_WINDOW
from unitledger.sources.tables import Tables
from unitledger.sources.workspace import ORDER_QUEUE, Workspace

# (hour, queue cutoff) per run: the last evening of May, then a morning and an evening a month later.
SUCCESSIVE_RUNS = ((20, date(2025, 6, 1)), (9, None), (20, None))
