"""Billing steps that run against a directory of tables. Steps that write data use a trial workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitledger.functions.money import MONEY_TYPE
from unitledger.plans.billing.invoices import INVOICE_ROWS
from unitledger.sources.tables import Tables
from unitledger.sources.workspace import Workspace
