"""Unit-level revenue accounting and channel sell-through on Apache Spark."""

from unitledger.sources.tables import Tables
from unitledger.sources.workspace import Workspace

__all__ = ["Tables", "Workspace"]
