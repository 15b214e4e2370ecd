"""Distributor inventory and resales: the unit pool, links to the pool, and sell-through analysis."""
