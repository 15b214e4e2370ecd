"""Allocation of invoices and credit memos to the unit rows they bill or credit."""
