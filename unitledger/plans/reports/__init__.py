"""Views and reports for revenue accountants: contracts, manual invoices, reconciliations and totals."""
