"""Scheduled runs that orchestrate the order and billing steps, and their output feed."""
