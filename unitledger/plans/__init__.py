"""Business logic, with one package per domain.

In each package, the regular modules define plans: side-effect-free transformations from tables to a DataFrame.
``jobs`` applies plans to a workspace, ``queries`` exposes them as functions that take a session and a
data directory, and ``sql`` provides independent reference implementations for the tests.
"""
