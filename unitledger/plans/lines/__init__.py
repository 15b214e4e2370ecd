"""Attributes of order lines: product, customer, price, cost, service terms, classes and accounts."""
