"""Reusable DataFrame transformations: ledger, keys, windows, features, metrics and graphs."""
