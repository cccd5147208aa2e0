"""Reusable DataFrame transformations for the jobs in ``ledgerloom.plans``."""
