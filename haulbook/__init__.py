"""Courier settlement on Spark: from paginated JSON feeds to an exact monthly ledger."""

__version__ = "0.1.0"
