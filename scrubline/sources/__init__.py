"""Readers for landed tables, CSV files and raw CSV lines."""

from scrubline.sources.tables import read_table, landed_orders, LANDING_ORDER

__all__ = ["read_table", "landed_orders", "LANDING_ORDER"]
