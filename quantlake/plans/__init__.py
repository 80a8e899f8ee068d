"""Whole-table plans: the warehouse, the daily run, incremental refresh."""
