"""Readers of the raw topics and lookup tables, and the warehouse sinks."""
