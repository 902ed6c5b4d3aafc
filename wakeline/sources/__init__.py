"""Readers and writers for input tables, CSV files, the warehouse, exports and databases."""
