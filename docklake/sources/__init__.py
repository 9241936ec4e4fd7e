"""Readers and writers for input tables, the lake, derived tables, reports and scratch space."""
