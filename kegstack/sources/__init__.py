"""Readers and writers for input tables, the medallion layers, alerts and scratch storage."""
