"""Structured Streaming jobs that keep silver and gold up to date as data arrives."""
