"""Batch jobs that orchestrate reading, validating and writing the layers."""
