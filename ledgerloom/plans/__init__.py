"""Batch jobs that compose operators and write their outputs. Every job is safe to rerun."""
