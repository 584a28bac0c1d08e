"""Batch jobs that write to a store. Each is safe to rerun or restart after an interruption."""
