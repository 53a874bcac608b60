"""Batch jobs that write results. Each can be safely rerun after an interruption at any point."""
