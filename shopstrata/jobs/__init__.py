"""Batch jobs that read an environment's tables, apply a plan and write the result."""
