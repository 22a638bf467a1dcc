"""Structured Streaming jobs. Each processes the data that has arrived since its checkpoint and then stops.

Spark replays an interrupted micro-batch on restart, so every job is designed to be idempotent.
"""
