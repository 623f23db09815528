"""Structured Streaming jobs. Each keeps its progress in a checkpoint and writes
idempotently, so a stopped job can be restarted without loss or double counting."""
