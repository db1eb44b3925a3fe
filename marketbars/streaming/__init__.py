"""Structured Streaming jobs: landed batches, trade prints and responses as
they arrive, each checkpointed and exactly-once towards its tables."""
