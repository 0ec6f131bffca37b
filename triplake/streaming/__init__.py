"""Structured Streaming jobs: bronze, silver and gold as checkpointed queries."""
