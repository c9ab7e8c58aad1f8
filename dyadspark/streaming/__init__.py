"""Incremental jobs with Structured Streaming: state in the checkpoint, results upserted by key."""
