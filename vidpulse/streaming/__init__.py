"""Structured Streaming versions of the comment ingest and sentiment jobs.

Progress lives in checkpoint folders, so a stopped query restarts where it
left off; sinks are exactly-once (file sink log, or idempotent per-batch
upserts keyed by the micro-batch id)."""
