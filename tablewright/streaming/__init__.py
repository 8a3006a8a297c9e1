"""File-stream jobs with checkpoints and idempotent per-batch writes."""
