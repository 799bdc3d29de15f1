"""Output sinks. Writes are idempotent, so retrying after a failure does not duplicate rows."""
