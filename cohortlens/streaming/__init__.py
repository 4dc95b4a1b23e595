"""Incremental feature aggregates over file streams, with an idempotent keyed output log."""
