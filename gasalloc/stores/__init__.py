"""Incrementally updated tables. All loads are idempotent."""
