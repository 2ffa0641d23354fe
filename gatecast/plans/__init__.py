"""Batch jobs: each reads its inputs, applies operators and publishes to a store."""
