"""Batch jobs that read and write the store: seeding, refreshes and backfills."""
