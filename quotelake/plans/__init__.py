"""Batch jobs that run against a store.

Every job writes in the same order: raw log, watchlist, facts, gold, sync timestamps. Each write is
idempotent, so a job that fails at any point leaves no orphaned fact rows and can be safely rerun.
"""
