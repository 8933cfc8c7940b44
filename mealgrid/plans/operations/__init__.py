"""The five recurring operations, the daily job that dispatches them, and their historical backfill."""
