"""Reusable relational building blocks: per-user rollups, ranking, deduplication, sketches."""
