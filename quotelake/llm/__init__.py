"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. Its operators share these conventions:

- An operator that adds columns overwrites existing columns of the same name and preserves all others.
- An empty input produces an empty result with the usual schema.
- Intermediate tables are checkpointed to `spark.checkpoint.dir`, so losing an executor only costs time.
"""
