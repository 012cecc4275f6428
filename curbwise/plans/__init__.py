"""Batch jobs: each reads the export (and road graph) from a folder and
returns or writes its result."""
