"""Incremental and streaming ingest: exact deduplication across batches,
scored-row tables and continuously updated report tables."""
