"""Streaming and incremental loads: file streams, keyed merges and maintained totals."""
